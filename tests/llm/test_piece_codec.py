import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from fleetscope.llm import piece_codec
from fleetscope.llm.piece_codec import PieceCodec, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def invented_texts():
    rng = random.Random(5)
    letters = "ab the in g on\n\t ▁éß漢😀  1234.,<s>0x\x00"
    words = ["the", "  ", "hello", "▁▁", "internationalization", "aaaa", "1999", " " * 37, "don't\n"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += [" ".join(rng.choices(words, k=6)) for _ in range(1500)]
    return texts + ["x" * 5000, " " * 3000, "word " * 20_000, "".join(rng.choices("etaoinshr", k=20_000))]


def test_ids_and_texts_equal_those_of_the_library(library, monkeypatch):
    with open(MODEL, "rb") as f:
        codec = PieceCodec(f.read())
    texts = invented_texts()
    want = library.encode(texts, add_eos=True)
    for part, cached in ((1 << 20, 1 << 23), (50, 1000)):
        monkeypatch.setattr(piece_codec, "_PART_CHARS", part)
        monkeypatch.setattr(piece_codec, "_CACHED_CHARS", cached)
        ids = codec.encode(texts)
        assert [i.tolist() for i in ids] == want
    assert [codec.decode(i) for i in ids] == [library.decode(i) for i in want]


def test_odd_rows(spark, library):
    rows = [(1, None, 1), (2, "", 1), (None, "some text", 1), (3, "Some  text\n", 1), (3, "Some  text\n", 1)]
    got = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids int"), MODEL)
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in got.collect()) == sorted(
        (str(i), library.encode(t or "", add_eos=True), t or "") for i, t, _ in rows)
    assert encode_pieces(got.select("doc_id", "decoded").limit(0), MODEL, text_col="decoded").count() == 0
