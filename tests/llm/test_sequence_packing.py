import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetscope.llm import sequence_packing
from fleetscope.llm.sequence_packing import WordEncoder, pack, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(text):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


TEXTS = ["", None, " ", "It's a test's  test\n\tof WORDS\x0b\x1c\x85end", "ΣΑΣ Σ é é ́ x́",
         "<|endoftext|> a<|startoftext|>b", "漢字 かな 12345  wide   no-break", "word " * 9000, "x" * 30_000,
         "ƁƏƆ, Ɓa. ɓ ǅ İstanbul ŸÉÎ!",
         "Don't (stop)... i'LL, x'S. 3.5% €. é., ½! a_b_ dogs' é́, a\u0301."]


@pytest.mark.parametrize("text", TEXTS)
def test_word_by_word_ids_are_those_of_the_text(text, monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as f:
        words = WordEncoder(f.read())
    monkeypatch.setattr(sequence_packing, "_PART_CHARS", 1000)
    monkeypatch.setattr(sequence_packing, "_CACHED_CHARS", 50)
    for _ in range(2):
        assert np.frombuffer(words.encode(text or ""), "<u4").tolist() == plain_ids(text)


def test_every_piece_of_every_document_is_packed_once(spark):
    docs = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (3, TEXTS[3], 3)]
    got = pack_documents(spark.createDataFrame(docs, "doc_id long, text string, item int"), TOKENIZER, max_tokens=512).collect()
    want = []
    for i, text, _ in docs:
        ids = plain_ids(text) + [1]
        want += [(i, at // 512, at, len(ids[at:at + 512]), zlib.crc32(np.array(ids[at:at + 512], "<u4").tobytes()))
                 for at in range(0, len(ids), 512)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    check_sequences([(r.sequence_id, r.offset, r.length) for r in got], 512)


def check_sequences(rows, capacity):
    """Sequences start at 0, have no gaps and hold at most ``capacity`` tokens; returns their number."""
    ends = {}
    for sequence, offset, length in sorted(rows):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert all(end <= capacity for end in ends.values())
    return len(ends)


@pytest.mark.parametrize("low,high,spare", [(1, 3000, 2), (400, 900, 12), (2100, 2200, 0)])
def test_few_sequences(spark, monkeypatch, low, high, spare):
    monkeypatch.setattr(sequence_packing, "REGION_PIECES", 500)
    rng = random.Random(low)
    items = [(i, rng.randint(low, high)) for i in range(2000)]
    lengths = dict(items)
    got = pack(spark.createDataFrame(items, "item long, length long"), 4096).collect()
    assert sorted(r.item for r in got) == list(range(2000))
    used = check_sequences([(r.sequence_id, r.offset, lengths[r.item]) for r in got], 4096)
    fewest = 2000 if 2 * low > 4096 else -(-sum(lengths.values()) // 4096)
    print(used, fewest)
    assert used <= fewest + spare


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
