"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

The ids equal those of the sentencepiece library for BPE models with byte
fallback that leave texts unchanged before splitting.  A text is cut before
each run of spaces, because no piece continues from a letter into a space, and
every word that is new to a task is merged together with the other new ones.

Defined cases: a null or empty text gives the end id only and decodes to an
empty text; a null id is kept; equal rows stay; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

import os
import re
import sys
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetscope.llm.merge_rounds import MergeTable
from fleetscope.session import ship_by_value
from fleetscope.sources.tables import read_table

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_BREAK = re.compile(f"[^{SPACE}]{SPACE}")
_PART_CHARS = 1 << 19
_CACHED_CHARS = 1 << 22


class PieceCodec:
    """Encoder and decoder for one serialized model."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        self.end_id = library.eos_id()
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        self.first_byte = pieces.index("<0x00>")
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        byte = [library.is_byte(i) for i in range(size)]
        self.surface = [b"" if special[i] else bytes([int(p[3:5], 16)]) if byte[i] else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        normal = {p: i for i, p in enumerate(pieces) if not (special[i] or byte[i])}
        _, ranks = np.unique([-library.get_score(i) for i in range(size)], return_inverse=True)
        splits = [(normal[p[:k]], normal[p[k:]], i, ranks[i]) for p, i in normal.items()
                  for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal]
        self.table = MergeTable(*zip(*splits), symbols=size)
        self.letters = np.full(0x110000, -1, np.int32)
        for p, i in normal.items():
            if len(p) == 1:
                self.letters[ord(p)] = i
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts, each with the end id."""
        ids: list[list[bytes]] = [[] for _ in texts]
        waiting, chars = [], 0
        for i, text in enumerate(texts):
            for part in _parts(SPACE + text.replace(" ", SPACE)) if text else ():
                waiting.append((i, part))
                chars += len(part)
                if chars >= _PART_CHARS:
                    self._encode_parts(waiting, ids)
                    waiting, chars = [], 0
        self._encode_parts(waiting, ids)
        end = array("i", [self.end_id]).tobytes()
        return [np.frombuffer(b"".join(x) + end, np.int32) for x in ids]

    def _encode_parts(self, parts: list[tuple[int, str]], ids: list[list[bytes]]) -> None:
        if self.chars > _CACHED_CHARS:
            self.known, self.chars = {}, 0
        words = [_words(part) for _, part in parts]
        new = list(set().union(*words).difference(self.known))
        if new:
            self._learn(new)
        for (i, _), own in zip(parts, words):
            ids[i].append(b"".join(map(self.known.__getitem__, own)))

    def _learn(self, words: list[str]) -> None:
        full = [w[1:] if w[0] == SPACE else SPACE + w for w in words]
        lengths = np.fromiter(map(len, full), np.int64, len(full))
        joined = "".join(full)
        self.chars += len(joined)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self.letters[codes]
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):  # letters without a piece become the pieces of their bytes
            spelled = [joined[i].encode("utf-8", "replace") for i in unknown]
            widths = np.ones(len(symbols), np.int64)
            widths[unknown] = list(map(len, spelled))
            lengths = np.add.reduceat(widths, np.cumsum(lengths) - lengths)
            symbols = np.repeat(symbols, widths)
            symbols[symbols < 0] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int32) + self.first_byte
        ids, lengths = self.table.merge(symbols, lengths)
        data, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(lengths)).tolist()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def decode(self, ids: np.ndarray) -> str:
        """Text of a list of ids; the space that begins every text is taken off."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return data.decode("utf-8", "replace").removeprefix(" ")


def _parts(text: str):
    """A long text in parts that end before a run of spaces."""
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, start + _PART_CHARS)
        end = cut.start() + 1 if cut else len(text)
        yield text[start:end]
        start = end


def _words(text: str) -> list[str]:
    """Runs of spaces, each with the word behind it; one space before a word is left out."""
    if text[0] == SPACE and text[-1] != SPACE and SPACE * 2 not in text:
        return text[1:].split(SPACE)
    return [w[1:] if w[0] == SPACE and w[1:2] not in ("", SPACE) else SPACE + w for w in _WORDS.findall(text)]


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text and the text they decode to: id, ``ids``, ``decoded``."""
    with open(model_file, "rb") as f:
        codec = PieceCodec(f.read())
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def encoded(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):  # ids take more room than their texts
                part = batch.iloc[start:start + 1000]
                ids = codec.encode(part["text"].tolist())
                yield pd.DataFrame({"id": part["id"].array, "ids": ids, "decoded": list(map(codec.decode, ids))})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(encoded, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def run_piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of the ids of all ``documents``, and the digest of the decoded texts."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, base, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


ship_by_value(sys.modules[__name__])
ship_by_value(sys.modules[MergeTable.__module__])
