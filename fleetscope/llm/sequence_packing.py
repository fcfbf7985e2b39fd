"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised whole and only those longer than a sequence are cut.
The pieces are packed with a grouping genetic algorithm.  Regions of a few
thousand pieces are evolved on several islands each, as separate tasks.  A
crossover injects whole well-filled bins of one parent into the other, removes
bins that hold a piece twice and best-fits the displaced pieces.  After each
epoch an island's best packing migrates to the next island of its region.
Sequences that stay underfilled are dissolved, and their pieces are packed
again together with those of other regions.

Defined cases: a null text counts as empty and gives one piece that holds the
end id only; a null id is kept; equal rows are packed as separate documents;
an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import codecs
import os
import re
import string
import sys
from array import array
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from fleetscope.session import run_folder, ship_by_value
from fleetscope.sources.tables import read_table

REGION_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 12
SETTLED = 0.999
_CACHED_CHARS = 6 << 20
_PART_CHARS = 1 << 22
_JOINED_WORDS = 1000
# Latin letters whose small form is one letter of the same Unicode blocks.
_LATIN = "".join(c for c in map(chr, range(0x41, 0x250)) if len(c.lower()) == 1 and c.lower().islower() and c.lower() < "\u0250")
_LATIN_WORD = re.compile(f"([{_LATIN}]+)([{re.escape(string.punctuation)}]*)")
# Byte-level vocabularies write the bytes 128 to 160 and 173, which do not print, as letters from U+0122 on.
_UNPRINTED = [*range(128, 161), 173]
_BYTE_LETTERS = "".join(chr(0x122 + _UNPRINTED.index(b) if b in _UNPRINTED else b) for b in range(256))


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    ``start`` is the piece's first token in its document and ``offset`` its
    place in sequence ``sequence_id``; sequences have no gaps.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token_pieces")
    pieces = token_pieces(docs, tokenizer_file, max_tokens, end_id, id_col, text_col)
    pieces.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                  F.monotonically_increasing_id().alias("item")).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    packed = pack(pieces.select("item", "length"), max_tokens)
    return pieces.join(packed, "item").drop("item").withColumnRenamed("id", id_col)


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, cut at ``max_tokens``: id, piece, start, length, ids.

    ``ids`` holds unsigned 32-bit little-endian numbers.  Strings of special
    tokens inside a text are ordinary text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        words = WordEncoder(definition)
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"], batch["text"]):
                ids = words.encode(text) + end
                rows += [(i, at // max_tokens, at, min(max_tokens, len(ids) // 4 - at), ids[4 * at:4 * (at + max_tokens)])
                         for at in range(0, len(ids) // 4, max_tokens)]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"id {id_type}, piece int, start long, length long, ids binary")


class WordEncoder:
    """Encodes texts word by word and remembers the ids of recent words.

    For tokenizers that drop white space, such as BPE with word ends, no token
    crosses a space or line break, so the ids of the words are those of the text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Lower-case Latin words need no normalising, and many of them are encoded in one call:
        # their last tokens carry the word end and show where each word's ids stop.
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.plain.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(self.plain.model.end_of_word_suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, text: str) -> bytes:
        parts, start = [], 0
        while start < len(text):
            end = text.find(" ", start + _PART_CHARS)
            end = len(text) if end < 0 else end
            parts.append(self._encode_part(text[start:end]))
            start = end
        return b"".join(parts)

    def _encode_part(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if self.chars > _CACHED_CHARS:
            self.known, self.stems, self.chars = {}, {}, 0
        new = set(words).difference(self.known)
        self.chars += sum(map(len, new))
        # Closing punctuation is tokenised apart from the letters before it.
        latin = {word: (match[1].lower(), match[2]) for word, match in zip(new, map(_LATIN_WORD.fullmatch, new)) if match}
        self._encode_stems(list({stem for stem, _ in latin.values()}.difference(self.stems)))
        other = list(new.difference(latin).union({tail for _, tail in latin.values()}).difference(self.known))
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        for word, (stem, tail) in latin.items():
            self.known[word] = self.stems[stem] + self.known[tail] if tail else self.stems[stem]
        return b"".join(map(self.known.__getitem__, words))

    def _encode_stems(self, stems: list[str]) -> None:
        for i in range(0, len(stems), _JOINED_WORDS):
            some = stems[i:i + _JOINED_WORDS]
            text, _ = codecs.charmap_decode(" ".join(some).encode(), "strict", _BYTE_LETTERS)
            ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            data = ids.tobytes()
            for stem, start, stop in zip(some, [0, *stops[:-1]], stops, strict=True):
                self.stems[stem] = data[start:stop]


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Pack rows (item, length), ``item`` unique, into few sequences: (item, sequence_id, offset)."""
    spark = items.sparkSession
    folder = run_folder(spark, "packing")
    left, before, level = items, None, 0
    while True:
        n = left.count()
        regions = max(1, -(-n // REGION_PIECES))
        last = regions == 1 or (before is not None and 2 * n > before)
        placed = _evolve(left.select(F.pmod(F.xxhash64("item", F.lit(level)), F.lit(regions)).alias("region"), "item", "length"), capacity, level)
        settled = F.lit(True) if last else F.col("filled") >= int(SETTLED * capacity)
        placed.withColumn("settled", settled).write.parquet(f"{folder}/level={level}")
        if last:
            return spark.read.parquet(folder).filter("settled").select("item", "sequence_id", "offset")
        left = spark.read.parquet(f"{folder}/level={level}").filter("not settled").select("item", "length")
        before, level = n, level + 1


def _evolve(items: DataFrame, capacity: int, level: int) -> DataFrame:
    """Pack every region on its islands and keep the best: region, item, length, sequence_id, offset, filled."""
    rows = "region long, island int, origin int, item long, length long, bin int"

    def epoch(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["origin", "item"], ignore_index=True)
        packings = group["bin"].to_numpy().reshape(group["origin"].nunique(), -1)
        first = group.iloc[:packings.shape[1]].copy()
        seed = np.random.default_rng([level, int(key[0]), int(key[1]), int(packings[0][0] >= 0)])
        first["bin"] = evolve(first["length"].to_numpy(), [p for p in packings if p[0] >= 0], capacity, seed)
        return first.assign(origin=first["island"])

    def best(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["island", "item"], ignore_index=True)
        packings = group["bin"].to_numpy().reshape(group["island"].nunique(), -1)
        first = group.iloc[:packings.shape[1]]
        lengths = first["length"].to_numpy()
        chosen = max(packings, key=lambda p: fitness(lengths, p))
        out = first[["region", "item", "length"]].assign(bin=chosen.astype(np.int64)).sort_values(["bin", "item"])
        sizes = out.groupby("bin")["length"]
        out["offset"] = sizes.cumsum() - out["length"]
        out["filled"] = sizes.transform("sum")
        out["sequence_id"] = (level << 56) + (int(key[0]) << 20) + out["bin"]
        return out.drop(columns="bin")

    island = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    packings = items.select("region", island, F.lit(0).alias("origin"), "item", "length", F.lit(-1).alias("bin"))
    for i in range(EPOCHS):
        if i:  # the best packing stays and also migrates to the next island
            to = F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)).alias("island")
            packings = packings.select("region", to, "origin", "item", "length", "bin")
        packings = packings.groupBy("region", "island").applyInPandas(epoch, rows)
    return packings.groupBy("region").applyInPandas(
        best, "region long, item long, length long, offset long, filled long, sequence_id long")


def evolve(lengths: np.ndarray, migrants: list[np.ndarray], capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Bin number of every piece in the best packing that one epoch on an island finds."""
    population = list(migrants)
    while len(population) < POPULATION:
        noise = rng.uniform(0.8, 1.0, len(lengths)) if population else 1.0
        order = np.argsort(-lengths * noise, kind="stable")
        population.append(_best_fit(lengths, order, np.full(len(lengths), -1), capacity))
    fewest = -(-int(lengths.sum()) // capacity)
    for _ in range(GENERATIONS):
        population.sort(key=lambda p: fitness(lengths, p), reverse=True)
        if population[0].max() + 1 <= fewest:
            break
        giver, taker = rng.choice(len(population), 2, replace=False)
        child = crossover(lengths, population[giver], population[taker], capacity, rng)
        if fitness(lengths, child) > fitness(lengths, population[-1]):
            population[-1] = child
    return max(population, key=lambda p: fitness(lengths, p)).astype(np.int32)


def fitness(lengths: np.ndarray, packing: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better; among equals, unevenly filled ones leave room to improve."""
    filled = np.bincount(packing, weights=lengths)
    return -len(filled), float((filled ** 2).sum())


def crossover(lengths, giver, taker, capacity, rng) -> np.ndarray:
    """``taker`` with about half of the well-filled bins of ``giver``."""
    filled = np.bincount(giver, weights=lengths)
    injected = (filled >= np.median(filled)) & (rng.random(len(filled)) < 0.5)
    carried = injected[giver]
    broken = np.bincount(taker[carried], minlength=taker.max() + 1) > 0
    displaced = broken[taker] & ~carried
    child = np.where(carried, giver + taker.max() + 1, taker)
    child[displaced] = -1
    order = np.flatnonzero(displaced)
    return _best_fit(lengths, order[np.argsort(-lengths[order], kind="stable")], child, capacity)


def _best_fit(lengths: np.ndarray, order: np.ndarray, packing: np.ndarray, capacity: int) -> np.ndarray:
    """Place the pieces of ``order`` where they leave the least room; bins are renumbered from 0."""
    placed = packing >= 0
    names, numbers = np.unique(packing[placed], return_inverse=True)
    packing = packing.copy()
    packing[placed] = numbers
    bins = len(names)
    free = capacity - np.bincount(numbers, weights=lengths[placed], minlength=bins).astype(np.int64)
    rooms = sorted(((free << 32) + np.arange(bins)).tolist())
    found = []
    for length in lengths[order].tolist():
        at = bisect_left(rooms, length << 32)
        if at < len(rooms):
            room = rooms.pop(at)
        else:
            room = (capacity << 32) + bins
            bins += 1
        found.append(room & 0xFFFFFFFF)
        insort(rooms, room - (length << 32))
    packing[order] = found
    return packing


def run_packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, base, "documents"), tokenizer)


ship_by_value(sys.modules[__name__])
