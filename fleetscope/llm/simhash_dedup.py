"""Near-duplicate detection with SimHash fingerprints and covering-code anchors.

Fingerprints that differ in few bits are found without comparing all pairs.
The 64 bits are cut into parts so that two linked fingerprints differ in at
most one bit of some part.  The codewords of a Hamming code serve as anchors
of a part: every value lies within one bit (the covering radius) of a
codeword, so two values one bit apart are both within two bits (radius plus
threshold) of a common anchor.  Fingerprints are copied to every anchor in
that reach and compared there over all 64 bits.

Inside an anchor a search from each fingerprint reports a spanning forest of
the links, never all pairs.  Anchors with very many fingerprints are cut into
pairs of blocks, so that no task holds one whole.

Defined cases: a null text, an empty text and one without words have
fingerprint zero and are linked like any other; texts with fewer words than a
shingle hash the whole word sequence; equal rows are linked; an empty table
gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import re
import sys
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.components import connected_components
from fleetscope.session import run_folder, ship_by_value
from fleetscope.sources.tables import read_table

BLOCK = 4096
_SPACE = re.compile(rb"[ \t-\r]")
_PIECE_BYTES = 1 << 22


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """One row per document: id, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    links = near_links(distinct.select("fingerprint"), max_bits, block)
    first, second = (distinct.select(F.col("fingerprint").alias(c), F.col("first_id").alias(f"{c}_id")) for c in "ab")
    by_id = links.join(first, "a").join(second, "b").select("a_id", "b_id")
    components = connected_components(by_id).withColumnRenamed("node", "first_id")
    distinct = distinct.join(components, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(distinct, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """SimHash of every whole text: rows (id, fingerprint)."""
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def hashed(batches):
        for batch in batches:
            values = [simhash(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "fingerprint": np.array(values, np.uint64).view(np.int64)})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(hashed, f"id {id_type}, fingerprint long")


def simhash(text: str, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 if it is set in over half of the shingle hashes."""
    data = text.encode("utf-8", "surrogatepass").lower()  # bytes.lower changes A-Z only
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for words in _word_lists(data):
        words = carried + words
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
        ones += _bit_counts(shingles)
        total += len(shingles)
        carried = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not total and carried:
        ones, total = _bit_counts([b" ".join(carried)]), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _word_lists(data: bytes):
    """Words of a text, a few megabytes at a time, so that very long texts need little memory."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + _PIECE_BYTES)
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def _bit_counts(shingles: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def near_links(distinct: DataFrame, max_bits: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart."""
    spark = distinct.sparkSession

    def to_anchors(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for anchor, who in anchors(values, max_bits):
                yield pd.DataFrame({"anchor": anchor, "fingerprint": values[who].view(np.int64)})

    placed = distinct.mapInPandas(to_anchors, "anchor long, fingerprint long")
    folder = run_folder(spark, "anchors")
    crowded = placed.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > block)
    crowded.select("anchor", F.ceil(F.col("n") / block).cast("int").alias("blocks")).write.parquet(folder)
    crowded = spark.read.parquet(folder)
    if not crowded.isEmpty():
        mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least(other, "mine").alias("x"), F.greatest(other, "mine").alias("y")))
        split = placed.join(crowded, "anchor").withColumn("mine", mine).select(
            "anchor", F.explode(pairs).alias("pair"), "fingerprint")
        placed = placed.join(crowded, "anchor", "left_anti").select("anchor", F.lit(-1).alias("pair"), "fingerprint")
        placed = placed.unionByName(split.select(
            "anchor", F.xxhash64("pair.x", "pair.y").alias("pair"), "fingerprint"))
        # Anchors, and pairs of blocks of one, are compared apart from each other.
        placed = placed.select(F.xxhash64("anchor", "pair").alias("anchor"), "fingerprint")

    def compare(batches):
        rest = pd.DataFrame({"anchor": np.empty(0, np.int64), "fingerprint": np.empty(0, np.int64)})
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True) if len(rest) else batch
            at = rows["anchor"].to_numpy()
            done = int(np.searchsorted(at, at[-1])) if len(at) else 0
            rest = rows.iloc[done:]
            yield links_in_order(at[:done], rows["fingerprint"].to_numpy()[:done], max_bits)
        yield links_in_order(rest["anchor"].to_numpy(), rest["fingerprint"].to_numpy(), max_bits)

    ordered = placed.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInPandas(compare, "a long, b long").distinct()


def anchors(values: np.ndarray, max_bits: int):
    """Anchors in reach of each fingerprint, as (anchor ids, positions in ``values``).

    With ``max_bits // 2 + 1`` parts, linked fingerprints differ in at most one
    bit of some part.  A part uses the longest Hamming code that fits; bits
    beyond its length are not looked at there.
    """
    parts = max_bits // 2 + 1
    width = 64 // parts
    length = (1 << (width + 1).bit_length() - 1) - 1
    for part in range(parts):
        bits = (values >> np.uint64(part * width)) & np.uint64((1 << length) - 1)
        syndrome = np.zeros(len(bits), np.int64)
        for i in range(length):
            syndrome ^= np.where((bits >> np.uint64(i)) & np.uint64(1), i + 1, 0)
        everyone = np.arange(len(bits))
        flip = lambda position: np.where(position > 0, np.uint64(1) << (np.maximum(position, 1) - 1).astype(np.uint64), np.uint64(0))
        name = lambda word: (word.astype(np.int64) * parts + part) if parts > 1 else word.view(np.int64)
        yield name(bits ^ flip(syndrome)), everyone
        for i in range(1, length + 1):  # two flips i and j with i xor j equal to the syndrome
            j = syndrome ^ i
            who = everyone[(j > i) & (syndrome > 0)]
            if len(who):
                yield name(bits[who] ^ flip(np.full(len(who), i)) ^ flip(j[who])), who


def links_in_order(anchor: np.ndarray, fingerprint: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Spanning links inside each run of equal anchors."""
    values = fingerprint.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(anchor)])
    pairs = starts[sizes == 2]
    pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
    a, b = [values[pairs]], [values[pairs + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        for x, near in spanning_links(values[start:start + size], max_bits):
            a.append(np.full(len(near), x))
            b.append(near)
    return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})


def spanning_links(values: np.ndarray, max_bits: int):
    """Each fingerprint with the not yet reached ones near it: links of a spanning forest."""
    left, reached = values, []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        x = reached.pop()
        near = np.bitwise_count(left ^ x) <= max_bits
        if near.any():
            yield x, left[near]
            reached.extend(left[near])
            left = left[~near]


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among ``documents``: 3-word shingles, at most 3 differing bits."""
    linked = link_near_duplicates(read_table(spark, base, "documents"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


ship_by_value(sys.modules[__name__])
