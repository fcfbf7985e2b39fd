"""Ranking of documents for text queries, scored once for each distinct bag of words.

A document matters to a query only through the query's own words.  Every
document is therefore reduced to the words that some query holds, as a bag of
(word, frequency) pairs, and to a whole number for its length.  Documents that
agree in both form a class: a hash of the bag finds it and the bag itself
verifies it.  Each class is scored once against all queries, and only the
classes that win are expanded to their documents, smallest id first.

Queries are taken in blocks of bounded size, so that the words of one block fit
every task; documents are read once a block.  Word statistics always cover all
documents.

Defined cases: a null or empty text has no words and is never found; very long
texts are read in slices, cut between words; repeated rows count as documents
of their own; documents with equal scores are ordered by id, those without an id
last; queries without an id, without text or without known words find
nothing; a repeated query is answered once, and different texts of one id count
as one longer query; empty tables give an empty result; further columns are
ignored.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.session import run_folder, ship_by_value
from fleetscope.sources.tables import read_table

BLOCK_BYTES = 1 << 22  # text of the queries in one block; one longer query is a block of its own
SLICE_BYTES = 1 << 20
SCORED_CELLS = 1 << 21
#: Letters and digits of ASCII in lower case, everything else of ASCII as a blank; other bytes belong to words.
FOLDED = bytes(b if chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """Words of a UTF-8 text, in lists of bounded size."""
    text = text.translate(FOLDED)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def rank_documents(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Best ``k`` documents of every query with a score above zero: query_id, rank (from 1), id, score.

    Both tables have columns (id, text); the ids are whole numbers.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = spark.createDataFrame([], "query_id long, rank int, id long, score long")
    for block in _query_blocks(queries):
        found = found.unionByName(_rank_block(docs, block, k))
    return found


def _query_blocks(queries: DataFrame) -> Iterator[dict[int, Counter]]:
    """Word counts of the queries by id, a block at a time; the driver holds one block."""
    block, size = {}, 0
    rows = queries.select(F.col("id").cast("long"), F.col("text").cast("binary").alias("text")).dropna().distinct()
    for row in rows.sort("id", "text").toLocalIterator():
        if size > BLOCK_BYTES and row.id not in block:
            yield block
            block, size = {}, 0
        counts = block.setdefault(row.id, Counter())
        for words in words_of(bytes(row.text)):
            counts.update(words)
        size += len(row.text)
    if any(block.values()):
        yield block


def _rank_block(docs: DataFrame, block: dict[int, Counter], k: int) -> DataFrame:
    spark = docs.sparkSession
    folder = run_folder(spark, "lexical_ranking")
    names = {word: number for number, word in enumerate(sorted(set().union(*block.values())))}
    _bags(docs, names).write.parquet(f"{folder}/bags")
    bags = spark.read.parquet(f"{folder}/bags").filter("words > 0")
    documents, length = bags.agg(F.count("*"), F.sum("words")).first()
    relative = F.expr(f"25L + (75L * words * {documents}L) div {max(1, length or 0)}L")
    sized = bags.filter("octet_length(bag) > 0").select("id", "bag", relative.alias("length"), F.xxhash64("bag").alias("hash"))
    # Equal bags meet inside the tasks first, so a text of many copies is no burden.
    classes = sized.groupBy("hash", "length", "bag").agg(F.count("*").alias("size"), F.min("id").alias("id"))
    classes.withColumn("class", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    queries = _Queries(block, names, _word_counts(classes, len(names)), documents)
    _best(_scored(classes, queries, k), k).write.parquet(f"{folder}/winners")
    winners = spark.read.parquet(f"{folder}/winners").select("query_id", "class", "score")
    won = classes.join(winners.select("class").distinct(), "class", "left_semi").select("hash", "length", "bag", "class")
    first = Window.partitionBy("class").orderBy(F.asc_nulls_last("id"))
    members = sized.join(won, ["hash", "length", "bag"]).select("class", "id").withColumn("place", F.row_number().over(first))
    return _best(winners.join(members.filter(F.col("place") <= k), "class"), k).select("query_id", "rank", "id", "score")


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _bags(docs: DataFrame, names: dict[bytes, int]) -> DataFrame:
    """Number of words of every document, and its bag: pairs of (word number, frequency) as 32-bit numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1):
                size, counts = 0, Counter()
                for words in words_of(text.as_py() or b""):
                    size += len(words)
                    counts.update(map(names.get, words))
                counts.pop(None, None)
                sizes.append(size)
                bags.append(np.array(sorted(counts.items()), np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["id", "words", "bag"])

    return docs.select("id", "text").mapInArrow(count, "id long, words long, bag binary")


def _unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and frequency of every pair in a column of bags."""
    bags = bags.to_pylist()
    pairs = np.frombuffer(b"".join(bags), np.uint32).reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), [len(bag) // 8 for bag in bags]), pairs[:, 0], pairs[:, 1]


def _word_counts(classes: DataFrame, words: int) -> np.ndarray:
    """Number of documents that hold each word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(words, np.int64)
        for batch in batches:
            row, word, _ = _unpacked(batch.column(0))
            np.add.at(total, word, batch.column(1).to_numpy()[row])
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "documents"])

    out = np.zeros(words, np.int64)
    for row in classes.select("bag", "size").mapInArrow(count, "word long, documents long").groupBy("word").agg(
            F.sum("documents").alias("documents")).collect():
        out[row.word] = row.documents
    return out


class _Queries:
    """For each word its weight and the queries that hold it, with repeats."""

    def __init__(self, block: dict[int, Counter], names: dict[bytes, int], holding: np.ndarray, documents: int):
        self.ids = np.array(list(block), np.int64)
        found = np.array(sorted((names[word], query, times) for query, counts in enumerate(block.values())
                                for word, times in counts.items()), np.int64).reshape(-1, 3)
        self.starts = np.searchsorted(found[:, 0], np.arange(len(names) + 1))
        self.query, self.times = found[:, 1], found[:, 2]
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def scores(self, row: np.ndarray, word: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Score of every query (rows) and bag (columns)."""
        value = self.weights[word] * ((1_000_000_000 * times) // (1000 * times + 8 * length[row]))
        each = self.starts[word + 1] - self.starts[word]
        pair = np.repeat(np.arange(len(word)), each)
        place = np.arange(len(pair)) + np.repeat(self.starts[word] - (np.cumsum(each) - each), each)
        out = np.zeros((len(self.ids), len(length)), np.int64)
        np.add.at(out, (self.query[place], row[pair]), value[pair] * self.times[place])
        return out


def _scored(classes: DataFrame, queries: _Queries, k: int) -> DataFrame:
    """Best ``k`` classes of every query within each task; the class's smallest id breaks ties."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((4, 0), np.int64)  # query, class, smallest id, score
        least = np.ones(len(queries.ids), np.int64)
        for batch in batches:
            row, word, times = _unpacked(batch.column(0))
            length, number = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            first = batch.column(3).fill_null(np.iinfo(np.int64).max).to_numpy()
            work = np.bincount(row, queries.starts[word + 1] - queries.starts[word], len(length)) + len(queries.ids)
            share = np.cumsum(work) // SCORED_CELLS
            cuts = np.r_[0, np.flatnonzero(np.diff(share)) + 1, len(length)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                own = slice(*np.searchsorted(row, [start, end]))
                scores = queries.scores(row[own] - start, word[own], times[own], length[start:end])
                if end - start > k:
                    least = np.maximum(least, np.partition(scores, end - start - k, axis=1)[:, end - start - k])
                query, place = np.nonzero(scores >= least[:, None])
                new = np.stack([query, number[start + place], first[start + place], scores[query, place]])
                best = np.concatenate([best, new], axis=1)
                best = best[:, np.lexsort((best[2], -best[3], best[0]))]
                rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                last = rank == k - 1
                least[best[0, last]] = np.maximum(least[best[0, last]], best[3, last])
                best = best[:, rank < k]
        ids = pa.array(best[2], mask=best[2] == np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[best[0]]), pa.array(best[1]), ids, pa.array(best[3])],
                                         ["query_id", "class", "id", "score"])

    return classes.select("bag", "length", "class", "id").mapInArrow(search, "query_id long, class long, id long, score long")


def run_benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """Ten best matching documents of every ``benchmark`` item, to find passages that leaked into the corpus."""
    docs = read_table(spark, base, "documents").select(F.col("doc_id").alias("id"), "text")
    items = read_table(spark, base, "benchmark").select(F.col("item_id").alias("id"), "text")
    found = rank_documents(docs, items, 10)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


ship_by_value(sys.modules[__name__])
