"""Exact top-k search by inner product with block-at-a-time pruning.

Every vector component is a term with a weight.  Vectors are ordered by their
strongest term and cut into groups of equal size, and these into blocks.  The
summed term maxima of a group or block are an upper bound of every score inside.

Each query first searches the group with the best bound, which gives it a k-th
score to beat.  It then goes only to the groups whose bound reaches that score.
Inside a group, blocks are scored through their forward index, best bound
first, until the bounds fall below the k-th score so far.  Vectors are shuffled
to their group once; queries pass by them in batches, however many there are.

Defined cases: vectors that are null or hold a null or non-finite component,
and rows without an id, take no part; missing components of shorter vectors
count as zero; a query never finds rows of its own id; repeated rows count
once, and a query id with several vectors asks for the smallest of them; equal scores go to the
smaller id; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.session import run_folder, ship_by_value
from fleetscope.sources.tables import read_table

GROUP_VECTORS = 16384
GROUP_BOUNDS = 4096
BLOCK_VECTORS = 256


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Best ``k`` vectors of every query: query_id, rank (from 1), vec_id, score.

    Both tables have columns (id, weights).  Scores are exact as long as they
    and their products are whole numbers below 2**53.
    """
    weights = F.col("weights").cast("array<double>").alias("weights")
    vectors = vectors.select("id", weights).distinct()
    queries = queries.select("id", weights).groupBy("id").agg(F.min("weights").alias("weights"))
    size = vectors.agg(F.count("id").alias("rows"), F.max(F.size("weights")).alias("width")).first()
    groups, width = max(1, -(-size.rows // GROUP_VECTORS)), max(1, size.width or 0)
    vectors = _grouped(vectors, groups)
    bounds = vectors.mapInPandas(lambda rows: _extremes(rows, width), "part long, weights array<double>").groupBy(
        "part").applyInPandas(_merged, "part long, weights array<double>")
    parts = -(-groups // GROUP_BOUNDS)
    bounds = bounds.select(F.pmod("part", F.lit(parts)).alias("part"), F.col("part").alias("id"), "weights")

    def search(asked: DataFrame, best_only: bool) -> DataFrame:
        asked = asked.withColumn("part", F.explode(F.array(*[F.lit(p).cast("long") for p in range(parts)])))
        sent = _meet(bounds, asked, parts, lambda kept: _matrix(kept["weights"], 2 * width),
                     lambda kept, most, some: _groups_in_reach(kept, most, some, width, best_only),
                     "part long, id long, weights array<double>, kth double")
        found = _meet(vectors, sent, groups, lambda kept: _blocks(kept, width),
                      lambda kept, blocks, some: _best_in_group(blocks, some, width, k), "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    first = search(queries.withColumn("kth", F.lit(float("-inf"))), best_only=True).filter(F.col("rank") == k)
    first = first.select(F.col("query_id").alias("id"), F.col("score").alias("kth"))
    known = queries.join(first, "id", "left").fillna(float("-inf"), ["kth"])
    return search(known, best_only=False).select("query_id", "rank", "vec_id", "score")


def _grouped(vectors: DataFrame, groups: int) -> DataFrame:
    """Vectors with their group as ``part``, written once: of equal size, and alike in their strongest term."""
    sizes = F.transform("weights", lambda x: F.abs(x))
    term = F.array_position(sizes, F.array_max(sizes))
    rising = F.try_element_at("weights", term.cast("int")) > 0
    folder = f"{run_folder(vectors.sparkSession, 'vector_groups')}/vectors"
    vectors.repartitionByRange(groups, term, rising, "id").withColumn(
        "part", F.spark_partition_id().cast("long")).write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def _meet(kept: DataFrame, asked: DataFrame, parts: int, prepare, answer, schema: str) -> DataFrame:
    """Answers to the ``asked`` rows of every part from its ``kept`` rows.

    The kept rows of a part, a bounded number, come first and are prepared
    once; the asked rows follow in batches, so that any number fits in memory.
    """
    rows = kept.select("part", F.lit(False).alias("asked"), "id", "weights", F.lit(None).cast("double").alias("kth"))
    rows = rows.unionByName(asked.select("part", F.lit(True).alias("asked"), "id", "weights", "kth"))

    def stream(batches):
        part, waiting, ready = None, [], None
        for batch in batches:
            for (at, is_asked), some in batch.groupby(["part", "asked"]):
                if at != part:
                    part, waiting, ready = at, [], None
                if not is_asked:
                    waiting.append(some)
                elif waiting or ready:
                    if waiting:
                        known = pd.concat(waiting)
                        waiting, ready = [], (known["id"].to_numpy(np.int64), prepare(known))
                    yield answer(*ready, some)

    return rows.repartition(parts, "part").sortWithinPartitions("part", "asked").mapInPandas(stream, schema)


def _matrix(weights: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(weights), width))
    for row, w in zip(out, weights):
        row[:len(w)] = w[:width]
    return out


def _extremes(batches, width: int):
    """Greatest and negated least weight of every term, for each part of a batch."""
    for batch in batches:
        for part, rows in batch.groupby("part"):
            forward = _matrix(rows["weights"], width)
            yield pd.DataFrame({"part": [part], "weights": [np.concatenate([forward.max(axis=0), -forward.min(axis=0)])]})


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"part": rows["part"].iloc[:1], "weights": [np.max(np.stack(rows["weights"]), axis=0)]})


def _groups_in_reach(groups: np.ndarray, most: np.ndarray, asked: pd.DataFrame, width: int, best_only: bool) -> pd.DataFrame:
    """Every query with each group that may hold one of its best vectors, or with the most promising one."""
    wanted = _matrix(asked["weights"], width)
    bounds = np.hstack([wanted.clip(min=0), -wanted.clip(max=0)]) @ most.T
    if best_only:
        query, group = np.arange(len(asked)), bounds.argmax(axis=1)
    else:
        query, group = np.nonzero(bounds >= asked["kth"].to_numpy()[:, None])
    return asked[["id", "weights", "kth"]].iloc[query].assign(part=groups[group])[["part", "id", "weights", "kth"]]


def _blocks(candidates: pd.DataFrame, width: int):
    """Forward index of a group in blocks of like vectors, with the greatest and least weight of every term."""
    ids, forward = candidates["id"].to_numpy(np.int64), _matrix(candidates["weights"], width)
    strongest = np.abs(forward).argmax(axis=1)
    order = np.lexsort((ids, forward[np.arange(len(ids)), strongest] > 0, strongest))
    ids, forward = ids[order], forward[order]
    starts = np.arange(0, len(ids), BLOCK_VECTORS)
    return ids, forward, starts, np.maximum.reduceat(forward, starts), np.minimum.reduceat(forward, starts)


def _best_in_group(blocks, asked: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """Best ``k`` candidates of every query that reach its k-th score so far, block by block."""
    ids, forward, starts, most, least = blocks
    names, wanted = asked["id"].to_numpy(np.int64), _matrix(asked["weights"], width)
    bounds = wanted.clip(min=0) @ most.T + wanted.clip(max=0) @ least.T
    by_bound = np.argsort(-bounds, axis=1, kind="stable")
    everyone, kth = np.arange(len(names)), asked["kth"].to_numpy(copy=True)
    query, vector, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for turn in by_bound.T:
        active = everyone[bounds[everyone, turn[everyone]] >= kth[everyone]]
        everyone = active  # later blocks have lower bounds still
        if not len(active):
            break
        parts = [(query, vector, score)]
        for block in np.unique(turn[active]):
            own, rows = active[turn[active] == block], slice(starts[block], starts[block] + BLOCK_VECTORS)
            scores = wanted[own] @ forward[rows].T
            q, v = np.nonzero((scores >= kth[own, None]) & (ids[rows] != names[own, None]))
            parts.append((own[q], ids[rows][v], scores[q, v]))
        query, vector, score = map(np.concatenate, zip(*parts))
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kth[query[rank == k - 1]] = score[rank == k - 1]
        query, vector, score = query[rank < k], vector[rank < k], score[rank < k]
    return pd.DataFrame({"query_id": names[query], "vec_id": vector, "score": score})


def whole_weights(embedding: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if one is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def run_nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Five nearest vectors of every fiftieth row of ``embeddings``."""
    vectors = read_table(spark, base, "embeddings").select(
        F.col("vec_id").alias("id"), whole_weights(F.col("embedding"), 256).alias("weights")).dropna()
    found = search_top_k(vectors, vectors.filter("id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("long"))


ship_by_value(sys.modules[__name__])
