"""Whitening of embeddings along their principal components.

The covariance matrix is never formed.  Its leading eigenvectors come from
Chebyshev-filtered subspace iteration: a block of directions is multiplied by
the covariance in passes over the distributed vectors, the passes follow a
Chebyshev recurrence that damps the unwanted part of the spectrum, and QR with
a Rayleigh-Ritz step turns the block into eigenvector estimates.  The work ends
when the residual of every wanted pair certifies it.

A task sends the driver's sums one matrix of (dimensions x block) cells, and
Spark adds these up cell by cell, so the driver holds a single such matrix
however many vectors there are.

Defined cases: vectors that are null or hold a null or non-finite component
take no part; missing components of shorter vectors count as zero; equal
vectors count once in the fit, but every row gets its own result, rows without
an id or with a repeated id included; directions without any variance are left
out, so fewer distinct vectors than dimensions give fewer components, and a
single vector or an empty table gives an empty result; further columns are
ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.topk_search import whole_weights
from fleetscope.session import run_folder, ship_by_value
from fleetscope.sources.tables import read_table

BLOCK = 3  # directions in the block for each wanted component
DEGREE = 10
CERTIFIED = 1e-10
EXACT = 1e-14
ROUNDS = 200


@dataclass
class Whitening:
    """Centre, unit eigenvectors (columns) and eigenvalues of the distinct vectors."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.count)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _product(fit: DataFrame, mean: np.ndarray, left: np.ndarray | None, right: np.ndarray | None) -> np.ndarray:
    """Sum over all centred rows x of (x left)ᵀ(x right); None stands for the identity."""
    width = len(mean)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _rows(batch.column(0), width) - mean
            here = (x if left is None else x @ left).T @ (x if right is None else x @ right)
            total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    cells = fit.select("weights").mapInArrow(part, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros((width if left is None else left.shape[1], width if right is None else right.shape[1]))
    for row in cells.collect():
        out.flat[row.cell] = row.value
    return out


def leading_eigenpairs(multiply, width: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Largest ``wanted`` eigenvalues, falling, and their unit eigenvectors as columns.

    ``multiply`` applies a positive semidefinite matrix to a block of columns.
    """
    block = min(width, BLOCK * wanted)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, block)))[0]
    best = np.inf
    for _ in range(ROUNDS):
        vq = multiply(q)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        top = max(values[0], np.finfo(float).tiny)
        residual = np.linalg.norm(vq - q * values, axis=0)[:wanted].max() / top
        # Certified pairs still improve until rounding stops them.
        if residual <= EXACT or (best <= CERTIFIED and residual > best / 2):
            return values[:wanted], q[:, :wanted]
        best = min(best, residual)
        q = np.linalg.qr(_damped(multiply, q, vq, top, max(values[-1], 1e-12 * top)))[0]
    raise ArithmeticError(f"eigenvectors are not certified: the residual is still {best:.1e}")


def _damped(multiply, q: np.ndarray, vq: np.ndarray, top: float, cut: float) -> np.ndarray:
    """Chebyshev polynomial of the matrix applied to ``q``; it is small on eigenvalues from 0 to ``cut``."""
    centre = half = cut / 2
    reach = (top - centre) / half
    # Beyond this growth, rounding errors of the strongest direction would cover the weaker ones.
    degree = int(np.clip(np.log(1e10) / np.arccosh(max(reach, 1 + 1e-9)), 1, DEGREE))
    first = scale = half / (top - centre)
    before, now = q, (vq - centre * q) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - centre * now) * (2 * following / half) - before * (scale * following)
        scale = following
    return now


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Whitening fitted on the distinct ``weights`` (arrays of whole numbers, equally long)."""
    spark = vectors.sparkSession
    folder = run_folder(spark, "whitening")
    vectors.select("weights").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    sums = fit.select(F.posexplode("weights").alias("dim", "w")).groupBy("dim").agg(F.sum("w").alias("s"), F.count("*").alias("n")).collect()
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    total = np.zeros(len(sums), np.int64)
    for row in sums:
        total[row.dim] = row.s
    count = sums[0].n
    mean = total / count
    values, directions = leading_eigenpairs(lambda q: _product(fit, mean, None, q) / count, len(total), min(components, len(total)))
    kept = values > 1e-10 * max(values[0], 1e-300)
    values, directions = values[kept], directions[:, kept]
    spread = fit.select(F.posexplode("weights").alias("dim", "w")).groupBy("dim").agg(F.var_pop("w").alias("v")).agg(F.sum("v")).first()[0]
    scaled = directions / np.sqrt(values)
    error = np.abs(_product(fit, mean, scaled, scaled) / count - np.eye(len(values))).max(initial=0.0)
    return Whitening(count, total, directions, values, float(spread), float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector and component: id, component (from 1), deviation, whitened, explained.

    ``deviation`` is the squared distance from the centre times the square of
    the number of distinct vectors, exact as a whole number; beyond 64 bits it
    raises an error.
    """
    n, sums, width = int(model.count), model.sums, len(model.sums)
    scaled, mean, found = model.directions / np.sqrt(model.variances), model.mean, len(model.variances)
    explained = model.variances / (model.trace or 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not found:
                continue
            x = _rows(batch.column(1), width)
            deviation = (n * n * (x * x).sum(axis=1).astype(object) - 2 * n * (x @ sums).astype(object)
                         + sum(int(s) ** 2 for s in sums)).astype(np.int64)
            rows = np.repeat(np.arange(batch.num_rows), found)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), batch.num_rows)),
                pa.array(deviation[rows]), pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, batch.num_rows)),
            ], ["id", "component", "deviation", "whitened", "explained"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "weights").mapInArrow(
        project, f"id {kind}, component int, deviation long, whitened double, explained double")


def equally_long(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``weights`` filled up with zeros to the longest length."""
    width = vectors.agg(F.max(F.size("weights"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("weights"))
    return vectors.withColumn("weights", F.concat("weights", missing))


def run_whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable row of ``embeddings`` on the 16 strongest components, scaled to unit variance."""
    vectors = equally_long(read_table(spark, base, "embeddings").select(
        F.col("vec_id").alias("id"), whole_weights(F.col("embedding"), 64).alias("weights")).filter("weights is not null"))
    model = fit_whitening(vectors, 16)
    return whiten(vectors, model).select(
        F.col("id").alias("vec_id"), "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(model.identity_error).alias("identity_error"))


ship_by_value(sys.modules[__name__])
