"""Latency histograms: bucket-array statistics, rebucketing, merging and quantiles.

Per-row work uses Spark's array functions (``aggregate``, ``transform``,
``filter``, ``zip_with``) and needs no shuffle.  Rebucketing fine timer
buckets, which would take thousands of interpreted lambda calls per row, is a
vectorised pandas UDF.  Merging is an ordinary partial + final sum.
Quantiles collect at most one entry per bucket bound per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import ieee

# Cumulative latency bucket bounds in microseconds used by exported timers.
LATENCY_BOUNDS_US = [
    35, 60, 103, 179, 310, 535, 924, 1597, 2759, 4768, 8239, 14237, 24601, 42510,
    73457, 126934, 219342, 379022, 654949, 1131752, 1955666, 3379391, 5839588,
    10090808, 17436917,
]

QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.98, 0.99, 0.999)
_PCT_NAMES = ("p50", "p75", "p90", "p95", "p98", "p99", "p999")


def _at(arr: Column, i) -> Column:
    """1-based array access that is null out of bounds (also under ANSI mode)."""
    return F.try_element_at(arr, i if isinstance(i, Column) else F.lit(i))


def standard_offsets() -> list[int]:
    """All bucket offsets that fit in a long: 1, then max(prev + 1, round(1.2 * prev))."""
    out = [1]
    while (after := max(out[-1] + 1, int(out[-1] * 1.2 + 0.5))) < 2 ** 63:
        out.append(after)
    return out


_OFFSETS = standard_offsets()


def bound_number(le: Column) -> Column:
    """Numeric value of a bucket bound text; '+Inf' is infinity, junk is null."""
    return F.when(F.lower(F.trim(le)).isin("+inf", "inf"), F.lit(float("inf"))).otherwise(le.try_cast("double"))


def bucket_stats(df: DataFrame, counts: str = "counts", name: str = "stats") -> DataFrame:
    """Add the statistics of a bucket-count array over the standard offsets.

    Adds struct column ``name`` with ``count, min, max, mean, stddev, p50, p75,
    p90, p95, p98, p99, p999`` (longs, stddev -1).  It is null when the
    overflow (last) slot is not empty, which rejects the row, or when the
    array is null.  All-zero input gives zeros.  Intermediate arrays are
    separate projections so each is computed once per row.
    """
    zero = F.lit(0).cast("long")
    offsets = F.array(*[F.lit(o).cast("long") for o in _OFFSETS])
    d = df.withColumn("_c", F.transform(F.col(counts), lambda x: F.coalesce(x, zero)))
    d = d.withColumn("_n", F.size("_c"))
    d = d.withColumn("_body", F.slice("_c", 1, F.greatest(F.col("_n") - 1, F.lit(0))))
    d = d.withColumn("_offs", F.slice(offsets, 1, F.greatest(F.col("_n") - 1, F.lit(0))))
    # running[i] = counts[0] + ... + counts[i], over the slots that have an offset
    d = d.withColumn(
        "_run",
        F.aggregate(
            F.col("_body"),
            F.array().cast("array<long>"),
            lambda acc, x: F.concat(acc, F.array(F.coalesce(_at(acc, -1), zero) + x)),
        ),
    )
    d = d.withColumn("_tot", F.aggregate(F.col("_c"), zero, lambda a, x: a + x))
    idx = F.sequence(F.lit(0), F.greatest(F.col("_n") - 2, F.lit(0)))
    d = d.withColumn("_nonempty", F.filter(idx, lambda i: _at(F.col("_body"), i + 1) > 0))

    def pct(p: float) -> Column:
        need = F.ceil(F.lit(p) * F.col("_tot"))
        hit = F.filter(idx, lambda i: _at(F.col("_run"), i + 1) >= need)
        return _at(F.col("_offs"), _at(hit, 1) + 1)

    first = _at(F.col("_nonempty"), 1)
    last = _at(F.col("_nonempty"), -1)
    weighted = F.aggregate(
        F.zip_with(F.col("_body"), F.col("_offs"), lambda x, o: x * o),
        F.lit(0).cast("double"),
        lambda a, y: a + y.cast("double"),
    )
    stats = F.struct(
        F.col("_tot").alias("count"),
        F.when(first == 0, zero).otherwise(_at(F.col("_offs"), first) + 1).alias("min"),
        _at(F.col("_offs"), last + 1).alias("max"),
        F.ceil(weighted / F.col("_tot").cast("double")).cast("long").alias("mean"),
        F.lit(-1).cast("long").alias("stddev"),
        *[pct(p).alias(nm) for p, nm in zip(QUANTILES, _PCT_NAMES)],
    )
    zeros = F.struct(
        zero.alias("count"), zero.alias("min"), zero.alias("max"), zero.alias("mean"),
        F.lit(-1).cast("long").alias("stddev"),
        *[zero.alias(nm) for nm in _PCT_NAMES],
    )
    overflow = F.when(F.col("_n") > 0, _at(F.col("_c"), -1)).otherwise(zero)
    result = (
        F.when(F.col(counts).isNull(), F.lit(None))
        .when(overflow != 0, F.lit(None))
        .when(F.col("_tot") == 0, zeros)
        .otherwise(stats)
    )
    return d.withColumn(name, result).drop("_c", "_n", "_body", "_offs", "_run", "_tot", "_nonempty")


def rebucketable(offsets: Column, counts: Column) -> Column:
    """True where ``rebucket`` gives a result: both arrays present, equal lengths."""
    return offsets.isNotNull() & counts.isNotNull() & (F.size(offsets) == F.size(counts))


def _rebucket_udf(limits_ns: tuple[int, ...]):
    limits = np.array(limits_ns, dtype=np.float64)

    def one(o, c):
        if o is None or c is None or len(o) != len(c):
            return None
        off = np.asarray(o, dtype=np.float64)
        cnt = np.asarray(c, dtype=np.float64)
        cnt = np.where(np.isnan(cnt), 0.0, cnt).astype(np.int64)
        # a null offset matches no finite bound (NaN compares false) but counts in the total
        inside = off[None, :] <= limits[:, None]
        finite = (inside * cnt[None, :]).sum(axis=1)
        return np.append(finite, cnt.sum()).tolist()

    @F.pandas_udf("array<bigint>")
    def rebucket_arrays(offsets: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([one(o, c) for o, c in zip(offsets, counts)], dtype=object)

    return rebucket_arrays


def rebucket(offsets: Column, counts: Column, bounds_us=LATENCY_BOUNDS_US) -> Column:
    """Fine nanosecond buckets to cumulative microsecond buckets plus infinity.

    Bucket b is the sum of counts whose offset is at most ``1000 * b`` (null
    counts count as 0); the last entry is the total.  Null when the arrays
    differ in length or either is null.

    Timers carry up to 165 fine buckets and there are 26 bounds; Spark's
    higher-order functions run that interpreted, one lambda call per pair.
    An Arrow-batched pandas UDF does one numpy comparison per row instead.
    Filter with ``rebucketable`` rather than on this column being null, so the
    UDF is not evaluated twice.
    """
    udf = _rebucket_udf(tuple(1000 * b for b in bounds_us))
    return F.when(rebucketable(offsets, counts), udf(offsets, counts))


def bound_labels(bounds_us=LATENCY_BOUNDS_US) -> list[str]:
    return [str(b) for b in bounds_us] + ["+Inf"]


def merge_histograms(rates: DataFrame, by, le: str = "le", value: str = "value", name: str = "value") -> DataFrame:
    """Sum bucket rates across series by time, ``by`` columns and bucket bound."""
    by = list(by)
    return rates.groupBy(*by, le).agg(F.sum(value).alias(name))


def histogram_quantile(buckets: DataFrame, qs, by, le: str = "le", value: str = "value",
                       q_col: str = "q", name: str = "value") -> DataFrame:
    """Quantiles ``qs`` per group ``by`` from cumulative bucket rows.

    Buckets are sorted by numeric bound and their counts forced to be
    non-decreasing.  The result is NaN without a +Inf bucket, with fewer than
    two buckets or with a zero total.  Otherwise the first bucket reaching
    ``rank = q * total`` is found; the +Inf bucket gives the highest finite
    bound, any other is interpolated linearly inside the bucket.
    One row per group and q.  A group holds one entry per bucket bound.
    """
    by = list(by)
    g = buckets.withColumn("_b", bound_number(F.col(le)))
    # rows without a numeric bound are not buckets, but their group still gets
    # a (NaN) result; collect_list leaves the nulls out
    entry = F.when(F.col("_b").isNotNull(), F.struct(F.col("_b").alias("b"), F.col(value).cast("double").alias("v")))
    g = g.groupBy(*by).agg(F.array_sort(F.collect_list(entry)).alias("_bk"))
    g = g.select(
        *by,
        F.transform("_bk", lambda x: x["b"]).alias("_bounds"),
        F.aggregate(
            F.col("_bk"),
            F.array().cast("array<double>"),
            lambda acc, x: F.concat(acc, F.array(F.greatest(F.coalesce(_at(acc, -1), F.lit(float("-inf"))), x["v"]))),
        ).alias("_mono"),
    )
    g = g.withColumn("_n", F.size("_bounds")).withColumn("_tot", _at(F.col("_mono"), -1))
    g = g.withColumn(q_col, F.explode(F.array(*[F.lit(float(q)) for q in qs])))
    g = g.withColumn("_rank", F.col(q_col) * F.col("_tot"))
    cand = F.filter(
        F.sequence(F.lit(0), F.greatest(F.col("_n") - 2, F.lit(0))),
        lambda i: _at(F.col("_mono"), i + 1) >= F.col("_rank"),
    )
    g = g.withColumn("_i", F.coalesce(_at(cand, 1), F.col("_n") - 1))

    def bound(i):
        return _at(F.col("_bounds"), i + 1)

    def cnt(i):
        return _at(F.col("_mono"), i + 1)

    i = F.col("_i")
    lo = F.when(i > 0, bound(i - 1)).otherwise(F.lit(0.0))
    clo = F.when(i > 0, cnt(i - 1)).otherwise(F.lit(0.0))
    interp = lo + (bound(i) - lo) * ieee.div(F.col("_rank") - clo, cnt(i) - clo)
    nan = F.lit(float("nan"))
    result = (
        F.when(F.col("_n") < 2, nan)
        .when(_at(F.col("_bounds"), -1) != F.lit(float("inf")), nan)
        .when((F.col("_tot") == 0) | F.isnan("_tot"), nan)
        .when(i == F.col("_n") - 1, bound(F.col("_n") - 2))
        .when((i == 0) & (bound(F.lit(0)) <= 0), bound(F.lit(0)))
        .otherwise(interp)
    )
    return g.select(*by, q_col, result.alias(name))
