"""Running totals that stay parallel when one key holds a large share of rows.

A plain running sum is a window partitioned by the key, which puts every row
of a key into one task.  Here rows are first summed per key and coarse
bucket (a time slice); a window over the few bucket rows of each key gives
every bucket's starting offset; finally a window over key *and* bucket adds
the running sum inside the bucket.  No task ever holds more than one bucket
of one key, and the bucket must be ordered consistently with the row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys, bucket: Column, order, value: Column, name: str,
                  bucket_descending: bool = False) -> DataFrame:
    """Add ``name`` = running sum of ``value`` per ``keys`` in ``order`` (inclusive).

    ``bucket`` is a coarse, order-compatible slice of ``order`` (for example the
    hour of the timestamp); ``bucket_descending`` when the order runs from the
    newest slice to the oldest.
    """
    keys = list(keys)
    d = df.withColumn("_bucket", bucket).withColumn("_v", value)
    per = d.groupBy(*keys, "_bucket").agg(F.sum("_v").alias("_bsum"))
    border = F.col("_bucket").desc_nulls_last() if bucket_descending else F.col("_bucket").asc_nulls_last()
    before = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_before", F.coalesce(F.sum("_bsum").over(before), F.lit(0)))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # Null keys and null slices are groups like any other.
    per = per.select(*[F.col(c).alias(f"_of_{c}") for c in [*keys, "_bucket"]], "_before")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, "_bucket"]]
    out = d.join(per, same, "inner").drop(*[f"_of_{c}" for c in [*keys, "_bucket"]])
    out = out.withColumn(name, F.col("_before") + F.sum("_v").over(inner))
    return out.drop("_bucket", "_v", "_before")


def hour_bucket(ts: Column) -> Column:
    """Hour slice of a timestamp (null stays null)."""
    return F.floor(F.unix_seconds(ts) / F.lit(3600)).cast("long")
