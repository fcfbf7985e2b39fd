"""Access to the fleet's stored tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, base: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """Table ``name`` as a stream of its files, oldest first; files that are added later follow."""
    schema = read_table(spark, base, name).schema
    # A stream takes a single file only by a pattern.
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{base.rstrip('/')}/{name}.parquet*")
