"""Shared parameters and loaders for the report runners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.series import labels_text
from fleetscope.operators import timeseries as ts
from fleetscope.sources.tables import read_table

# Standard dashboard window for the stored history: one step per minute.
DASHBOARD_GRID = ts.Grid.of("2026-02-02T10:05:00+00:00", "2026-02-02T12:00:00+00:00", 60)
LOOKBACK_S = 300.0


def samples(spark: SparkSession, base: str, table: str = "prom_samples") -> DataFrame:
    return read_table(spark, base, table).select(
        "metric", "cluster", "dc", "rack", "instance", "labels", "ts", "value"
    )


def series(spark: SparkSession, base: str, metric, matchers=(), table: str = "prom_samples") -> DataFrame:
    """Deduplicated samples of the selected series."""
    return ts.dedupe_samples(ts.select_series(samples(spark, base, table), metric, matchers))


def named_by(column: str, names: dict):
    """The value of ``names`` for the text in ``column``; null for other text."""
    return F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col(column)]


def with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("labels_text", labels_text("lkey"))


def aligned(spark, base, metric, matchers=(), grid=DASHBOARD_GRID) -> DataFrame:
    return ts.align_to_grid(series(spark, base, metric, matchers), grid, LOOKBACK_S)


def col_label(name: str):
    from fleetscope.functions.series import label

    return label(name)


__all__ = ["DASHBOARD_GRID", "LOOKBACK_S", "samples", "series", "named_by", "with_text", "aligned", "col_label", "F"]
