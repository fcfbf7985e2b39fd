"""Series identity and label access.

A series is a metric name, its topology (cluster, dc, rack, instance) and its
label set.  Maps cannot be join, window or distinct keys in Spark, so the
label set is carried as ``lkey``: the map's entries sorted by key.  It is an
ordinary comparable array and hashes like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOPOLOGY = ("cluster", "dc", "rack", "instance")
SERIES = ("metric",) + TOPOLOGY + ("lkey",)


def label_key(labels: Column | str = "labels") -> Column:
    """Sorted entries of a label map; null maps become the empty set."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.array_sort(F.map_entries(F.coalesce(col, F.create_map().cast("map<string,string>"))))


def with_label_key(df: DataFrame, labels: str = "labels") -> DataFrame:
    return df.withColumn("lkey", label_key(labels))


def labels_text(lkey: Column | str = "lkey") -> Column:
    """The label set as ``k=v`` pairs sorted by key and joined by ','."""
    col = F.col(lkey) if isinstance(lkey, str) else lkey
    return F.array_join(
        F.transform(col, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))),
        ",",
    )


def label(name: str, lkey: str = "lkey") -> Column:
    """Value of label ``name``; a missing label reads as the empty string.

    ``metric``/``__name__`` and the topology labels are real columns.
    """
    if name in ("__name__", "metric"):
        return F.col("metric")
    if name in TOPOLOGY:
        return F.coalesce(F.col(name), F.lit(""))
    return F.coalesce(F.try_element_at(F.map_from_entries(F.col(lkey)), F.lit(name)), F.lit(""))


def raw_label(name: str, lkey: str = "lkey") -> Column:
    """Like :func:`label` but null when the label is absent."""
    if name in ("__name__", "metric"):
        return F.col("metric")
    if name in TOPOLOGY:
        return F.col(name)
    return F.try_element_at(F.map_from_entries(F.col(lkey)), F.lit(name))


def drop_label_entries(lkey: Column | str, names) -> Column:
    """Label set without the named labels."""
    col = F.col(lkey) if isinstance(lkey, str) else lkey
    names = list(names)
    return F.filter(col, lambda e: ~e["key"].isin(names))


def anchored(pattern: str) -> str:
    """A Java regex that must match the whole value."""
    return r"\A(?:" + pattern + r")\z"
