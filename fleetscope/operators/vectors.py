"""Operators on instant vectors: rows of series labels, a time ``t`` and a value.

A vector normally comes from :func:`fleetscope.operators.timeseries.align_to_grid`
or a range function, so it carries the series columns ``metric, cluster, dc,
rack, instance, lkey``.  Aggregations group by ``t`` plus labels and use
Spark's partial + final aggregation; joins between vectors shuffle both sides
by their match key once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import ieee
from fleetscope.functions.series import SERIES, TOPOLOGY, drop_label_entries, label, labels_text

MATCH_KEY = TOPOLOGY + ("lkey",)


def aggregate(v: DataFrame, by=(), fns=("sum",), value: str = "value") -> DataFrame:
    """sum, min, max, avg and count per ``t`` and ``by`` labels.

    NaN makes sum and avg NaN but is left out of min and max; count counts
    every series.
    """
    by = list(by)
    cols = [label(b).alias(b) for b in by]
    x = F.col(value)
    aggs = {
        "sum": F.sum(x),
        "min": F.min(ieee.nan_free(x)),
        "max": F.max(ieee.nan_free(x)),
        "avg": F.avg(x),
        "count": F.count(F.lit(1)),
    }
    return v.select(*cols, "t", value).groupBy(*by, "t").agg(*[aggs[f].alias(f) for f in fns])


def spread(v: DataFrame, by=("cluster",), value: str = "value") -> DataFrame:
    """The min, average and max across series per ``t``; NaN is left out."""
    by = list(by)
    x = ieee.nan_free(F.col(value))
    g = v.select(*[label(b).alias(b) for b in by], "t", x.alias("_x")).groupBy(*by, "t")
    out = g.agg(F.min("_x").alias("min"), F.avg("_x").alias("avg"), F.max("_x").alias("max"),
                F.count("_x").alias("_n"))
    return out.filter(F.col("_n") > 0).drop("_n")


def count_distinct_label(v: DataFrame, lbl: str, by=("instance",), name: str = "count") -> DataFrame:
    """Number of distinct values of label ``lbl`` per ``t`` and ``by``."""
    by = list(by)
    return v.select(*[label(b).alias(b) for b in by], "t", label(lbl).alias("_l")).groupBy(*by, "t").agg(
        F.count_distinct("_l").alias(name)
    )


def nested_totals(v: DataFrame, measures, levels=("cluster", "dc", "rack", "instance")) -> DataFrame:
    """Sums of ``measures`` for the whole fleet and at every level within the one before it, in one pass.

    Same-named racks of different data centres stay apart.  ``level`` names the
    row's level (``fleet`` for the total); columns below it are null.
    """
    levels = list(levels)
    nodes = v.groupBy(*levels, "t").agg(*[F.sum(m).alias(m) for m in measures])
    sets = [[F.col("t"), *map(F.col, levels[:depth])] for depth in range(len(levels) + 1)]
    # One grouping bit for each column that the row's level leaves out.
    depth = len(levels) - F.bit_count(F.grouping_id())
    totals = nodes.groupingSets(sets, F.col("t"), *map(F.col, levels)).agg(depth.alias("depth"), *[F.sum(m).alias(m) for m in measures])
    return totals.select(F.element_at(F.array(*map(F.lit, ["fleet", *levels])), F.col("depth").cast("int") + 1).alias("level"), *levels, "t", *measures)


def topology_rollup(v: DataFrame, levels=("cluster", "dc", "rack", "instance"), value: str = "value") -> DataFrame:
    """The sum of one measure grouped by each single level, in one result.

    Every row is tagged once per level and aggregated in one pass, so the data
    is read and shuffled once for all levels.  Grouping by one label only
    means same-named racks in different data centres merge.
    """
    tagged = F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), label(lv).alias("value")) for lv in levels]))
    return v.select(tagged.alias("_g"), F.col(value).alias("_x")).groupBy(
        F.col("_g.level").alias("level"), F.col("_g.value").alias("value")
    ).agg(F.sum("_x").alias("sum"))


def label_values(samples: DataFrame, lbl: str) -> DataFrame:
    """Distinct non-empty values of a label (exact text)."""
    return samples.select(label(lbl).alias("value")).filter(F.col("value") != "").distinct().select(
        F.lit(lbl).alias("label"), "value"
    )


_OPS = {"+": lambda a, b: a + b, "-": lambda a, b: a - b, "*": lambda a, b: a * b, "/": ieee.div}


def _binary(op: str):
    if op not in _OPS:
        raise ValueError(f"unknown vector operator {op!r}")
    return _OPS[op]


def vector_op(left: DataFrame, right: DataFrame, op: str) -> DataFrame:
    """One-to-one arithmetic on equal labels (metric name ignored) and time.

    Unmatched rows are dropped; the result has no metric name.
    """
    f = _binary(op)
    key = list(MATCH_KEY) + ["t"]
    lhs = left.select(*key, F.col("value").alias("_l"))
    rhs = right.select(*key, F.col("value").alias("_r"))
    return lhs.join(rhs, key, "inner").select(*key, f(F.col("_l"), F.col("_r")).alias("value"))


def _unique_on(df: DataFrame, key, side: str) -> DataFrame:
    """Fail the job when two rows share a match key and time."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    text = F.concat_ws(
        ",", *[F.concat(F.lit(k + "="), F.coalesce(F.col(k).cast("string"), F.lit(""))) for k in key]
    )
    return df.withColumn("_dup", n).withColumn(
        "_dup",
        F.when(F.col("_dup") > 1, F.raise_error(F.concat(F.lit(f"duplicate series on the {side} side for key "), text))),
    ).drop("_dup")


def vector_op_ignoring(left: DataFrame, right: DataFrame, op: str, ignoring) -> DataFrame:
    """One-to-one arithmetic matching on all labels except ``ignoring``.

    A repeated match key on either side is an error naming the key.
    """
    f = _binary(op)
    ignoring = list(ignoring)
    topo = [c for c in TOPOLOGY if c not in ignoring]

    def keyed(v: DataFrame, name: str) -> DataFrame:
        k = v.select(*topo, drop_label_entries("lkey", ignoring).alias("mkey"), "t", F.col("value").alias(name))
        return k.withColumn("mkey_text", labels_text("mkey"))

    key = topo + ["mkey", "t"]
    lhs = _unique_on(keyed(left, "_l"), topo + ["mkey_text", "t"], "left")
    rhs = _unique_on(keyed(right, "_r").drop("mkey_text"), topo + ["mkey", "t"], "right")
    return lhs.join(rhs, key, "inner").select(*topo, "mkey", "t", f(F.col("_l"), F.col("_r")).alias("value"))


def vector_op_group_left(left: DataFrame, right: DataFrame, op: str, on) -> DataFrame:
    """Many-to-one arithmetic: each left row meets its one right row on ``on`` labels.

    The left labels are kept.  Two right rows for one key and time is an error.
    """
    f = _binary(op)
    on = list(on)
    lk = left.select("*", *[label(c).alias(f"_on_{c}") for c in on])
    rk = right.select(*[label(c).alias(f"_on_{c}") for c in on], "t", F.col("value").alias("_r"))
    keys = [f"_on_{c}" for c in on] + ["t"]
    rk = _unique_on(rk, keys, "right")
    joined = lk.join(rk, keys, "inner")
    return joined.withColumn("value", f(F.col("value"), F.col("_r"))).drop("_r", *[f"_on_{c}" for c in on])


def or_default(left: DataFrame, grid_df: DataFrame, by, value: float = 0.0) -> DataFrame:
    """``left or vector(value)``: all left rows, plus a label-less default row at
    every grid step where the left has no row at all."""
    by = list(by)
    have = left.select("t").distinct()
    fill = grid_df.join(have, "t", "left_anti").select(
        *[F.lit(None).cast("string").alias(b) for b in by], "t", F.lit(float(value)).alias("value")
    )
    return left.select(*by, "t", F.col("value").cast("double")).unionByName(fill)


def absent(v: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Value 1 at each grid step where the vector has no row; nothing elsewhere."""
    return grid_df.join(v.select("t").distinct(), "t", "left_anti").select("t", F.lit(1.0).alias("value"))


def scalar_op(v: DataFrame, op: str, k: float, value: str = "value", scalar_left: bool = False) -> DataFrame:
    """``x op k`` (or ``k op x``) with IEEE results: division by zero gives inf or NaN."""
    f = _binary(op)
    x, c = F.col(value), F.lit(float(k))
    return v.withColumn(value, f(c, x) if scalar_left else f(x, c))


def compare(v: DataFrame, op: str, k: float, as_bool: bool = False, value: str = "value") -> DataFrame:
    """Filter by ``value op k`` (NaN never passes) or, with ``as_bool``, map to 1.0/0.0."""
    cond = ieee.compare(F.col(value), op, F.lit(float(k)))
    if as_bool:
        return v.withColumn(value, F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))
    return v.filter(cond)


def classify(value: Column, thresholds, names=("ok", "warning", "critical"), unknown: str = "unknown") -> Column:
    """Band of a value from ascending thresholds: below the first is ``names[0]``,
    from threshold i on it is ``names[i + 1]``; NaN or null is ``unknown``."""
    thresholds = list(thresholds)
    if len(names) != len(thresholds) + 1:
        raise ValueError("need one more band name than thresholds")
    expr = F.when(value.isNull() | F.isnan(value), F.lit(unknown))
    for t, nm in reversed(list(zip(thresholds, names[1:]))):
        expr = expr.when(value >= F.lit(float(t)), F.lit(nm))
    return expr.otherwise(F.lit(names[0]))


def share_of_total(v: DataFrame, by, value: str = "value", name: str = "share") -> DataFrame:
    """Each row as a percentage of its group's total at the same time.

    The group total is a windowed sum over ``t`` and ``by`` labels; a zero
    total gives NaN.
    """
    by = list(by)
    tmp = v.select("*", *[label(b).alias(f"_by_{b}") for b in by])
    total = F.sum(value).over(Window.partitionBy(*[f"_by_{b}" for b in by], "t"))
    share = F.when(total == 0, F.lit(float("nan"))).otherwise(ieee.div(F.col(value) * 100.0, total))
    return tmp.withColumn(name, share).drop(*[f"_by_{b}" for b in by])


_TEMPLATE = re.compile(r"\{\{\s*([A-Za-z_][A-Za-z0-9_]*)\s*\}\}")


def name_series(template: str) -> Column:
    """Display name from a ``{{label}}`` template; missing labels read as ''."""
    parts: list[Column] = []
    pos = 0
    for m in _TEMPLATE.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(label(m.group(1)))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def drop_idle_series(v: DataFrame, value: str = "value") -> DataFrame:
    """Series that have at least one value that is neither 0 nor NaN, with their row count."""
    busy = F.max(F.when(~F.isnan(value) & (F.col(value) != 0), F.lit(1)).otherwise(F.lit(0)))
    return v.groupBy(*SERIES).agg(busy.alias("_busy"), F.count(F.lit(1)).alias("points")).filter(
        F.col("_busy") == 1
    ).drop("_busy")


def rank_series(v: DataFrame, by=("cluster",), k: int | None = None, value: str = "value",
                salt_buckets: int = 64) -> DataFrame:
    """Rank series by value descending (NaN last, ties by instance then labels).

    With ``k`` only ranks up to k are kept.  The top k is found in two steps:
    first within hash buckets of each group, then across the bucket winners,
    so one very large group never has to be sorted in a single task.
    """
    by = list(by)
    tmp = v.withColumn("_nan", F.isnan(value)).withColumn("_lt", labels_text("lkey"))
    order = [F.col("_nan").asc(), F.col(value).desc(), F.col("instance").asc(), F.col("_lt").asc()]
    if k is not None:
        salt = F.pmod(F.hash("instance", "_lt"), F.lit(salt_buckets))
        tmp = tmp.withColumn("_salt", salt)
        pre = F.row_number().over(Window.partitionBy(*by, "_salt").orderBy(*order))
        tmp = tmp.withColumn("_pre", pre).filter(F.col("_pre") <= k).drop("_pre", "_salt")
    ranked = tmp.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.drop("_nan", "_lt")
