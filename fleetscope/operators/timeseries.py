"""Labelled time series: selection, deduplication, alignment and range functions.

Input is a *samples* DataFrame: ``metric, cluster, dc, rack, instance, labels,
ts, value``.  :func:`prepare` adds the comparable label key ``lkey``.

Every operator here partitions by the series key once and keeps that
partitioning: deduplication groups by series and time, alignment and range
functions use a window over the series ordered by time, and the per-step
aggregation that follows groups by series and step.  Spark sees that the
later steps are already clustered by a subset of their keys and plans no
further exchange.

Range functions never explode a sample into every step of its range.  Each
sample emits only the steps at which it is the *last* sample of the window
(from its own time until the next sample) and the steps at which it is the
*first* one (from just after the previous sample leaves the window until it
leaves).  So the work is proportional to samples plus steps whatever the
ratio of range to step, and a 30-day range costs the same as a 5-minute one.
Counter resets and value changes are running sums over the series, so the
totals inside a window are differences of the two edge rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions import ieee
from fleetscope.functions.series import SERIES, TOPOLOGY, anchored, label, labels_text, with_label_key

MICROS = 1_000_000

# Spark's default for spark.shuffle.sort.bypassMergeThreshold
SERIES_PARTITIONS = 200


def _micros(value) -> int:
    if isinstance(value, (int,)):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(round(value.timestamp() * MICROS))


@dataclass(frozen=True)
class Grid:
    """Evaluation times ``start, start + step, ... <= end`` (both ends included)."""

    start_us: int
    end_us: int
    step_us: int

    @classmethod
    def of(cls, start, end, step_s: float) -> "Grid":
        return cls(_micros(start), _micros(end), int(round(step_s * MICROS)))

    @property
    def steps(self) -> int:
        return (self.end_us - self.start_us) // self.step_us + 1

    def to_df(self, spark: SparkSession, name: str = "t") -> DataFrame:
        """One row per step; its size is the number of steps, never the data."""
        return spark.range(self.steps).select(
            F.timestamp_micros(F.lit(self.start_us) + F.col("id") * F.lit(self.step_us)).alias(name)
        )

    def index_range(self, lo: Column, hi: Column) -> Column:
        """Array of step indices k with lo <= start + k*step <= hi (micros)."""
        k_lo = F.greatest(F.ceil((lo - F.lit(self.start_us)) / F.lit(self.step_us)), F.lit(0)).cast("long")
        k_hi = F.least(
            F.floor((hi - F.lit(self.start_us)) / F.lit(self.step_us)), F.lit(self.steps - 1)
        ).cast("long")
        return F.when(
            k_lo <= k_hi, F.sequence(k_lo, k_hi)
        ).otherwise(F.array().cast("array<long>"))

    def time_of(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k * F.lit(self.step_us))


def prepare(samples: DataFrame) -> DataFrame:
    """Samples with the comparable label key ``lkey``."""
    if "lkey" in samples.columns:
        return samples
    return with_label_key(samples)


def select_series(samples: DataFrame, metric: str | list | None = None, matchers=()) -> DataFrame:
    """Samples of one metric (or several) filtered by label matchers.

    ``matchers`` are ``(label, op, value)`` with op ``=``, ``!=``, ``=~`` or
    ``!~``.  Regexes must match the whole value; a missing label equals ''.
    The metric filter is a plain column predicate, so it reaches the scan.
    """
    df = samples
    if metric is not None:
        names = [metric] if isinstance(metric, str) else list(metric)
        df = df.filter(F.col("metric") == names[0]) if len(names) == 1 else df.filter(F.col("metric").isin(names))
    # on raw samples the matchers read the label map directly, so rows are
    # filtered before their sorted label key is built (a plain map lookup)
    raw = "lkey" not in df.columns and "labels" in df.columns
    for name, op, value in matchers:
        if raw and name not in ("__name__", "metric") and name not in TOPOLOGY:
            col = F.coalesce(F.try_element_at(F.col("labels"), F.lit(name)), F.lit(""))
        else:
            col = label(name)
        if op == "=":
            cond = col == F.lit(value)
        elif op == "!=":
            cond = col != F.lit(value)
        elif op == "=~":
            cond = col.rlike(anchored(value))
        elif op == "!~":
            cond = ~col.rlike(anchored(value))
        else:
            raise ValueError(f"unknown matcher operator {op!r}")
        df = df.filter(cond)
    return prepare(df)


def series_partitions(spark: SparkSession) -> int:
    """How many partitions samples by series take, whatever ``spark.sql.shuffle.partitions`` says.

    With fewer, tasks that sort a whole partition grow with the history.  With
    more than ``spark.shuffle.sort.bypassMergeThreshold``, Spark holds all rows
    of a task in memory before it writes them; raise that for more partitions.
    """
    return max(SERIES_PARTITIONS, int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", str(SERIES_PARTITIONS))))


def by_series(df: DataFrame) -> DataFrame:
    """Hash-partition rows by series so that every later step stays local.

    The number of partitions is given, because Spark would otherwise merge them
    up to a compressed size, and repetitive samples take about 30 times that in
    memory.
    """
    return df.repartition(series_partitions(df.sparkSession), *SERIES)


def first_samples(samples: DataFrame, per, order) -> DataFrame:
    """The first sample in ``order`` of every series and ``per`` columns.

    Sorts each partition once and holds no table of groups; ``samples`` should
    be partitioned by series.
    """
    place = F.row_number().over(Window.partitionBy(*SERIES, *per).orderBy(*order))
    return samples.withColumn("_place", place).filter(F.col("_place") == 1).drop("_place")


def dedupe_samples(samples: DataFrame, counts: bool = False) -> DataFrame:
    """One sample per series and time: the smallest value (NaN counts as greatest).

    With ``counts`` the result also has ``copies`` and ``distinct_values``.
    """
    df = by_series(prepare(samples).select(*SERIES, "ts", "value"))
    value = F.col("value")
    order = [value.asc_nulls_last()]
    if counts:
        same_time = Window.partitionBy(*SERIES, "ts").orderBy(*order)
        whole = same_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        df = df.withColumn("_new", value.isNotNull() & ~value.eqNullSafe(F.lag("value").over(same_time)))
        df = df.withColumn("copies", F.count(F.lit(1)).over(whole)).withColumn("distinct_values", F.count_if("_new").over(whole))
        df = df.drop("_new")
    return first_samples(df, ["ts"], order)


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("ts")


def _in_reach(samples: DataFrame, grid: Grid, reach_us: int) -> DataFrame:
    """Samples that some step of the grid can see; the bounds reach the scan of stored samples."""
    low, high = (F.timestamp_micros(F.lit(us)) for us in (grid.start_us - reach_us, grid.end_us))
    return samples.filter((F.col("ts") >= low) & (F.col("ts") <= high))


def align_to_grid(samples: DataFrame, grid: Grid, lookback_s: float = 300.0) -> DataFrame:
    """As-of join of every series to the grid.

    At step t the value is that of the sample with the greatest ts in
    ``(t - lookback, t]``; steps without one get no row.  Input should be
    deduplicated.  Output: series columns, ``t``, ``value``.
    """
    lb = int(round(lookback_s * MICROS))
    w = _series_window()
    s = _in_reach(samples, grid, lb).withColumn("ts_us", F.unix_micros("ts")).withColumn("next_us", F.lead("ts_us").over(w))
    hi = F.least(F.col("ts_us") + F.lit(lb - 1), F.coalesce(F.col("next_us") - 1, F.col("ts_us") + F.lit(lb - 1)))
    out = s.select(*SERIES, "value", F.explode(grid.index_range(F.col("ts_us"), hi)).alias("k"))
    return out.select(*SERIES, grid.time_of(F.col("k")).alias("t"), "value")


def _edges(samples: DataFrame, grid: Grid, range_s: float, left_open: bool) -> DataFrame:
    """Per series and step, the first and last sample inside the range window.

    Window: ``[t - range, t]``, or ``(t - range, t]`` with ``left_open``.
    Returns series columns, ``k`` and, for ``f_`` (first) and ``l_`` (last):
    ``us, v, idx, resets, changes``.
    """
    r = int(round(range_s * MICROS))
    w = _series_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.col("value")
    prev_v = F.lag("value").over(w)
    s = (
        _in_reach(samples, grid, r).withColumn("ts_us", F.unix_micros("ts"))
        .withColumn("idx", F.row_number().over(w))
        .withColumn("prev_us", F.lag("ts_us").over(w))
        .withColumn("prev_v", prev_v)
        .withColumn("next_us", F.lead("ts_us").over(w))
    )
    drop = F.when(
        F.col("prev_v").isNotNull() & ~F.isnan("prev_v") & ~F.isnan(value) & (value < F.col("prev_v")),
        F.col("prev_v"),
    ).otherwise(F.lit(0.0))
    changed = F.when(F.col("prev_v").isNull() | value.eqNullSafe(F.col("prev_v")), F.lit(0)).otherwise(F.lit(1))
    s = s.withColumn("resets", F.sum(drop).over(running)).withColumn("changes", F.sum(changed).over(running))

    ts = F.col("ts_us")
    right = F.lit(r) if not left_open else F.lit(r - 1)
    far_past = F.lit(-(2**62))
    # steps where this sample is the last one in the window
    last_hi = F.least(ts + right, F.coalesce(F.col("next_us") - 1, ts + right))
    # steps where this sample is the first one in the window
    prev = F.coalesce(F.col("prev_us"), far_past)
    first_lo = F.greatest(ts, prev + F.lit(r + (0 if left_open else 1)))
    first_hi = ts + right
    roles = F.concat(
        F.transform(grid.index_range(ts, last_hi), lambda k: F.struct(k.alias("k"), F.lit(True).alias("last"))),
        F.transform(grid.index_range(first_lo, first_hi), lambda k: F.struct(k.alias("k"), F.lit(False).alias("last"))),
    )
    e = s.select(*SERIES, "ts_us", "value", "idx", "resets", "changes", F.explode(roles).alias("role"))
    is_last = F.col("role.last")

    def pick(role: Column, c: str) -> Column:
        return F.max(F.when(role, F.col(c)))

    g = e.groupBy(*SERIES, F.col("role.k").alias("k")).agg(
        pick(~is_last, "ts_us").alias("f_us"),
        pick(~is_last, "value").alias("f_v"),
        pick(~is_last, "idx").alias("f_idx"),
        pick(~is_last, "resets").alias("f_resets"),
        pick(~is_last, "changes").alias("f_changes"),
        pick(is_last, "ts_us").alias("l_us"),
        pick(is_last, "value").alias("l_v"),
        pick(is_last, "idx").alias("l_idx"),
        pick(is_last, "resets").alias("l_resets"),
        pick(is_last, "changes").alias("l_changes"),
    )
    return g.filter(F.col("f_idx").isNotNull() & F.col("l_idx").isNotNull())


def _finish(g: DataFrame, grid: Grid, value: Column, name: str, cond: Column) -> DataFrame:
    return g.filter(cond).select(*SERIES, grid.time_of(F.col("k")).alias("t"), value.alias(name))


def counter_rate(samples: DataFrame, grid: Grid, range_s: float = 300.0, left_open: bool = False,
                 name: str = "value") -> DataFrame:
    """Per-second increase over ``[t - range, t]``, reset-corrected and extrapolated.

    Needs two samples in the window.  Input should be deduplicated.
    """
    g = _edges(samples, grid, range_s, left_open)
    t_us = F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)
    n = (F.col("l_idx") - F.col("f_idx") + 1).cast("double")
    increase = (F.col("l_v") - F.col("f_v")) + (F.col("l_resets") - F.col("f_resets"))
    span = (F.col("l_us") - F.col("f_us")) / F.lit(float(MICROS))
    gap = span / (n - 1)
    to_start = (F.col("f_us") - (t_us - F.lit(int(round(range_s * MICROS))))) / F.lit(float(MICROS))
    to_end = (t_us - F.col("l_us")) / F.lit(float(MICROS))
    to_zero = span * F.col("f_v") / increase
    to_start = F.when((increase > 0) & (F.col("f_v") >= 0) & (to_zero < to_start), to_zero).otherwise(to_start)
    threshold = gap * 1.1
    ext_start = F.when(to_start < threshold, to_start).otherwise(gap / 2)
    ext_end = F.when(to_end < threshold, to_end).otherwise(gap / 2)
    rate = increase * (span + ext_start + ext_end) / span / F.lit(float(range_s))
    return _finish(g, grid, rate, name, n >= 2)


def _last_two(samples: DataFrame, grid: Grid, range_s: float) -> DataFrame:
    """Per series and step, the last two samples in ``[t - range, t]``; steps with fewer have no row.

    Returns series columns, ``k, us, v, prev_us, prev_v``.  A sample is the last
    one of a step at most once, so nothing needs to be grouped.
    """
    r = int(round(range_s * MICROS))
    w = _series_window()
    us = F.unix_micros("ts")
    s = _in_reach(samples, grid, r).select(
        *SERIES, us.alias("us"), F.col("value").alias("v"), F.lag(us).over(w).alias("prev_us"),
        F.lag("value").over(w).alias("prev_v"), F.lead(us).over(w).alias("next_us"))
    # both are in the window until the earlier one leaves it or the next sample comes
    until = F.least(F.col("prev_us") + F.lit(r), F.col("next_us") - 1)
    s = s.filter(F.col("prev_us").isNotNull())
    return s.select(*SERIES, "us", "v", "prev_us", "prev_v", F.explode(grid.index_range(F.col("us"), until)).alias("k"))


def counter_irate(samples: DataFrame, grid: Grid, range_s: float = 300.0, name: str = "value") -> DataFrame:
    """Slope of the last two samples in the window; after a reset the increase is the last value."""
    g = _last_two(samples, grid, range_s)
    inc = F.when(F.col("v") < F.col("prev_v"), F.col("v")).otherwise(F.col("v") - F.col("prev_v"))
    dt = (F.col("us") - F.col("prev_us")) / F.lit(float(MICROS))
    return _finish(g, grid, inc / dt, name, F.lit(True))


def sample_idelta(samples: DataFrame, grid: Grid, range_s: float = 300.0, name: str = "value") -> DataFrame:
    """Last value minus the previous one in the window; no reset handling."""
    g = _last_two(samples, grid, range_s)
    return _finish(g, grid, F.col("v") - F.col("prev_v"), name, F.lit(True))


def value_changes(samples: DataFrame, grid: Grid, range_s: float = 120.0, left_open: bool = False,
                  name: str = "value") -> DataFrame:
    """How many neighbouring sample pairs in the window differ (NaN equals NaN)."""
    g = _edges(samples, grid, range_s, left_open)
    return _finish(g, grid, (F.col("l_changes") - F.col("f_changes")).cast("long"), name, F.lit(True))


def subquery(samples: DataFrame, grid: Grid, fn: str, range_s: float, resolution_s: float = 30.0,
             lookback_s: float = 300.0, name: str = "value") -> DataFrame:
    """``fn(x[range:resolution])``: resample to the epoch-aligned inner grid, then apply fn.

    The inner points of step t are the multiples of ``resolution`` in
    ``(t - range, t]``; each takes the aligned value at that point.
    ``fn`` is ``rate`` or ``changes``.
    """
    res = int(round(resolution_s * MICROS))
    r = int(round(range_s * MICROS))
    lo = grid.start_us - r + 1
    inner_start = -(-lo // res) * res
    inner_end = (grid.end_us // res) * res
    inner = Grid(inner_start, inner_end, res)
    points = align_to_grid(samples, inner, lookback_s).withColumnRenamed("t", "ts")
    if fn == "rate":
        return counter_rate(points, grid, range_s, left_open=True, name=name)
    if fn == "changes":
        return value_changes(points, grid, range_s, left_open=True, name=name)
    raise ValueError(f"unknown subquery function {fn!r}")


def current_values(samples: DataFrame) -> DataFrame:
    """Latest sample of every series: ``ts`` and ``value`` at the greatest ts."""
    s = prepare(samples)
    latest = F.max_by(F.struct("ts", "value"), "ts")
    return s.groupBy(*SERIES).agg(latest.alias("last")).select(*SERIES, "last.ts", "last.value")


def throttle_series(samples: DataFrame, gap_s: float = 300.0) -> DataFrame:
    """At most one sample per series per epoch-aligned window of ``gap_s``.

    Keeps the sample with the smallest ts; ties by the smallest value, NaN last.
    """
    g = int(round(gap_s * MICROS))
    ws = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(g)).cast("long") * F.lit(g))
    s = by_series(prepare(samples).select(*SERIES, ws.alias("window_start"), "ts", "value"))
    return first_samples(s, ["window_start"], ["ts", F.isnan("value"), "value"])


def series_text(df: DataFrame) -> DataFrame:
    """Replace ``lkey`` with the readable ``labels_text``."""
    return df.withColumn("labels_text", labels_text("lkey"))


__all__ = [
    "Grid",
    "prepare",
    "select_series",
    "series_partitions",
    "by_series",
    "first_samples",
    "dedupe_samples",
    "align_to_grid",
    "counter_rate",
    "counter_irate",
    "sample_idelta",
    "value_changes",
    "subquery",
    "current_values",
    "throttle_series",
    "series_text",
    "ieee",
]
