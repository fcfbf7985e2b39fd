"""What each metric filter rule changes, for cleaning up a grown rule list.

A rule can match many metrics and still have no effect, because a later rule
decides for all of them.  The report therefore routes every metric name a
second time without the rule and counts the names that would move.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import routing as R
from fleetscope.sources.tables import read_table


def _hits(name: Column, rules) -> Column:
    """Rules found in ``name``, in list order."""
    hit = lambda r: F.when(name.rlike("(?i)" + r.pattern), F.struct(
        F.lit(r.number).alias("rule"), F.lit(r.policy == "deny").alias("deny"), F.lit(r.scope == "global").alias("glob")))
    return F.array_compact(F.array(*[hit(r) for r in rules]))


def _route_without(raw: Column, clean: Column, gone: Column) -> Column:
    """Route from the rules found in a raw and a clean name, with rule ``gone`` deleted and the rest numbered anew."""
    def last(hits: Column) -> Column:
        top = F.try_element_at(F.filter(hits, lambda h: h["rule"] != gone), F.lit(-1))
        number = top["rule"] - F.when(top["rule"] > gone, 1).otherwise(0)
        return F.struct(F.coalesce(number, F.lit(0)).alias("rule"), F.coalesce(top["deny"], F.lit(False)).alias("deny"),
                        F.coalesce(top["glob"], F.lit(True)).alias("glob"))

    best = F.greatest(last(raw), last(clean))
    return F.when(~best["glob"], "live_only").when(best["deny"], "drop").otherwise("both")


def _effects(version: int, places: list[int], raw: Column, clean: Column) -> Column:
    """Per rule of one version, whether it is found in a name and whether the name's route depends on it."""
    now = _route_without(raw, clean, F.lit(len(places)))
    found = lambda hits, k: F.exists(hits, lambda h: h["rule"] == k)
    return F.transform(F.array(*[F.lit(p) for p in places]), lambda place, k: F.struct(
        F.lit(version).alias("version"), place.alias("idx"), (found(raw, k) | found(clean, k)).alias("matched"),
        (_route_without(raw, clean, k) != now).alias("changed")))


def filter_rule_impact(snapshots: DataFrame, rule_rows: DataFrame) -> DataFrame:
    """Names matched, names rerouted and their snapshot rows for every rule of every version.

    Invalid rules are skipped and listed with ``valid`` false and zeros.  The
    rules are searched once per distinct metric name, for all versions together.
    """
    spark = snapshots.sparkSession
    places: dict[int, list[int]] = {}
    for row in rule_rows.select("version", "idx").distinct().orderBy("version", "idx").collect():
        places.setdefault(row.version, []).append(row.idx)
    names = snapshots.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "clean_name", R.normalize_name(F.col("name")))
    effects, listed = [], []
    for version, idxs in places.items():
        rules, problems = R.load_rules(rule_rows, version, strict=False)
        invalid = {idx for _, idx, _ in problems}
        listed += [(version, idx, idx not in invalid) for idx in idxs]
        if rules:
            valid = [replace(rule, number=k) for k, rule in enumerate(rules)]
            names = names.withColumn(f"raw_{version}", _hits(F.col("name"), valid)).withColumn(
                f"clean_{version}", _hits(F.col("clean_name"), valid))
            effects.append(_effects(version, [idx for idx in idxs if idx not in invalid],
                                    F.col(f"raw_{version}"), F.col(f"clean_{version}")))
    every = spark.createDataFrame(listed, "version int, idx int, valid boolean")
    counts = ("matched", "changed", "changed_rows")
    if not effects:
        return every.select("*", *[F.lit(0).cast("long").alias(c) for c in counts])
    felt = names.select("rows", F.inline(F.filter(F.concat(*effects), lambda e: e["matched"] | e["changed"])))
    felt = felt.groupBy("version", "idx").agg(
        F.count_if("matched").alias("matched"), F.count_if("changed").alias("changed"),
        F.sum(F.when(F.col("changed"), F.col("rows"))).alias("changed_rows"))
    return every.join(felt, ["version", "idx"], "left").fillna(0, list(counts))


def run_filter_rule_impact(spark: SparkSession, base: str) -> DataFrame:
    return filter_rule_impact(read_table(spark, base, "metric_snapshots"), read_table(spark, base, "filter_rule_versions"))
