"""Ordered relabel rules over label sets.

A sample's labels (with its name as ``__name__``) are a ``map<string,string>``.
Rules run top to bottom, each on the result of the previous one:

* ``replace``: join ``source_labels`` values (missing = '') with ``separator``;
  when ``regex`` matches the whole text, set ``target_label`` to
  ``replacement`` with ``$1``..``$9`` filled; an empty result removes it.
* ``drop`` / ``keep``: remove / keep the row when the regex matches.
* ``labeldrop`` / ``labelkeep``: remove / keep labels whose name matches.

Relabelling depends only on the label set, so :func:`relabel_series` applies
the rules once per distinct label set and joins the result back: the regex
work scales with the number of series, not samples.  Rules fold into a few
projections whose size grows linearly with the rule count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.series import anchored

def _empty() -> Column:
    return F.create_map().cast("map<string,string>")


@dataclass(frozen=True)
class RelabelRule:
    action: str = "replace"
    source_labels: tuple = ()
    regex: str = "(.*)"
    target_label: str | None = None
    replacement: str = "$1"
    separator: str = ";"
    extra: dict = field(default_factory=dict)


def _once(m: Column, f) -> Column:
    """``f(m)`` with ``m`` referenced once, so stacked rules stay linear in size
    when Spark merges their projections."""
    return F.get(F.transform(F.array(m), f), 0)


def rule_expr(m: Column, rule: RelabelRule) -> Column:
    """The label map after ``rule``; null when the rule drops the row.

    A null map stays null through later rules, so a whole rule list is one
    expression and dropped rows are removed by a single filter at the end.
    """
    pattern = anchored(rule.regex)
    none = F.lit(None).cast("map<string,string>")

    def text(x):
        if not rule.source_labels:
            return F.lit("")
        return F.concat_ws(rule.separator, *[F.coalesce(x[s], F.lit("")) for s in rule.source_labels])

    if rule.action == "replace":
        if not rule.target_label:
            raise ValueError("replace needs a target label")
        target = rule.target_label

        def rewrite(x):
            value = F.regexp_replace(text(x), pattern, rule.replacement)
            without = F.map_filter(x, lambda k, v: k != F.lit(target))
            updated = F.when(value == "", without).otherwise(
                F.map_concat(without, F.create_map(F.lit(target), value)))
            return F.when(x.isNull(), none).when(text(x).rlike(pattern), updated).otherwise(x)

        return _once(m, rewrite)
    if rule.action == "drop":
        return _once(m, lambda x: F.when(text(x).rlike(pattern), none).otherwise(x))
    if rule.action == "keep":
        return _once(m, lambda x: F.when(x.isNotNull() & text(x).rlike(pattern), x))
    if rule.action == "labeldrop":
        return F.map_filter(m, lambda k, v: ~k.rlike(pattern))
    if rule.action == "labelkeep":
        return F.map_filter(m, lambda k, v: k.rlike(pattern))
    raise ValueError(f"unknown relabel action {rule.action!r}")


def apply_rule(df: DataFrame, rule: RelabelRule, labels: str = "labels") -> DataFrame:
    """Apply one rule to every row's label map, removing dropped rows."""
    return relabel(df, [rule], labels)


# rules folded into one projection; Spark's analyzer resolves nested lambdas one
# level per pass, so a projection holds a bounded number of them
RULES_PER_PROJECTION = 16


def relabel(df: DataFrame, rules, labels: str = "labels") -> DataFrame:
    """Apply ``rules`` in order to every row's label map.

    Consecutive rules fold into one expression (each references the previous
    map once, so its size is linear in the rule count).  A long list becomes
    a few projections instead of one per rule, which keeps plan analysis
    cheap, and dropped rows are removed by one filter at the end.
    """
    return _relabelled_maps(df, rules, labels).filter(F.col(labels).isNotNull())


def _relabelled_maps(df: DataFrame, rules, labels: str) -> DataFrame:
    """Label maps after ``rules``; null where a rule drops the row."""
    rules = list(rules)
    for i in range(0, len(rules), RULES_PER_PROJECTION):
        m = F.col(labels)
        for rule in rules[i:i + RULES_PER_PROJECTION]:
            m = rule_expr(m, rule)
        df = df.withColumn(labels, m)
    return df


def with_name_label(samples: DataFrame, name: str = "metric", labels: str = "labels") -> DataFrame:
    """Labels including ``__name__`` for the metric name."""
    base = F.map_filter(F.coalesce(F.col(labels), _empty()), lambda k, v: k != "__name__")
    return samples.withColumn(labels, F.map_concat(base, F.create_map(F.lit("__name__"), F.col(name))))


def relabel_series(samples: DataFrame, rules, labels: str = "labels") -> DataFrame:
    """Relabel once per distinct label set and join back to the samples.

    Input labels must include ``__name__``; output has ``metric`` from it and
    labels without it.  Rows whose label set is dropped disappear.
    """
    key = F.array_sort(F.map_entries(F.col(labels)))
    s = samples.withColumn("_lk", key)
    distinct = s.select("_lk").distinct().withColumn(labels, F.map_from_entries("_lk"))
    out = _relabelled_maps(distinct, rules, labels)
    out = out.select("_lk", F.col(labels)["__name__"].alias("_metric"),
                     F.map_filter(labels, lambda k, v: k != "__name__").alias("_labels"))
    # closing aggregate on the clustered key (no shuffle): later filters on the
    # result stay above it instead of carrying the rule expressions onto every
    # sample; the row count keeps the distinct below it (first alone would let
    # the optimizer drop the distinct and relabel every sample)
    seen = F.count(F.lit(1)) > 0
    out = out.groupBy("_lk").agg(F.when(seen, F.first("_metric")).alias("_metric"),
                                 F.when(seen, F.first("_labels")).alias("_labels"))
    # dropped label sets are removed here, above the aggregate, so the filter is
    # not pushed down as a second copy of the rule expressions
    out = out.filter(F.col("_labels").isNotNull())
    joined = s.join(out, "_lk", "inner").drop("_lk", labels, "metric")
    return joined.withColumnRenamed("_metric", "metric").withColumnRenamed("_labels", labels)


#: Label that holds the exported name while rules run.
HELPER_LABEL = "exported_name"

#: How the parts of an agent metric's dotted name become a metric name and labels.
#: ``*`` is the measure, which ends the new name; ``<x>`` is the value of label x,
#: and ``<x+>`` takes all parts that are left.  A closing ``+`` ignores any
#: parts that are left.  Parts end at ``.`` or ``-``.
DATABASE_NAMES = {
    "table.*.<keyspace>.<table>": "table",
    "keyspace.*.<keyspace>": "keyspace",
    "thread_pools.*.<pool_type>.<pool_name>.+": "thread_pools",
    "client_request.*.<request_type>": "client_request",
    "client_request.*.<request_type>.<cl>": "client_request",
    "cache.*.<cache_name>": "cache",
    "cql.*": "cql",
    "commit_log.*": "commit_log",
    "compaction.*": "compaction",
    "storage.*": "storage",
    "batch.*": "batch",
    "client.*": "client",
    "buffer_pool.*": "buffer_pool",
    "memtable_pool.*": "memtable_pool",
    "index.*": "sstable_index",
    "dropped_message.*.<message_type>": "dropped_message",
    "streaming.*": "streaming",
    "streaming.*.<peer_ip+>": "streaming",
    "hinted_hand_off_manager.*": "hints",
    "hinted_hand_off_manager.*.<peer_ip+>": "hints",
    "hints_service.*": "hints",
    "hints_service.*.<peer_ip+>": "hints",
    "cql_slow_log.*": "cql_slow_log",
    "read_coordination.<read_type+>": "read_coordination_requests",
}
JVM_NAMES = {
    "gc.<collector_type>.*": "jvm_gc",
    "memory.<memory_type>.*": "jvm_memory",
    "memory.pools.<pool_name>.*": "jvm_memory_pool",
    "fd.*": "jvm_fd",
    "buffers.<buffer_type>.*": "jvm_buffer",
}
#: Kinds of exported series that stay visible at the end of a new name.
SUFFIXES = ("_bucket", "_total", "_sum", "_stddev")


def _named(parts: Column, layouts: dict[str, str], prefix: str) -> Column:
    """Struct (name, labels) by the first layout that fits the parts; null if none does."""
    found = None
    for layout, family in layouts.items():
        words = layout.removesuffix(".+").split(".")
        open_ended = layout.endswith((".+", "+>"))
        fits = F.size(parts) >= len(words) if open_ended else F.size(parts) == len(words)
        name, labels = F.lit(prefix + family), []
        for i, word in enumerate(words):
            value = F.get(parts, i)
            if word == "*":
                name = F.concat(name, F.lit("_"), value)
            elif word.startswith("<"):
                value = F.array_join(F.slice(parts, i + 1, F.size(parts)), ".") if word.endswith("+>") else value
                labels += [F.lit(word.strip("<+>")), value]
            else:
                fits = fits & (value == word)
        if "<cl>" in words:
            name = F.concat(name, F.lit("_cl"))
        made = F.struct(name.alias("name"), (F.create_map(*labels) if labels else _empty()).alias("labels"))
        found = F.when(fits, made) if found is None else found.when(fits, made)
    return found


def name_agent_series(samples: DataFrame, namespace: str = "org.example.db.metrics", plugin: str = "dbagent",
                      prefix: str = "db_") -> DataFrame:
    """Name and label the agent's exported metrics; other series stay as they are.

    Agent samples arrive as ``collectd_<plugin>_<kind>...`` with the clean
    dotted metric name in label ``<plugin>``.  That name is split once and
    looked up by its parts.  Rates that queries can compute and totals over all
    tables are dropped; buckets and percentiles get ``le`` and ``quantile``
    labels.  The columns ``renamed`` and ``exported`` hold the name without its
    suffix and the exported name, both null for other series.
    """
    labels = F.coalesce("labels", _empty())
    series = samples.select("metric", F.array_sort(F.map_entries(labels)).alias("_lk")).distinct()
    series = series.withColumn("labels", F.map_from_entries("_lk")).withColumn("dotted", F.col("labels")[plugin])
    database = F.col("dotted").startswith(namespace + ".")
    series = series.withColumn("parts", F.split(F.when(database, F.substring("dotted", len(namespace) + 2, 1 << 30)).when(
        F.col("dotted").startswith("jvm."), F.substring("dotted", 5, 1 << 30)), r"[.-]"))
    series = series.withColumn("found", F.when(database, _named(F.col("parts"), DATABASE_NAMES, prefix)).otherwise(
        _named(F.col("parts"), JVM_NAMES, prefix)))
    ours = F.col("metric").startswith(f"collectd_{plugin}_")
    last = F.element_at(F.split("metric", "_"), -1)
    le = F.when(last == "inf", "+Inf").when(last.rlike("^[0-9]+$"), last)
    quantile = F.when(last == "min", "0").when(last == "max", "1").when(last.rlike("^p[0-9]+$"), F.concat(F.lit("."), F.substring(last, 2, 9)))
    extra = F.when(ours & F.col("metric").contains("_bucket_") & le.isNotNull(), F.create_map(F.lit("le"), le)).when(
        ours & F.col("metric").contains("_histogram_") & quantile.isNotNull(), F.create_map(F.lit("quantile"), quantile)).otherwise(_empty())
    suffix = F.coalesce(F.regexp_extract("metric", f".*({'|'.join(SUFFIXES)})", 1), F.lit(""))  # the last one in the name
    derived = F.col("metric").rlike("rate_(mean|1m|5m|15m)$")
    total = database & (F.size("parts") == 2) & (F.get("parts", 0) == "table")
    added = F.map_concat(F.coalesce("found.labels", _empty()), extra)
    kept = F.map_filter("labels", lambda k, v: ~F.array_contains(F.map_keys("added"), k))
    named = series.withColumn("added", added).select(
        F.col("metric").alias("_metric"), "_lk", (derived | F.coalesce(total, F.lit(False))).alias("_dropped"),
        F.when(ours, F.col("found.name")).alias("renamed"), F.when(ours, F.col("metric")).alias("exported"),
        F.concat("found.name", F.when(ours, suffix).otherwise("")).alias("_name"), F.map_concat(kept, "added").alias("_labels"))
    # The aggregate keeps later filters from running the lookup on every sample.
    columns = ["_dropped", "renamed", "exported", "_name", "_labels"]
    seen = F.count(F.lit(1)) > 0
    named = named.groupBy("_metric", "_lk").agg(*[F.when(seen, F.first(c)).alias(c) for c in columns]).filter("not _dropped")
    keyed = samples.withColumn("_metric", F.col("metric")).withColumn("_lk", F.array_sort(F.map_entries(labels)))
    return keyed.join(named, ["_metric", "_lk"]).withColumns({
        "metric": F.coalesce("_name", "metric"), "labels": F.col("_labels")}).drop("_metric", "_lk", "_dropped", "_name", "_labels")
