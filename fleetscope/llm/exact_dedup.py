"""Exact deduplication of whole texts that stays parallel when one text fills a third of the corpus.

Equal texts meet in three steps: every task first merges its own rows, salted
digest groups merge next, and the winners of the salts are combined last.
The text is a grouping key at each step, so full contents are compared and a
digest collision never joins two texts.

Defined cases: a null text counts as empty; a null id never wins over another
id; rows that are equal in id and text are one document and are marked alike;
an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table

SALTS = 32


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          digest=sha256_hex, salts: int = SALTS) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Of equal texts, the row with the largest id stays.  ``digest`` maps the
    text to the grouping digest; results are right even if it collides.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = keyed.withColumn("digest", digest(F.col("text")))
    combined = _combine(keyed, salts)
    folder = run_folder(spark, "exact_dedup")
    combined.select("digest", "keep_id", "group_size").write.parquet(folder)
    winners = spark.read.parquet(folder)
    contested = winners.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1").select("digest")
    if contested.isEmpty():
        found = keyed.select("id", "digest").join(winners, "digest")
    else:
        # Different texts share a digest: tell them apart by their full content.
        clashing = keyed.join(contested, "digest", "left_semi")
        found = keyed.select("id", "digest").join(winners.join(contested, "digest", "left_anti"), "digest").unionByName(
            clashing.join(_combine(clashing, salts), ["digest", "text"]).drop("text"))
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def _combine(keyed: DataFrame, salts: int) -> DataFrame:
    """Largest id and number of rows of every distinct text."""
    salted = keyed.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
    merged = salted.groupBy("digest", "text", "salt").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return merged.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def keep_distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One whole row of ``docs`` for every distinct text: that with the largest id.

    The other columns travel with the text through the same steps, so documents
    are never joined back.  Of rows that are equal in id and text, any one stays.
    """
    others = [c for c in docs.columns if c != text_col]
    row = F.struct(F.struct(F.col(id_col).alias("id")).alias("order"), F.col(text_col).isNull().alias("missing"),
                   *(F.col(c).alias(f"c{i}") for i, c in enumerate(others)))
    keyed = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), row.alias("row"))
    keyed = keyed.select(F.xxhash64("text").alias("digest"), "text", F.pmod(F.xxhash64("row.order"), F.lit(salts)).alias("salt"), "row")
    largest = F.max_by("row", "row.order").alias("row")
    kept = keyed.groupBy("digest", "text", "salt").agg(largest).groupBy("digest", "text").agg(largest)
    text = F.when(~F.col("row.missing"), F.col("text")).alias(text_col)
    return kept.select(*(text if c == text_col else F.col(f"row.c{others.index(c)}").alias(c) for c in docs.columns))


def run_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates among the whole texts of ``documents``."""
    return mark_exact_duplicates(read_table(spark, base, "documents")).withColumnRenamed("digest", "text_sha256")
