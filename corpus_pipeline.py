"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept and passes on the same
columns, except the last, which returns the packed pieces.  ``run`` writes
every stage's output to the shared folder and reads it again, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import exact_dedup, language_id, quality_classifier, sequence_packing, simhash_dedup
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble texts labelled bad."""
    model = quality_classifier.train_quality(docs, read_table(spark, sf_dir, "labels"), quality_classifier.learned_rows())
    scored = quality_classifier.score_quality(docs, model, score_col=(score := _unused(docs, "quality_score")))
    return scored.filter(F.col(score) >= quality_classifier.THRESHOLD).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; ``lang`` becomes the language found in the text.

    The score does not count: a clean text of one word has few letter triples,
    so its cosine can be as low as that of an unrelated text.
    """
    prototypes = language_id.learn_prototypes(docs.filter(language_id.learned_rows()))
    found = language_id.identify_languages(docs, prototypes, result_col=(result := _unused(docs, "language")))
    kept = found.filter(F.col(f"{result}.lang") != language_id.UNKNOWN)
    return kept.withColumn("lang", F.col(f"{result}.lang")).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, that with the largest id."""
    return exact_dedup.keep_distinct_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Ids may be missing, repeated or shared by different texts, so a document's
    key holds both its id and its text.  The keys to drop are written first:
    Spark then knows their size, and documents are moved only where the keys
    are too many to be sent to every task.
    """
    key = _unused(docs, "document_key")
    keyed = docs.withColumn(key, _document_key())
    linked = simhash_dedup.link_near_duplicates(keyed, id_col=key)
    found = linked.groupBy(F.col(key)).agg(F.bool_or(F.col(key) == F.col("component_id")).alias("kept"), F.count("*").alias("rows"))
    folder = run_folder(spark, "dropped")
    found.filter("not kept or rows > 1").select(key, "kept").write.parquet(folder)
    listed = spark.read.parquet(folder)
    kept = keyed.join(listed, key, "left_anti")
    repeated = listed.filter("kept").select(key)
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return sequence_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _document_key() -> Column:
    """Key of an id and a text, in the order of the ids; rows without an id come last."""
    name = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("~"))
    return F.concat(name, exact_dedup.sha256_hex(F.coalesce("text", F.lit(""))))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
