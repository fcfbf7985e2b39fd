"""Datalog archive jobs: ingest, deduplicate, export, segment, batch and retain.

Jobs that must write take their output folder from the session's shared
checkpoint root (``spark.checkpoint.dir``); each run uses a new folder, and
the returned DataFrame reads the written table back, which also cuts the
lineage of the decode stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import run_folder
from fleetscope.sources import datalog as D
from fleetscope.sources.tables import read_table


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "datalog_files").select("path", "content")


def ingested(spark: SparkSession, base: str, job: str = "ingest_datalog_archive") -> DataFrame:
    """Ingest the archive, write records and rejects, and read the records back."""
    records, rejects = D.ingest_archive(_files(spark, base))
    rec_path, _ = D.write_ingested(records, rejects, run_folder(spark, job))
    return spark.read.parquet(rec_path)


def run_decode_datalog_frames(spark: SparkSession, base: str) -> DataFrame:
    return D.decode_frames(_files(spark, base)).select("file", "seq", "payload", "error")


RECORD_COLUMNS = ["file", "seq", "ok", "reason", "name", "ts", "record_type", "mapping_id", "n_tags", "data_null"]


def run_decode_records(spark: SparkSession, base: str) -> DataFrame:
    decoded = D.decode_records(D.decode_frames(_files(spark, base))).select(*RECORD_COLUMNS)
    out = run_folder(spark, "decode_records")
    decoded.filter("ok").write.mode("overwrite").parquet(f"{out}/records")
    decoded.filter("not ok").write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/records").unionByName(spark.read.parquet(f"{out}/rejects"))


def run_ingest_datalog_archive(spark: SparkSession, base: str) -> DataFrame:
    return ingested(spark, base).select("file", "seq", "name", "ts", "record_type", "mapping_id", "data")


def run_dedupe_records(spark: SparkSession, base: str) -> DataFrame:
    decoded = D.decode_records(D.decode_frames(_files(spark, base))).filter("ok")
    return D.dedupe_records(decoded).select("name", "ts", "record_type", "copies")


def run_export_records_json(spark: SparkSession, base: str) -> DataFrame:
    lines = D.export_records_json(ingested(spark, base))
    out = run_folder(spark, "export_records_json")
    lines.select("line").write.mode("overwrite").text(out)
    return lines


def run_write_datalog_segments(spark: SparkSession, base: str) -> DataFrame:
    """Write the archive as framed files, a folder per host, and list them."""
    index = D.publish_segments(D.segment_files(ingested(spark, base)), run_folder(spark, "write_datalog_segments"))
    return index.select("host", "segment", "frames", "bytes", "first_ts", "last_ts")


def run_batch_records(spark: SparkSession, base: str) -> DataFrame:
    d = D.batch_records(ingested(spark, base), 300).withColumn("bytes", D.payload_bytes())
    out = run_folder(spark, "batch_records")
    # Folder names turn '' into null and digits into numbers, so both values stay in the rows as well.
    d = d.withColumn("host_folder", F.col("host")).withColumn("batch_folder", F.col("batch_start"))
    # One task writes all of a batch: one file for each folder, not one from every task.
    d = d.repartition("host_folder", "batch_folder")
    d.write.mode("overwrite").partitionBy("host_folder", "batch_folder").parquet(out)
    back = spark.read.parquet(out)
    return back.groupBy("host", "batch_start").agg(F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"))


def run_retain_by_size(spark: SparkSession, base: str) -> DataFrame:
    r = D.retain_by_size(ingested(spark, base), D.DEFAULT_ARCHIVE_BYTES)
    return r.groupBy("host").agg(
        F.count_if("kept").alias("kept"),
        F.count_if(~F.col("kept")).alias("dropped"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("size"))), F.lit(0)).cast("long").alias("kept_bytes"),
        F.min(F.when(F.col("kept"), F.col("ts"))).alias("oldest_kept_ts"),
    )


def run_search_records(spark: SparkSession, base: str) -> DataFrame:
    return D.search_records(D.decode_frames(_files(spark, base)), "write_latency")


def edit_records(records: DataFrame, rename: dict | None = None, tags: dict | None = None,
                 fields: dict | None = None) -> DataFrame:
    """Rename records, replace all tags and project JSON data fields to columns.

    ``rename`` maps an exact old name to a new one; ``tags`` replaces every
    record's tags; ``fields`` maps output column to ``(json path, type)`` where
    type is ``bigint`` or ``double``.  A missing path or a value of another
    JSON type gives null.
    """
    out = records
    for old, new in (rename or {}).items():
        out = out.withColumn("name", F.when(F.col("name") == F.lit(old), F.lit(new)).otherwise(F.col("name")))
    if tags is not None:
        pairs = [x for k, v in tags.items() for x in (F.lit(k), F.lit(v))]
        out = out.withColumn("tags", F.create_map(*pairs).cast("map<string,string>"))
    v = F.try_parse_json(F.col("data"))
    for name, (path, typ) in (fields or {}).items():
        kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        if typ == "bigint":
            ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
        elif typ == "double":
            ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        else:
            raise ValueError(f"unsupported projection type {typ!r}")
        out = out.withColumn(name, F.when(ok, F.try_variant_get(v, path, typ)))
    return out


def run_edit_records(spark: SparkSession, base: str) -> DataFrame:
    recs = ingested(spark, base, "edit_records")
    out = edit_records(
        recs,
        rename={"dbagent.client_started": "dbagent.started"},
        tags={"source": "archive"},
        fields={"count": ("$.count", "bigint"), "value": ("$.value", "double")},
    )
    return out.select("name", F.coalesce(F.size("tags"), F.lit(0)).cast("int").alias("n_tags"), "count", "value")
