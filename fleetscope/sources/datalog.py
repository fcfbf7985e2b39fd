"""The datalog archive: framed JSON records in (optionally gzipped) files.

A datalog file is a run of frames: a 4-byte little-endian signed length, then
that many bytes of UTF-8 JSON.  Fewer than 4 bytes left ends a file cleanly;
a negative length, one above 2^20, or a short payload is an error that ends
that file only.

Files arrive as a table of ``path, content`` (the layout of Spark's
``binaryFile`` source), so every file is one row and files are split across
tasks.  Splitting a file into frames is the one step written in Python; it
runs inside ``mapInArrow`` on the executors.  Record decoding, validation,
deduplication, retention and export are Spark expressions.
"""

from __future__ import annotations

import gzip
import struct
import sys
import uuid
import zlib

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators.packing import greedy_segments
from fleetscope.operators.running import hour_bucket, running_total
from fleetscope.session import run_folder, ship_by_value

# Frame splitting and gzip run in Python on the executors; ship this module's
# code with the tasks so workers need no installed copy of the package.
ship_by_value(sys.modules[__name__])

MAX_FRAME_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
DEFAULT_SEGMENT_BYTES = 3_000_000
DEFAULT_ARCHIVE_BYTES = 5_000_000_000

FRAME_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])

RECORD_SCHEMA = (
    "struct<metadata: struct<name: variant, timestamp: bigint, tags: map<string,string>, "
    "insightType: string, insightMappingId: string>, data: variant>"
)


def read_datalog(spark: SparkSession, path: str) -> DataFrame:
    """Datalog files in ``path`` and its subfolders as ``path, modified, length, content`` rows."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return df.select("path", F.col("modificationTime").alias("modified"), "length", "content")


def split_frames(path: str, content: bytes):
    """Frames of one file as ``(file, seq, payload, error)`` tuples."""
    data = content or b""
    if path.endswith(".gz") and data:
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            yield (path, 0, None, "bad_gzip")
            return
    pos, seq, size = 0, 0, len(data)
    while size - pos >= 4:
        (length,) = struct.unpack_from("<i", data, pos)
        pos += 4
        if length < 0 or length > MAX_FRAME_BYTES:
            yield (path, seq, None, "bad_length")
            return
        if size - pos < length:
            yield (path, seq, None, "truncated")
            return
        yield (path, seq, data[pos:pos + length].decode("utf-8", errors="replace"), None)
        pos += length
        seq += 1


def _frames_batches(batches):
    schema = pa.schema([("file", pa.string()), ("seq", pa.int64()), ("payload", pa.string()), ("error", pa.string())])
    rows, size = [], 0
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            for frame in split_frames(path.as_py(), content.as_py()):
                rows.append(frame)
                size += len(frame[0]) + len(frame[2] or "")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def decode_frames(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """One row per frame read: ``file, seq, payload, error`` (error null when valid).

    Each input row is one whole file, so the work is parallel by file.  A task
    unpacks one file at a time and passes its frames on every few megabytes.
    """
    return files.select(F.col(path).alias("path"), F.col(content).alias("content")).mapInArrow(
        _frames_batches, FRAME_SCHEMA
    )


def decode_records(frames: DataFrame) -> DataFrame:
    """Typed records from valid frames, with rejects marked.

    A payload is accepted when it is exactly one JSON object (no trailing
    text), has an object ``metadata`` and a non-empty string ``metadata.name``.
    JSON white space may surround it; strings in single quotes are not JSON.
    Adds ``ok, reason, name, ts, record_type, mapping_id, tags, n_tags, data,
    data_null``; rejected rows have null record columns.
    """
    f = frames.filter(F.col("error").isNull())
    p = F.btrim("payload", F.lit(" \t\r\n"))
    json = {"allowSingleQuotes": "false"}
    strict = (
        p.startswith("{")
        & p.endswith("}")
        & (F.json_array_length(F.concat(F.lit("["), p, F.lit("]"))) == 1)
        & F.from_json(p, "map<string,string>", json).isNotNull()
    )
    r = f.withColumn("_valid", F.coalesce(strict, F.lit(False))).withColumn(
        "_r", F.when(F.col("_valid"), F.from_json(p, RECORD_SCHEMA, json))
    )
    meta = F.col("_r.metadata")
    name = F.when(F.schema_of_variant(meta["name"]) == "STRING", F.try_variant_get(meta["name"], "$", "string"))
    reason = (
        F.when(~F.col("_valid") | F.col("_r").isNull(), F.lit("invalid_json"))
        .when(meta.isNull(), F.lit("no_metadata"))
        .when(F.coalesce(name, F.lit("")) == "", F.lit("no_name"))
    )
    r = r.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())

    def keep(c):
        return F.when(F.col("ok"), c)

    stamp = meta["timestamp"]
    r = r.select(
        "file", "seq", "payload", "ok", "reason",
        keep(name).alias("name"),
        keep(F.when(stamp > 0, F.timestamp_millis(stamp))).alias("ts"),
        keep(F.coalesce(meta["insightType"], F.lit("EVENT"))).alias("record_type"),
        keep(meta["insightMappingId"]).alias("mapping_id"),
        keep(meta["tags"]).alias("tags"),
        keep(F.coalesce(F.size(meta["tags"]), F.lit(0)).cast("int")).alias("n_tags"),
        keep(F.col("_r.data")).alias("data"),
        keep(F.col("_r.data").isNull() | F.expr("is_variant_null(_r.data)")).alias("data_null"),
    )
    return r.withColumn("n_tags", F.when(F.col("ok"), F.greatest(F.col("n_tags"), F.lit(0))))


def tag_identity(tags):
    """Tags as a set of pairs: order and repeats ignored, null equal to empty."""
    col = F.col(tags) if isinstance(tags, str) else tags
    empty = F.create_map().cast("map<string,string>")
    return F.array_sort(F.array_distinct(F.map_entries(F.coalesce(col, empty))))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One record per identity (name, ts, tag set); keeps the smallest payload text.

    Adds ``copies``, the number of records sharing the identity.
    """
    d = records.withColumn("_id_tags", tag_identity("tags"))
    rest = F.struct(*[c for c in d.columns if c not in ("name", "ts", "_id_tags")])
    keep = F.min_by(rest, F.struct("payload", "file", "seq"))
    g = d.groupBy("name", "ts", "_id_tags").agg(keep.alias("_k"), F.count(F.lit(1)).alias("copies"))
    return g.select("name", "ts", "_k.*", "copies")


def data_text(data: str = "data"):
    """JSON text of a record's data; 'null' when it is null."""
    return F.coalesce(F.to_json(F.col(data)), F.lit("null"))


def ingest_archive(files: DataFrame):
    """Files to (records, rejects).

    ``records``: deduplicated valid records with ``file, seq, name, ts,
    record_type, mapping_id, tags, data`` (JSON text) and ``payload``.
    ``rejects``: ``file, seq, reason`` for framing errors and invalid payloads.
    """
    frames = decode_frames(files)
    decoded = decode_records(frames)
    bad_frames = frames.filter(F.col("error").isNotNull()).select("file", "seq", F.col("error").alias("reason"))
    rejects = bad_frames.unionByName(decoded.filter(~F.col("ok")).select("file", "seq", "reason"))
    good = dedupe_records(decoded.filter("ok"))
    records = good.select("file", "seq", "name", "ts", "record_type", "mapping_id", "tags",
                          data_text("data").alias("data"), "payload")
    return records, rejects


def write_ingested(records: DataFrame, rejects: DataFrame, out: str) -> tuple[str, str]:
    """Write both tables under ``out`` (overwrite, so a rerun gives the same tables)."""
    rec_path, rej_path = f"{out}/records", f"{out}/rejects"
    records.write.mode("overwrite").parquet(rec_path)
    rejects.write.mode("overwrite").parquet(rej_path)
    return rec_path, rej_path


def host_of(tags: str = "tags"):
    """The record's host tag, '' when missing."""
    return F.coalesce(F.try_element_at(F.col(tags), F.lit("host")), F.lit(""))


def payload_bytes(payload: str = "payload"):
    return F.octet_length(F.col(payload)).cast("long")


def export_records_json(records: DataFrame) -> DataFrame:
    """One JSON line per record in the archive layout.

    ``metadata`` holds name, timestamp (epoch ms), tags (empty object when
    null), insightType, and insightMappingId only when it is set; ``data`` is
    the record's data or null.  Input ``data`` is JSON text.
    """
    tags = F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>"))
    base = [F.col("name").alias("name"), F.unix_millis("ts").alias("timestamp"), tags.alias("tags"),
            F.col("record_type").alias("insightType")]
    opts = {"ignoreNullFields": "false"}
    with_id = F.to_json(F.struct(*base, F.col("mapping_id").alias("insightMappingId")), opts)
    without = F.to_json(F.struct(*base), opts)
    meta = F.when(F.col("mapping_id").isNull(), without).otherwise(with_id)
    line = F.concat(F.lit('{"metadata":'), meta, F.lit(',"data":'), F.coalesce(F.col("data"), F.lit("null")),
                    F.lit("}"))
    return records.select("name", line.alias("line"))


def search_records(frames: DataFrame, text: str) -> DataFrame:
    """How many valid payloads contain ``text`` and the one with the greatest (file, seq)."""
    valid = frames.filter(F.col("error").isNull())
    hit = F.col("payload").contains(F.lit(text))
    return valid.agg(
        F.count_if(hit).alias("matches"),
        F.max_by(F.when(hit, F.col("payload")), F.when(hit, F.struct("file", "seq"))).alias("example"),
    )


def batch_records(records: DataFrame, interval_s: int = 300) -> DataFrame:
    """Per-host delivery batches: epoch-aligned ``[start, start + interval)`` of ts."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / F.lit(interval_s)) * F.lit(interval_s))
    d = records.filter(F.col("ts").isNotNull()).withColumn("host", host_of()).withColumn("batch_start", start)
    return d


def retain_by_size(records: DataFrame, max_bytes: int = DEFAULT_ARCHIVE_BYTES) -> DataFrame:
    """Mark records kept within each host's byte budget, newest first.

    Size is payload bytes + 4.  Order: ts descending (null ts oldest), ties by
    payload descending.  A record is kept while the running size including it
    is at most ``max_bytes``.  Adds ``host``, ``size``, ``running`` and ``kept``.
    """
    d = records.withColumn("host", host_of()).withColumn("size", payload_bytes() + 4)
    order = [F.col("ts").desc_nulls_last(), F.col("payload").desc()]
    d = running_total(d, ["host"], hour_bucket(F.col("ts")), order, F.col("size"), "running", bucket_descending=True)
    return d.withColumn("kept", F.col("running") <= F.lit(max_bytes))


def _le32(n):
    h = F.lpad(F.hex(n.cast("int")), 8, "0")
    return F.unhex(F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2)))


def assign_segments(records: DataFrame, max_bytes: int = DEFAULT_SEGMENT_BYTES) -> DataFrame:
    """Greedy segment numbers per host in order of ts (null first) then payload.

    A new segment starts when the next frame would make the segment exceed
    ``max_bytes``; a larger frame is alone.  Adds ``host``, ``frame_bytes``,
    ``end`` (the frame's end within the host's archive) and ``segment``.  No
    task holds more than an hour or a slice of one host's archive.
    """
    d = records.withColumn("host", host_of()).withColumn("frame_bytes", payload_bytes() + 4)
    order = [F.col("ts").asc_nulls_first(), F.col("payload").asc(), F.col("file").asc(), F.col("seq").asc()]
    hour = F.coalesce(hour_bucket(F.col("ts")), F.lit(-(1 << 40)))
    folder = run_folder(records.sparkSession, "segment_positions")
    running_total(d, ["host"], hour, order, F.col("frame_bytes"), "end").write.parquet(folder)
    d = records.sparkSession.read.parquet(folder)
    return d.join(greedy_segments(d.select("host", "end", F.col("frame_bytes").alias("size")), max_bytes), ["host", "end"])


def segment_files(records: DataFrame, max_bytes: int = DEFAULT_SEGMENT_BYTES, gzipped: bool = False) -> DataFrame:
    """Framed segment files per host as ``path, host, segment, frames, bytes,
    first_ts, last_ts, content`` (the content is the exact file bytes)."""
    d = assign_segments(records, max_bytes)
    frame = F.concat(_le32(F.octet_length("payload")), F.encode(F.col("payload"), "UTF-8"))
    d = d.withColumn("_frame", frame)
    g = d.groupBy("host", "segment").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("frame_bytes").alias("bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.array_sort(F.collect_list(F.struct("end", "_frame"))).alias("_frames"),
    )
    content = F.unhex(F.array_join(F.transform("_frames", lambda x: F.hex(x["_frame"])), ""))
    suffix = ".bin.gz" if gzipped else ".bin"
    path = F.concat(F.lit("host-"), F.url_encode("host"), F.lit("/segment-"), F.lpad(F.col("segment").cast("string"), 6, "0"), F.lit(suffix))
    out = g.select(path.alias("path"), "host", "segment", "frames", "bytes", "first_ts", "last_ts",
                   content.alias("content"))
    if gzipped:
        out = out.withColumn("content", _gzip(F.col("content")))
    return out


def write_segments(segments: DataFrame, folder: str) -> DataFrame:
    """Write the files of ``segment_files`` under ``folder``; one row per file, without its content.

    The files are written when the result is evaluated.  Each appears under its
    name only when it is whole, so a repeated task replaces it and never appends.
    """
    described = segments.drop("content")

    def write(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                store, target = FileSystem.from_uri(f"{folder}/{path.as_py()}")
                store.create_dir(target.rpartition("/")[0])
                unfinished = f"{target}.{uuid.uuid4().hex}.tmp"
                with store.open_output_stream(unfinished, compression=None) as out:
                    out.write(content.as_buffer())
                store.move(unfinished, target)
            yield batch.drop_columns(["content"])

    return segments.select(*described.columns, "content").mapInArrow(write, described.schema)


def publish_segments(segments: DataFrame, folder: str) -> DataFrame:
    """Replace the archive in ``folder`` by the files of ``segment_files``; returns its index.

    The files form a new set, which readers see only once it is complete, so a
    rerun replaces the archive and a failed one leaves the old archive as it
    was.  Earlier sets stay on disk until their owner removes them.
    """
    spark = segments.sparkSession
    name = uuid.uuid4().hex
    write_segments(segments, f"{folder}/sets/{name}/files").write.parquet(f"{folder}/sets/{name}/index")
    # One row in one file: it appears as a whole or not at all.
    entry = spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("published"))
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return published_index(spark, folder)


def _published(spark: SparkSession, folder: str) -> str:
    newest = spark.read.parquet(f"{folder}/published").agg(F.max_by("name", "published")).first()[0]
    return f"{folder}/sets/{newest}"


def published_index(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the published archive: path, host, segment, frames, bytes, first_ts, last_ts."""
    return spark.read.parquet(f"{_published(spark, folder)}/index")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The published archive's files as ``read_datalog`` gives them."""
    return read_datalog(spark, f"{_published(spark, folder)}/files")


@F.pandas_udf(T.BinaryType())
def _gzip(col):
    return col.map(lambda b: gzip.compress(bytes(b)) if b is not None else None)
