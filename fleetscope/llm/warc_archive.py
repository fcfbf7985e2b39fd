"""WARC archives of web pages: writing with revisit records, and sequential reading.

Every record is a gzip member of its own.  Pages with equal payloads of at
least ``REVISIT_BYTES`` share one response record, that of the largest id; the
others become revisit records that refer to it.  The reader decompresses an
archive step by step, takes each record's block by its content length and
checks its digest where it has one.  It also reads archives of other writers,
which may leave out optional fields.

Defined cases: a null page counts as empty; a null id is written as an empty
field and read back as null; pages equal in id and payload are written as
often as they occur; an empty table gives no records; a damaged or cut-off
record raises an error that names the archive; further columns are ignored.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
import zlib
from base64 import b32encode

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import run_folder, ship_by_value
from fleetscope.sources.tables import read_table

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
_STEP = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def link_revisits(pages: DataFrame) -> DataFrame:
    """Pages (id, url, payload) with the id of the response that repeats their payload, if any."""
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    keys = pages.select("id", "digest").filter(F.octet_length("payload") >= REVISIT_BYTES)
    first = keys.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = keys.join(first, "digest").filter("id < refers_to").select("id", "digest", "refers_to").distinct()
    # The digest tells pages apart that share an id.
    return pages.join(revisits, ["id", "digest"], "left").drop("digest")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (id, url, payload, refers_to) as WARC files into ``folder``.

    Returns the archives written (path, records).  ``folder`` may be any
    location that pyarrow can write to.  A file gets its name once it is
    complete; a task that runs again writes files of its own, and only those
    of the successful run are returned.
    """
    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        path, out, records, size = None, None, 0, 0
        for batch in batches:
            for page in batch.itertuples(index=False):
                if out is None:
                    path, records, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{path}.open", compression=None)
                member = _member(*page)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    store.move(f"{path}.open", path)
                    yield pd.DataFrame({"path": [path], "records": [records]})
                    out = None
        if out is not None:
            out.close()
            store.move(f"{path}.open", path)
            yield pd.DataFrame({"path": [path], "records": [records]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    rows = pages.select(F.col("id").cast("string"), F.coalesce("url", F.lit("")), F.col("refers_to").cast("string"), "payload")
    return rows.mapInPandas(write, "path string, records long")


def _member(page_id: str | None, url: str, refers_to: str | None, payload: bytes) -> bytes:
    """One WARC record as a gzip member; a revisit carries the digest but no payload."""
    payload = bytes(payload)
    block = b"" if refers_to else payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id or ''}>",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: {_digest(payload)}",
        f"WARC-Block-Digest: {_digest(block)}",
        f"X-Payload-Length: {len(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(wbits=31)
    head = "\r\n".join(lines).encode("utf-8", "replace")
    return packer.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _fits(digest: str, data: bytes) -> bool:
    """Whether a SHA-1 digest in base32 or hexadecimal form is that of ``data``; other algorithms are not checked."""
    algorithm, _, value = digest.lower().partition(":")
    return algorithm != "sha1" or value in (_digest(data)[5:].lower(), hashlib.sha1(data).hexdigest())


def read_records(source):
    """Records of an open archive in order, as (headers by lower-case name, block); raises ``ValueError`` on damage.

    Compressed bytes are read in small steps, and no more than one record is held.
    """
    data = source.read(_STEP)
    while data:
        member, plain = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            if not data:
                raise ValueError("the last record is cut off")
            try:
                plain += member.decompress(data)
            except zlib.error as error:
                raise ValueError(f"a record is damaged: {error}") from None
            data = member.unused_data if member.eof else source.read(_STEP)
        data = data or source.read(_STEP)
        head = plain.find(b"\r\n\r\n")
        version, *fields = bytes(plain[:max(head, 0)]).decode("utf-8", "replace").split("\r\n")
        headers = {name.strip().lower(): value.strip() for name, _, value in (field.partition(":") for field in fields)}
        length = int(headers.get("content-length", -1))
        block = bytes(plain[head + 4:head + 4 + length])
        if not version.startswith("WARC/") or length < 0 or plain[head + 4 + length:] != b"\r\n\r\n":
            raise ValueError("a record's length does not fit its content")
        if not _fits(headers.get("warc-block-digest", ""), block):
            raise ValueError(f"the digest of {headers.get('warc-record-id')} does not fit its content")
        yield headers, block


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Records of the archives in column ``path``: id, url, payload (null for revisits) and headers."""
    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as source:
                    try:
                        for headers, block in read_records(source):
                            rows.append(_row(headers, block))
                            size += len(block)
                            if size >= ARCHIVE_BYTES // 8 or len(rows) == 1000:
                                yield _table(rows)
                                rows, size = [], 0
                    except ValueError as error:
                        raise ValueError(f"{path}: {error}") from None
                if rows:
                    yield _table(rows)

    return archives.select("path").mapInPandas(
        read, "id string, url string, record_type string, refers_to string, payload_sha1 string, payload_bytes long, payload binary")


def _table(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"payload_bytes": "Int64"})


def _row(headers: dict[str, str], block: bytes) -> dict:
    """A record as a row.  Of a stored HTTP message the payload is what follows its header."""
    name = lambda field: headers.get(field, "").strip("<>").removeprefix("urn:page:") or None
    kind = headers.get("warc-type")
    if headers.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    payload = None if kind == "revisit" else block
    digest = headers.get("warc-payload-digest") or (None if payload is None else _digest(payload))
    size = headers.get("x-payload-length", None if payload is None else len(payload))
    return {
        "id": name("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": kind, "refers_to": name("warc-refers-to"),
        "payload_sha1": digest and digest.partition(":")[2], "payload_bytes": None if size is None else int(size), "payload": payload,
    }


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page to archives in the shared folder and read them back."""
    spark = pages.sparkSession
    folder = run_folder(spark, "warc")
    location = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    write_archives(link_revisits(rows), f"{location}/archives").write.parquet(f"{folder}/index")
    archives = spark.read.parquet(f"{folder}/index")
    # The paths alone are so small that Spark would read all archives in one task.
    return read_archives(archives.repartition(max(1, archives.count())), f"{location}/archives")


def base32_to_hex(digest: Column) -> Column:
    """Lower-case hexadecimal form of a base32 SHA-1 digest, four letters (20 bits) at a time."""
    parts = [F.lpad(F.conv(F.substring(_to_digits(digest), 1 + 4 * i, 4), 32, 16), 5, "0") for i in range(8)]
    return F.lower(F.concat(*parts))


def _to_digits(digest: Column) -> Column:
    """Base32 letters (A-Z, 2-7) as the digits 0-9 and A-V of number base 32."""
    return F.translate(digest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV")


def run_archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All ``pages`` written to WARC archives and read back."""
    pages = read_table(spark, base, "pages")
    return archive_pages(pages).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", base32_to_hex(F.col("payload_sha1")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


ship_by_value(sys.modules[__name__])
