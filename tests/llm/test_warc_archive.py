import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from fleetscope.llm.warc_archive import _member, _row, archive_pages, base32_to_hex, read_records


class Dribble(io.BytesIO):
    """A stream that gives a few bytes at a time."""

    def read(self, n=-1):
        return super().read(min(n, 7))


def test_reader_gives_records_in_order_from_any_step():
    members = [_member("1", "u", None, b"x\r\n\r\nWARC/1.1" * 50), _member("2", "u", "1", b"y" * 2000), _member(None, "", None, b"")]
    for stream in (io.BytesIO, Dribble):
        found = list(read_records(stream(b"".join(members))))
        assert [h["warc-type"] for h, _ in found] == ["response", "revisit", "response"]
        assert [len(b) for _, b in found] == [650, 0, 0]
    assert list(read_records(io.BytesIO(b""))) == []


@pytest.mark.parametrize("damage", [lambda m: m[:-9], lambda m: m[:60] + b"\x00\x00" + m[62:], lambda m: m + b"trailing"])
def test_damage_is_reported(damage):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damage(_member("1", "u", None, bytes(range(256)) * 9)))))


def test_pages_round_trip(spark):
    # Invented pages: nulls, copies of long and short payloads, a very long one, clashing column names.
    long = "<p>é</p>" * 200
    rows = [(1, "a", long, "x"), (5, None, long, "x"), (3, "b c\r\nd", long, "x"), (7, "s", "short", None), (8, "s", "short", None),
            (9, "n", None, None), (10, "n", "", None), (11, "l", "0123456789" * 300_000, None), (None, "i", "no id", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    got = archive_pages(pages).withColumn("sha1", base32_to_hex(F.col("payload_sha1"))).collect()
    want = set()
    for i, _, html, _ in rows:
        data = (html or "").encode()
        same = max(r[0] for r in rows if r[2] == html and r[0]) if len(data) >= 1000 else i
        want.add((None if i is None else str(i), len(data), hashlib.sha1(data).hexdigest(), "response" if same == i else "revisit",
                  None if same == i else str(same), None if same != i else data))
    assert {(r.id, r.payload_bytes, r.sha1, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got} == want
    assert len(got) == len(rows)
    assert archive_pages(pages.limit(0)).count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark):
    # Invented pages: id 1 occurs with a copy of page 5 and with a text of its own.
    copied, own = "<p>copy</p>" * 200, "<p>own</p>" * 200
    pages = spark.createDataFrame([(1, "u", copied), (1, "u", own), (5, "u", copied)], "page_id long, url string, html string")
    found = {(r.id, r.refers_to, r.payload and bytes(r.payload)) for r in archive_pages(pages).collect()}
    assert found == {("1", "5", None), ("1", None, own.encode()), ("5", None, copied.encode())}


def test_archives_of_other_writers():
    # Invented records with the required fields only, and one with a stored HTTP message and a hexadecimal digest.
    record = lambda head, block: gzip.compress("\r\n".join(["WARC/1.0", *head, f"content-length:{len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    message = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>text</p>"
    fields = ["WARC-Record-ID: <urn:uuid:1>", "WARC-Date: 2026-01-01T00:00:00Z"]
    source = io.BytesIO(record([*fields, "WARC-Type: warcinfo"], b"software: x") + record(
        [*fields, "Warc-Type: response", "Content-Type: application/http; msgtype=response", f"WARC-Block-Digest: sha1:{hashlib.sha1(message).hexdigest()}"], message))
    info, page = (_row(*r) for r in read_records(source))
    assert (info["id"], info["record_type"], info["url"], info["payload_bytes"]) == ("urn:uuid:1", "warcinfo", None, 11)
    assert (page["record_type"], page["payload"], page["payload_bytes"]) == ("response", b"<p>text</p>", 11)
