"""Datalog framing, record decoding, deduplication, export and segments."""

import gzip
import json
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetscope.plans import archive
from fleetscope.session import checkpoint_root
from fleetscope.sources import datalog as D


def frame(payload: bytes) -> bytes:
    return struct.pack("<i", len(payload)) + payload


def rec(name="m", ts=1000, tags=None, data=None, mapping=None):
    meta = {"name": name, "timestamp": ts, "tags": tags or {"host": "h1"}, "insightType": "GAUGE"}
    if mapping:
        meta["insightMappingId"] = mapping
    return json.dumps({"metadata": meta, "data": data}).encode()


def files_df(spark, files):
    return spark.createDataFrame(list(files.items()), "path string, content binary")


# The payloads below are made up for the test, including the broken ones.
def sample_files():
    good = frame(rec("a", 1000, data={"value": 1.5})) + frame(rec("b", 2000, data=None))
    big = b"x" * (1 << 20)
    return {
        "/f/plain.bin": good + b"\x01\x00",
        "/f/zipped.bin.gz": gzip.compress(frame(rec("c", 3000, data={"count": 7}))),
        "/f/empty.bin": b"",
        "/f/negative.bin": frame(rec("d")) + struct.pack("<i", -5) + frame(rec("e")),
        "/f/toolong.bin": struct.pack("<i", (1 << 20) + 1) + b"{}",
        "/f/exact.bin": frame(big),
        "/f/cut.bin": struct.pack("<i", 50) + b"{}",
        "/f/bad.bin": frame(b"not json") + frame(b'{"metadata":{"name":"t"}} trailing')
        + frame(b'{"data":1}') + frame(b'{"metadata":{"name":""}}'),
    }


def test_frames(spark):
    rows = D.decode_frames(files_df(spark, sample_files())).collect()
    by = {}
    for r in rows:
        by.setdefault(r["file"], []).append(r)
    assert [r["seq"] for r in by["/f/plain.bin"]] == [0, 1] and all(r["error"] is None for r in by["/f/plain.bin"])
    assert len(by["/f/zipped.bin.gz"]) == 1 and by["/f/zipped.bin.gz"][0]["error"] is None
    assert "/f/empty.bin" not in by
    assert [r["error"] for r in by["/f/negative.bin"]] == [None, "bad_length"]
    assert [r["error"] for r in by["/f/toolong.bin"]] == ["bad_length"]
    assert by["/f/exact.bin"][0]["error"] is None and len(by["/f/exact.bin"][0]["payload"]) == 1 << 20
    assert [r["error"] for r in by["/f/cut.bin"]] == ["truncated"]


def test_records_and_rejects(spark):
    frames = D.decode_frames(files_df(spark, sample_files()))
    recs = {(r["file"], r["seq"]): r for r in D.decode_records(frames).collect()}
    assert [recs[("/f/bad.bin", i)]["reason"] for i in range(4)] == ["invalid_json", "invalid_json",
                                                                      "no_metadata", "no_name"]
    a = recs[("/f/plain.bin", 0)]
    assert a["ok"] and a["name"] == "a" and a["n_tags"] == 1 and not a["data_null"]
    assert recs[("/f/plain.bin", 1)]["data_null"]


# Made-up payloads at the border of what counts as a JSON record.
def test_only_strict_json_with_a_text_name_is_a_record(spark):
    payloads = [b'\n\t {"metadata":{"name":"padded"}}\r\n', b"{'metadata':{'name':'single'}}", b'{"metadata":{"name":123}}',
                b'{"metadata":{"name":null}}', b'{"metadata":"text"}', b'{"metadata":{"name":"a"}},{"metadata":{"name":"b"}}']
    frames = D.decode_frames(files_df(spark, {"/j.bin": b"".join(map(frame, payloads))}))
    got = [(r["name"], r["reason"]) for r in D.decode_records(frames).orderBy("seq").collect()]
    assert got == [("padded", None), (None, "invalid_json"), (None, "no_name"), (None, "no_name"), (None, "no_metadata"),
                   (None, "invalid_json")]


def test_dedupe_ignores_tag_order_and_repeats(spark):
    p1 = b'{"metadata":{"name":"n","timestamp":5,"tags":{"a":"1","b":"2"}},"data":{"x":2}}'
    p2 = b'{"metadata":{"name":"n","timestamp":5,"tags":{"b":"2","a":"1","a":"1"}},"data":{"x":1}}'
    p3 = b'{"metadata":{"name":"n","timestamp":5,"tags":{"a":"1","b":"X"}},"data":{"x":1}}'
    frames = D.decode_frames(files_df(spark, {"/x.bin": frame(p1) + frame(p2) + frame(p3)}))
    out = D.dedupe_records(D.decode_records(frames).filter("ok")).collect()
    copies = sorted(r["copies"] for r in out)
    assert copies == [1, 2]


def test_export_round_trip(spark):
    files = {"/r.bin": frame(rec("a", 1000, data={"value": 1.5}, mapping="m1")) + frame(rec("b", 2000))}
    records, _ = D.ingest_archive(files_df(spark, files))
    lines = {r["name"]: json.loads(r["line"]) for r in D.export_records_json(records).collect()}
    assert lines["a"]["metadata"]["insightMappingId"] == "m1" and lines["a"]["data"] == {"value": 1.5}
    assert "insightMappingId" not in lines["b"]["metadata"] and lines["b"]["data"] is None
    assert lines["b"]["metadata"]["timestamp"] == 2000 and lines["b"]["metadata"]["tags"] == {"host": "h1"}


def test_segments_roll_and_read_back(spark):
    payloads = [rec("m", 1000 + i, data={"i": i}) for i in range(20)]
    files = {"/s.bin": b"".join(frame(p) for p in payloads)}
    records, _ = D.ingest_archive(files_df(spark, files))
    budget = 3 * (len(payloads[0]) + 4) + 2
    segs = D.segment_files(records, budget).orderBy("segment").collect()
    assert all(s["bytes"] <= budget for s in segs)
    assert sum(s["frames"] for s in segs) == 20
    back = D.decode_frames(spark.createDataFrame([(s["path"], s["content"]) for s in segs],
                                                 "path string, content binary"))
    assert back.filter(F.col("error").isNull()).count() == 20


def test_written_segments_are_files_that_hold_every_record_once(spark, tmp_path):
    # Made-up hosts whose names need care in paths; one record has no host.
    payloads = [rec("m", 1000 + i, tags={"host": h} if h else {"zone": "z"}) for i in range(4) for h in ("a/b ü", "10", "")]
    records, _ = D.ingest_archive(files_df(spark, {"/s.bin": b"".join(map(frame, payloads))}))
    for gzipped in (False, True):
        folder = f"{tmp_path}/{gzipped}"
        segments = D.write_segments(D.segment_files(records, 200, gzipped), folder)
        hosts = [{r["host"] for r in segments.collect()} for _ in range(2)]
        assert hosts == [{"a/b ü", "10", ""}] * 2
        back = D.decode_frames(D.read_datalog(spark, folder)).collect()
        assert sorted(r["payload"].encode() for r in back) == sorted(payloads)


def test_a_rerun_replaces_the_archive_and_a_failed_one_leaves_it(spark, tmp_path):
    payloads = [rec("m", 1000 + i, tags={"host": "h"}) for i in range(9)]
    ingest = lambda some: D.segment_files(D.ingest_archive(files_df(spark, {"/s.bin": b"".join(map(frame, some))}))[0], 2 * len(payloads[0]) + 8)
    stored = lambda: sorted(r["payload"].encode() for r in D.decode_frames(D.read_published(spark, str(tmp_path))).collect())
    assert D.publish_segments(ingest(payloads), str(tmp_path)).count() == 5 and stored() == sorted(payloads)
    assert D.publish_segments(ingest(payloads[:3]), str(tmp_path)).count() == 2 and stored() == sorted(payloads[:3])
    broken = ingest(payloads).withColumn("content", F.when(F.col("segment") < 4, F.col("content")).otherwise(F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        D.publish_segments(broken, str(tmp_path))
    assert stored() == sorted(payloads[:3]) and D.published_index(spark, str(tmp_path)).count() == 2


def test_retain_by_size_keeps_newest(spark):
    payloads = [rec("m", 1000 + i) for i in range(5)]
    records, _ = D.ingest_archive(files_df(spark, {"/k.bin": b"".join(frame(p) for p in payloads)}))
    size = len(payloads[0]) + 4
    kept = D.retain_by_size(records, 2 * size).filter("kept").select("ts").collect()
    assert len(kept) == 2


def test_frames_are_passed_on_every_few_megabytes():
    content = frame(b"x" * (1 << 20)) * 20
    files = pa.RecordBatch.from_pydict({"path": ["/f/a.bin", "/f/b.bin"], "content": [content, content]})
    found = list(D._frames_batches([files]))
    assert max(b.nbytes for b in found) < 6 << 20
    assert [(r["file"], r["seq"]) for b in found for r in b.to_pylist()] == [(f, i) for f in ("/f/a.bin", "/f/b.bin") for i in range(20)]


def test_each_delivery_batch_is_one_file(spark, tmp_path):
    contents = [b"".join(frame(rec(f"m{f}-{i}", 1000 + 300_000 * (i % 3))) for i in range(300)) for f in range(8)]
    files = spark.createDataFrame([(f"/f/{i}.bin", c) for i, c in enumerate(contents)], "path string, content binary")
    files.repartition(8).write.parquet(f"{tmp_path}/datalog_files.parquet")
    before = set(Path(checkpoint_root(spark)).glob("runs/batch_records/*"))
    rows = archive.run_batch_records(spark, str(tmp_path)).collect()
    assert sorted(r.records for r in rows) == [800, 800, 800]
    (out,) = [p for p in Path(checkpoint_root(spark)).glob("runs/batch_records/*") if p not in before and list(p.glob("host_folder=*"))]
    assert len(list(out.rglob("*.parquet"))) == 3
