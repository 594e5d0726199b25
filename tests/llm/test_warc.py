"""WARC archives: exact round trip, revisits and chunks."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from shoplake.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"
PAGES = [(5, "http://a/\r\nx é", "<p>" + "same" * 50), (2, None, "<p>" + "same" * 50), (9, "u", "<p>" + "same" * 50),
         (1, "u", None), (3, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u", "a\r\n\r\nWARC/1.1\r\n\r\n" * 20),
         (8, "u", "é" * 400_000), (None, "u", "no id")]


def test_pages_come_back_whole(spark):
    rows = [(*p, "extra") for p in PAGES]
    got = {r.page_id: r for r in warc.archive_round_trip(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(PAGES)
    for page, _, html in PAGES:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), sha256(data).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (
            ("revisit", 2) if page in (5, 9) else ("response", None))


def test_chunks_are_bounded_and_digests_grow(spark, scratch_dir):
    text = "0123456789" * 70_000
    pages = spark.createDataFrame([(1, "u", text, None)], SCHEMA)
    chunks = warc.read_archives(warc.write_archives(warc.plan_records(pages), scratch_dir)).orderBy("chunk_no").collect()
    assert len(chunks) > 2 and max(len(c.data) for c in chunks) <= warc.CHUNK_BYTES
    assert b"".join(bytes(c.data) for c in chunks) == text.encode()
    for c in chunks:
        assert c.digest == sha256(text.encode()[:c.n_bytes]).hexdigest()
    assert [c.last for c in chunks] == [False] * (len(chunks) - 1) + [True]


def test_repeated_pages_and_no_pages(spark):
    twice = [(1, "u", "x" * 200, None)] * 2
    got = warc.archive_round_trip(spark, spark.createDataFrame(twice, SCHEMA)).collect()
    assert [r.record_type for r in got] == ["response"] * 2
    assert warc.archive_round_trip(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_split_has_its_own_reader(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 1)
    rows = [(i, "u", f"page {i} " * 50, None) for i in range(6)]
    splits = warc.write_archives(warc.plan_records(spark.createDataFrame(rows, SCHEMA).coalesce(1)), scratch_dir)
    read = warc.read_archives(splits).select("record_id", F.spark_partition_id().alias("task")).distinct().collect()
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true" and splits.where("end > start").count() >= 6
    assert len({r.task for r in read}) == 6
