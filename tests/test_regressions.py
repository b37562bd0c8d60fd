"""Cases that once gave wrong rows: clock changes, odd separators, interrupted commits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.operators import listening, traffic
from loglens.sources import files, store, tables
from loglens.streaming import jobs


def test_hours_stay_apart_when_clocks_change(spark, scratch):
    # Made-up requests around the change to summer time in New York.
    lines = spark.createDataFrame(
        [(f'10.0.0.1 - - [08/Mar/2026:0{h}:30:00 +0000] "GET / HTTP/1.1" 200 1',) for h in range(5, 9)], "line string"
    )
    results = []
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for at, name in enumerate(("UTC", "America/New_York")):
            spark.conf.set("spark.sql.session.timeZone", name)
            landing, ckpt, out = (os.path.join(scratch, f"{n}{at}") for n in ("landing", "ckpt", "out"))
            lines.write.parquet(landing)
            stream = spark.readStream.schema("line string").parquet(landing)
            jobs.run_to_end(jobs.start_hourly_hits_stream(stream, ckpt, out))
            reports = (traffic.hourly_hits(lines), traffic.hourly_status_mix(lines), jobs.read_snapshot(spark, out))
            results.append([sorted((r["hour_utc"], r["hits"]) for r in report.collect()) for report in reports])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1]
    assert all([hour.hour for hour, _ in report] == [5, 6, 7, 8] for report in results[0])


def test_counts_of_words_with_unicode_separators_read_back(spark, scratch):
    words = [f"a{separator}b" for separator in ("\u0085", "\u2028", "\u2029")]
    counts = spark.createDataFrame([(w, 2) for w in words], "word string, count bigint")
    path = os.path.join(scratch, "counts")
    files.write_counts(counts, path, "word", "count")
    assert sorted(map(tuple, files.read_counts(spark, path, "word", "count").collect())) == [(w, 2) for w in words]


def test_sql_over_view_leaves_other_braces_alone(spark):
    found = listening.sql_over_view(spark.range(3), "braces", "SELECT count(*) AS n FROM {view} WHERE 'aa' RLIKE 'a{2}'")
    assert found.first()["n"] == 3


def test_interrupted_commit_leaves_other_batches_and_is_redone(spark, odd_root, scratch, monkeypatch):
    lines, listed = tables.access_lines(spark, odd_root), tables.log_files(spark, odd_root)
    part = F.pmod(F.hash("log_file"), F.lit(2)) == 0
    first = store.load_increment(spark, lines, listed.where(part), scratch, 1)

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_commit", stop)
        with pytest.raises(OSError):
            store.load_increment(spark, lines, listed.where(~part), scratch, 2)
    assert store.read_increment_report(spark, scratch).count() == 1
    second = store.load_increment(spark, lines, listed.where(~part), scratch, 2)
    assert second["last_id"] == first["inserted"] + second["inserted"]
    assert store.read_increment_requests(spark, scratch).count() == second["last_id"]
