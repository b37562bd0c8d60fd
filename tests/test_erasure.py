"""Erasing a client leaves all else as it was, also when it is interrupted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.sources import erasure, store, tables
from tests.compare import rows_of_spark, same_rows

CLIENT = "10.153.239.5"


def load(spark, root, folder, monkeypatch, per_part=2_000):
    monkeypatch.setattr(store, "REQUESTS_PER_PART", per_part)
    store.load_access_log(spark, tables.access_lines(spark, root), tables.log_files(spark, root), folder)


def contents(spark, folder) -> dict[str, list]:
    return {name: rows_of_spark(spark.read.parquet(os.path.join(folder, name))) for name in store.TABLES}


def expected(spark, folder) -> dict[str, list]:
    """The tables without the client, counted anew from the stored requests."""
    requests = spark.read.parquet(os.path.join(folder, "requests")).where(F.col("ip") != CLIENT)
    rejected = store.read_rejected(spark, folder)
    kept = [row for row in rows_of_spark(rejected) if (row[2].split() or [""])[0] != CLIENT]
    counters = {f"{key}_counters": rows_of_spark(requests.groupBy(key).count()) for key in ("ip", "url")}
    return {"requests": rows_of_spark(requests), "rejected": kept} | counters


def test_only_the_client_goes(spark, odd_root, scratch, monkeypatch):
    load(spark, odd_root, scratch, monkeypatch)
    want = expected(spark, scratch)
    before = {f for f in os.listdir(os.path.join(scratch, "requests")) if f.startswith("part=")}
    report = erasure.erase_client(spark, scratch, CLIENT).collect()
    got = contents(spark, scratch)
    assert all(same_rows(got[name], want[name]) for name in store.TABLES)
    hits = dict(want["url_counters"])
    assert all(row["hits_left"] == hits.get(row["url"], 0) for row in report) and len(report) > 1
    assert before == {f for f in os.listdir(os.path.join(scratch, "requests")) if f.startswith("part=")}
    assert erasure.erase_client(spark, scratch, CLIENT).count() == 0
    assert same_rows(contents(spark, scratch)["url_counters"], want["url_counters"])


def test_files_without_the_client_are_not_rewritten(spark, odd_root, scratch, monkeypatch):
    load(spark, odd_root, scratch, monkeypatch, per_part=50)
    table = spark.read.parquet(os.path.join(scratch, "requests"))
    rare = table.groupBy("ip").count().orderBy("count", "ip").first()["ip"]
    parts = {f"part={row['part']}" for row in table.where(F.col("ip") == rare).collect()}

    def files() -> set[str]:
        return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(scratch, "requests")) for f in names if f.startswith("part-")}

    before = files()
    erasure.erase_client(spark, scratch, rare)
    assert {os.path.basename(os.path.dirname(path)) for path in before - files()} == parts


@pytest.mark.parametrize("per_part", [1, 100_000])
@pytest.mark.parametrize("fails_at", [1, 3, 4])
def test_an_interrupted_erasure_is_completed(spark, small_root, scratch, monkeypatch, per_part, fails_at):
    """The run stops after some tables were replaced; the next call finishes the rest."""
    if per_part == 1:
        lines = tables.access_lines(spark, small_root).where(F.col("line").startswith(CLIENT + " ")).limit(4)
        monkeypatch.setattr(store, "REQUESTS_PER_PART", 1)
        store.load_access_log(spark, lines, tables.log_files(spark, small_root), scratch)
    else:
        load(spark, small_root, scratch, monkeypatch, per_part)
    want = expected(spark, scratch)
    replace = erasure._replace

    def stopped(spark, folder, note):
        some = dict(list(erasure.SMALL_TABLES.items())[:fails_at])
        with monkeypatch.context() as part:
            part.setattr(erasure, "SMALL_TABLES", some)
            replace(spark, folder, note if fails_at > 3 else note | {"parts": []})
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(erasure, "_replace", stopped)
        with pytest.raises(RuntimeError):
            erasure.erase_client(spark, scratch, CLIENT)
    report = erasure.erase_client(spark, scratch, CLIENT)
    got = contents(spark, scratch)
    assert all(same_rows(got[name], want[name]) for name in store.TABLES)
    assert report.count() > 0
    assert CLIENT not in open(os.path.join(scratch, erasure.NOTE)).read()
