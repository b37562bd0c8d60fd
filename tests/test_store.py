"""The request store: reloads are idempotent, batches add up to a full load, lookups agree."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loglens.plans.loading import INCREMENT_CUTOFF
from loglens.sources import store, tables
from tests.compare import rows_of_spark, same_rows


def test_full_load_twice_gives_same_tables(spark, odd_root, scratch):
    lines, files = tables.access_lines(spark, odd_root), tables.log_files(spark, odd_root)
    folder = os.path.join(scratch, "store")
    first = store.load_access_log(spark, lines, files, folder).first()
    snapshot = {t: rows_of_spark(spark.read.parquet(os.path.join(folder, t))) for t in store.TABLES}
    second = store.load_access_log(spark, lines, files, folder).first()
    assert tuple(first) == tuple(second)
    for t in store.TABLES:
        assert same_rows(rows_of_spark(spark.read.parquet(os.path.join(folder, t))), snapshot[t])
    assert first["inserted"] + first["rejected"] == lines.count()
    ids = [r[0] for r in store.read_requests(spark, folder).select("id").collect()]
    assert sorted(ids) == list(range(1, first["inserted"] + 1))
    for key in ("ip", "url"):
        total = store.read_counters(spark, folder, key).agg(F.sum("hits")).first()[0]
        assert total == first["inserted"]


def test_increments_end_where_a_full_load_ends(spark, odd_root, scratch):
    lines, files = tables.access_lines(spark, odd_root), tables.log_files(spark, odd_root)
    full = os.path.join(scratch, "full")
    store.load_access_log(spark, lines, files, full)
    inc = os.path.join(scratch, "inc")
    # Split the files at their median arrival so both batches hold rows.
    arrivals = sorted(r[0] for r in files.select("arrived_at").collect())
    cut = arrivals[len(arrivals) // 2] if len(arrivals) > 1 else INCREMENT_CUTOFF
    early = files.where(F.col("arrived_at") < F.lit(cut))
    late = files.where(~(F.col("arrived_at") < F.lit(cut)))
    b1 = store.load_increment(spark, lines, early, inc, 1)
    again = store.load_increment(spark, lines, early, inc, 1)
    assert again == b1
    b2 = store.load_increment(spark, lines, late, inc, 2)
    assert b2["last_id"] == b1["inserted"] + b2["inserted"]
    got = store.read_increment_requests(spark, inc)
    want = store.read_requests(spark, full)
    assert same_rows(rows_of_spark(got), rows_of_spark(want))
    for key in ("ip", "url"):
        assert same_rows(
            rows_of_spark(store.read_increment_counters(spark, inc, key)),
            rows_of_spark(store.read_counters(spark, full, key)),
        )
    rejected = store.read_increment_rejected(spark, inc)
    assert same_rows(rows_of_spark(rejected), rows_of_spark(store.read_rejected(spark, full)))


def test_lookups_match_the_stored_table(spark, small_root, scratch):
    lines, files = tables.access_lines(spark, small_root), tables.log_files(spark, small_root)
    folder = os.path.join(scratch, "store")
    store.load_access_log(spark, lines, files, folder)
    reqs = store.read_requests(spark, folder)
    some = reqs.orderBy("id").first()
    by_id = store.lookup_requests(reqs, id=some["id"]).collect()
    assert len(by_id) == 1 and by_id[0] == some
    n_ip = store.lookup_requests(reqs, ip=some["ip"]).count()
    counter = store.read_counters(spark, folder, "ip").where(F.col("ip") == some["ip"]).first()
    assert n_ip == counter["hits"]
    assert store.lookup_requests(reqs, ip=some["ip"] + " ").count() == 0
    top = store.top_ip_from_counters(spark, folder, 1).first()
    assert top["hits"] == store.read_counters(spark, folder, "ip").agg(F.max("hits")).first()[0]


def test_marker_tells_current_from_stale(spark, small_root, scratch):
    lines, files = tables.access_lines(spark, small_root), tables.log_files(spark, small_root)
    folder = os.path.join(scratch, "store")
    sources = store.source_signature(spark, [tables.table_path(small_root, "access_lines")])
    assert not store.is_loaded(spark, folder, sources)
    store.load_access_log(spark, lines, files, folder, sources=sources)
    assert store.is_loaded(spark, folder, sources)
    changed = [[p, size + 1, mtime] for p, size, mtime in sources]
    assert not store.is_loaded(spark, folder, changed)


def test_a_failed_reload_leaves_the_store_marked_incomplete(spark, small_root, scratch):
    lines, files = tables.access_lines(spark, small_root), tables.log_files(spark, small_root)
    folder = os.path.join(scratch, "store")
    store.load_access_log(spark, lines, files, folder)
    assert store.is_loaded(spark, folder)
    # A log file table without the arrival column makes the next load fail part-way.
    broken = files.drop("arrived_at")
    try:
        store.load_access_log(spark, lines, broken, folder)
    except Exception:
        pass
    assert not store.is_loaded(spark, folder)
    store.load_access_log(spark, lines, files, folder)
    assert store.is_loaded(spark, folder)
