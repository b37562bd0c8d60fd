"""Sketch error bounds against exact counts, and streams against batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loglens.operators import counters, sketches, text
from loglens.plans import approx, hits, loading, traffic
from loglens.streaming import jobs
from tests.compare import rows_of_spark, same_rows


def check_top_bound(exact: dict, got: list, k: int, slack: float, total: int):
    true_sorted = sorted(exact.values(), reverse=True)
    t = true_sorted[min(k, len(true_sorted)) - 1]
    assert len(got) == min(k, len(exact))
    keys = [g[0] for g in got]
    assert len(set(keys)) == len(keys)
    for key, est in got:
        assert abs(est - exact[key]) <= slack * total
    for key, c in exact.items():
        if c > t + 2 * slack * total:
            assert key in keys
        if c < t - 2 * slack * total:
            assert key not in keys


def test_heavy_hitters_with_many_partitions(spark):
    # A skewed key set spread over many partitions, more keys than are tracked.
    df = spark.range(0, 40000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
        .alias("key")
    )
    exact = {r["key"]: r["n"] for r in df.groupBy("key").agg(F.count("*").alias("n")).collect()}
    got = [(r["key"], r["est_hits"]) for r in sketches.approx_top_k(df, "key", 10, tracked=192).collect()]
    n = sum(exact.values())
    # A sketch of 256 places is at most 3.5/256 of the rows off.
    for key, est in got:
        assert abs(exact[key] - est) <= 3.5 * n / 256
    assert got[0][0] == "hot"


def test_approx_top_reports_within_bounds(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        exact = {r["url"]: r["hits"] for r in hits.url_hit_ranking(spark, root).collect()}
        got = [(r["url"], r["est_hits"]) for r in approx.approx_top_urls(spark, root).collect()]
        check_top_bound(exact, got, 10, 0.001, sum(exact.values()))
        exact = {r["ip"]: r["hits"] for r in hits.ip_hit_ranking(spark, root).collect()}
        got = [(r["ip"], r["est_hits"]) for r in approx.approx_top_ips(spark, root).collect()]
        check_top_bound(exact, got, 10, 0.001, sum(exact.values()))


def test_approx_distinct_within_two_percent(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        est = approx.approx_distinct_keys(spark, root).first()
        ips = loading.ip_counters(spark, root).count()
        urls = loading.url_counters(spark, root).count()
        assert abs(est["clients_est"] - ips) <= 0.02 * ips
        assert abs(est["urls_est"] - urls) <= 0.02 * urls


def test_approx_reach_within_five_percent(spark, small_root):
    exact = {r["url"]: (r["hits"], r["clients"]) for r in traffic.url_reach(spark, small_root).collect()}
    got = approx.approx_url_reach(spark, small_root).collect()
    assert len(got) == len(exact)
    for r in got:
        hits_, clients = exact[r["url"]]
        assert r["hits"] == hits_
        assert 1 <= r["clients_est"] <= hits_
        assert abs(r["clients_est"] - clients) <= 0.05 * clients


def _land(spark, df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_counter_stream_survives_restart(spark, small_root, scratch):
    lines = spark.read.parquet(os.path.join(small_root, "access_lines.parquet"))
    landing, ckpt, out = (os.path.join(scratch, n) for n in ("landing", "ckpt", "out"))
    files = sorted(r[0] for r in lines.select("log_file").distinct().collect())
    _land(spark, lines.where(F.col("log_file") == files[0]), landing, "000")

    def start():
        stream = jobs.landed_files(spark, landing, jobs.ACCESS_LINES_SCHEMA)
        return jobs.start_counter_stream(stream, "ip", ckpt, out)

    jobs.run_to_end(start())
    first = jobs.read_totals(spark, out, ["ip"]).count()
    for i, f in enumerate(files[1:], start=1):
        _land(spark, lines.where(F.col("log_file") == f), landing, f"{i:03d}")
    jobs.run_to_end(start())
    jobs.run_to_end(start())
    got = rows_of_spark(jobs.read_totals(spark, out, ["ip"]))
    want = rows_of_spark(counters.ip_counters(lines))
    assert first > 0
    assert same_rows(got, want)


def test_totals_are_the_newest_published_rows_found_without_a_sort(spark, scratch):
    # Made-up totals: b changes to NULL, c comes later.
    for epoch, rows in enumerate([[("a", 1, 5), ("b", 2, 6)], [("b", None, 7), ("c", 3, 8)]]):
        spark.createDataFrame(rows, "key string, count bigint, size bigint").write.parquet(f"{scratch}/epoch={epoch}")
    totals = jobs.read_totals(spark, scratch, ["key"])
    assert totals.columns == ["key", "count", "size"]
    assert {tuple(row) for row in totals.collect()} == {("a", 1, 5), ("b", None, 7), ("c", 3, 8)}
    assert "Sort" not in totals._jdf.queryExecution().executedPlan().toString()


def test_word_stream_equals_batch(spark, small_root, scratch):
    docs = spark.read.parquet(os.path.join(small_root, "text_lines.parquet"))
    landing, ckpt, out = (os.path.join(scratch, n) for n in ("landing", "ckpt", "out"))
    sliced = docs.withColumn("s", F.pmod(F.xxhash64("text_file"), F.lit(3)))
    for i in range(3):
        _land(spark, sliced.where(F.col("s") == i).drop("s"), landing, f"{i:03d}")
    stream = jobs.landed_files(spark, landing, jobs.TEXT_LINES_SCHEMA, files_per_trigger=1)
    jobs.run_to_end(jobs.start_word_count_stream(stream, ckpt, out))
    got = rows_of_spark(jobs.read_totals(spark, out, ["word"]))
    assert same_rows(got, rows_of_spark(text.word_counts(docs)))


def test_load_stream_equals_batch_apart_from_ids(spark, small_root, scratch):
    lines = spark.read.parquet(os.path.join(small_root, "access_lines.parquet"))
    landing, ckpt, req, rej = (os.path.join(scratch, n) for n in ("landing", "ckpt", "req", "rej"))
    files = sorted(r[0] for r in lines.select("log_file").distinct().collect())
    for i, f in enumerate(files):
        _land(spark, lines.where(F.col("log_file") == f), landing, f"{i:03d}")
    stream = jobs.landed_files(spark, landing, jobs.ACCESS_LINES_SCHEMA)
    jobs.run_to_end(jobs.start_load_stream(stream, ckpt, req, rej))
    from loglens.operators.requests import REQUEST_SCHEMA

    stored = jobs.read_appended(spark, req, REQUEST_SCHEMA)
    assert stored.select("id").distinct().count() == stored.count()
    assert stored.where("id <= 0").count() == 0
    batch = loading.parsed_requests(spark, small_root)
    assert same_rows(rows_of_spark(stored.drop("id")), rows_of_spark(batch.drop("id")))
    quarantine = spark.read.parquet(rej)
    assert same_rows(
        rows_of_spark(quarantine.select("log_file", "line_no", "line")),
        rows_of_spark(loading.rejected_log_lines(spark, small_root)),
    )


def test_windowed_counts_include_open_windows_and_drop_late_rows(spark, scratch):
    import datetime as dt

    # Made-up requests every 7 minutes over ten hours, then two late ones.
    start = dt.datetime(2026, 2, 1, 0, 0, 0)

    def line(minute: int, path: str) -> str:
        stamp = (start + dt.timedelta(minutes=minute)).strftime("%d/%b/%Y:%H:%M:%S") + " +0000"
        return f'10.0.0.1 - - [{stamp}] "GET {path} HTTP/1.1" 200 1'

    first = [("f", i + 1, line(7 * i, "/a" if i % 3 else "/b")) for i in range(86)] + [("f", 999, "junk")]
    # The watermark is two hours before minute 595: hour 0 is closed, hour 8 open.
    late = [("g", 1, line(5, "/a")), ("g", 2, line(500, "/a"))]
    landing, ckpt, out = (os.path.join(scratch, n) for n in ("landing", "ckpt", "out"))
    for number, rows in (("000", first), ("001", late)):
        _land(spark, spark.createDataFrame(rows, jobs.ACCESS_LINES_SCHEMA), landing, number)
        stream = jobs.landed_files(spark, landing, jobs.ACCESS_LINES_SCHEMA)
        jobs.run_to_end(jobs.start_windowed_url_hits_stream(stream, ckpt, out, watermark="2 hours"))
    current = jobs.read_totals(spark, out, ["window_start", "window_end", "url"])
    got = {(r["window_start"], r["url"]): r["hits"] for r in current.collect()}
    want: dict = {}
    for minute, path in [(7 * i, "/a" if i % 3 else "/b") for i in range(86)] + [(500, "/a")]:
        key = (start + dt.timedelta(hours=minute // 60), path)
        want[key] = want.get(key, 0) + 1
    assert got == want


def test_hourly_stream_keeps_its_small_state_in_few_partitions(spark, scratch):
    # Made-up requests of 40 hours.
    lines = [("f", h, f'10.0.0.1 - - [{1 + h // 24:02d}/Feb/2026:{h % 24:02d}:05:00 +0000] "GET /a HTTP/1.1" 200 1') for h in range(40)]
    landing, ckpt, out = (os.path.join(scratch, n) for n in ("landing", "ckpt", "out"))
    _land(spark, spark.createDataFrame(lines, jobs.ACCESS_LINES_SCHEMA), landing, "000")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 20)
    try:
        jobs.run_to_end(jobs.start_hourly_hits_stream(jobs.landed_files(spark, landing, jobs.ACCESS_LINES_SCHEMA), ckpt, out))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert [r["hits"] for r in jobs.read_snapshot(spark, out).collect()] == [1] * 40
    partitions = [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]
    assert len(partitions) == jobs.HOUR_PARTITIONS


def test_counter_stream_matches_a_line_once(spark, small_root, capsys):
    lines = spark.read.parquet(os.path.join(small_root, "access_lines.parquet"))
    for key in ("ip", "url"):
        jobs.accepted_key_stream(lines, key).explain()
        assert capsys.readouterr().out.count("regexp_extract(") == 1


def test_windowed_stream_cuts_time_and_url_out_once(spark, small_root, capsys):
    lines = spark.read.parquet(os.path.join(small_root, "access_lines.parquet"))
    # Windows leave out rows without a time.
    jobs.timed_url_stream(lines).where("event_time IS NOT NULL").explain()
    assert capsys.readouterr().out.count("regexp_extract(") == 2


def test_counter_stream_over_landing_text_files(spark, small_root, scratch):
    lines = spark.read.parquet(os.path.join(small_root, "access_lines.parquet"))
    landing, ckpt, out = (os.path.join(scratch, n) for n in ("text", "ckpt", "out"))
    by_file: dict[str, list] = {}
    for r in lines.orderBy("log_file", "line_no").collect():
        by_file.setdefault(r["log_file"], []).append(r["line"])
    for name, content in by_file.items():
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in content))
    stream = jobs.landed_log_text(spark, landing)
    jobs.run_to_end(jobs.start_counter_stream(stream, "url", ckpt, out))
    got = rows_of_spark(jobs.read_totals(spark, out, ["url"]))
    assert same_rows(got, rows_of_spark(counters.url_counters(lines)))


def test_load_stream_over_landing_text_files(spark, small_root, scratch):
    lines = spark.read.parquet(os.path.join(small_root, "access_lines.parquet"))
    landing, ckpt, req, rej = (os.path.join(scratch, n) for n in ("text", "ckpt", "req", "rej"))
    by_file: dict[str, list] = {}
    # Each (file, line number) once, so positions in the text files are line numbers.
    distinct = lines.select("log_file", "line_no", "line").distinct()
    for r in distinct.orderBy("log_file", "line_no").collect():
        by_file.setdefault(r["log_file"], []).append(r["line"])
    for name, content in by_file.items():
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in content))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        stream = jobs.landed_log_text(spark, landing)
        jobs.run_to_end(jobs.start_load_stream(stream, ckpt, req, rej))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    from loglens.operators.requests import REQUEST_SCHEMA

    stored = jobs.read_appended(spark, req, REQUEST_SCHEMA)
    expected = loading.parsed_requests(spark, small_root).drop("id").distinct()
    assert same_rows(rows_of_spark(stored.drop("id")), rows_of_spark(expected))
    assert stored.select("id").distinct().count() == stored.count()
