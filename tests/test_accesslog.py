"""Parsing, hit counts and counters on a small hand-made access log with edge cases."""

from __future__ import annotations

from loglens.operators import counters, hits, requests

# Fifteen invented log lines (line 12 is blank) covering the edge cases.
LOG = [
    '10.0.0.1 - - [15/Jul/2009:14:58:01 -0700] "GET / HTTP/1.1" 403 202',
    '10.0.0.1 - - [15/Jul/2009:14:58:02 -0700] "GET /assets/img/loading.gif HTTP/1.1" 304 -',
    '10.0.0.2 id7 sam [15/Jul/2009:14:58:03 -0700] "GET /assets/img/loading.gif?v=2 HTTP/1.1" 200 512',
    '10.0.0.2 - Jo Doe [15/Jul/2009:14:58:04 -0700] "POST /login HTTP/1.0" 302 0',
    '10.0.0.3 - - [15/Jul/2009:14:58:05 -0700] "GET /old" 200 10',
    '10.0.0.3 - - [15/Jul/2009:14:58:06 -0700] "GET http://example.com/a HTTP/1.1" 200 5',
    '10.0.0.4 - - [15/Jul/2009:14:58:07 -0700] "OPTIONS * HTTP/1.0" 200 -',
    '10.153.239.5 - - [15/Jul/2009:14:58:08 -0700] "GET /assets/js/lightbox.js HTTP/1.1" 200 77 '
    '"http://example.com/assets/img/loading.gif" "UA/1.0"',
    '10.153.239.5 - - [15/Jul/2009:14:58:09 -0700] "GET /assets/img/home-logo.png HTTP/1.1" 200 99',
    '10.153.239.5 - - [15/Jul/2009:14:58:09 -0700] "GET /assets/img/home-logo.png HTTP/1.1" 200 99',
    '10.0.0.5 - - [15/Jul/2009:14:58:11 -0700] "-" 408 -',
    "",
    "10.0.0.6 - - [15/Jul/2009:14:58:13 -0700]",
    '10.0.0.7 - - [15/Jul/2009:14:58:14 -0700] "GET /big HTTP/1.1" 200 3000000000',
    '10.0.0.8 - - [15/Jul/2009:14:58:15 -0700] "GET /x HTTP/1.1" abc 1',
]


def log_df(spark, lines=LOG, log_file="f1"):
    rows = [(log_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def files_df(spark, names=("f1",)):
    import datetime as dt

    rows = [(n, "s", dt.datetime(2026, 2, 1) + dt.timedelta(hours=i)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "log_file string, server string, arrived_at timestamp_ntz")


def as_dict(df, key, value="hits"):
    return {r[key]: r[value] for r in df.collect()}


def test_positional_paths(spark):
    paths = as_dict(hits.hits_by_url(log_df(spark)), "url")
    assert paths["/old\""] == 1
    assert paths["//example.com/a"] == 1
    assert paths["/1.0\""] == 1
    assert paths["/assets/img/home-logo.png"] == 2
    assert len(paths) == 11 and sum(paths.values()) == 12


def test_clients_include_malformed_lines(spark):
    clients = as_dict(hits.hits_by_ip(log_df(spark)), "ip")
    assert len(clients) == 9 and sum(clients.values()) == 14
    assert clients["10.0.0.8"] == 1


def test_parse_and_reject_split(spark):
    parsed = requests.parsed_requests(log_df(spark), files_df(spark))
    rows = {r["line_no"]: r for r in parsed.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 14]
    assert [rows[n]["id"] for n in sorted(rows)] == list(range(1, 12))
    assert rows[4]["username"] == "Jo Doe" and rows[4]["size"] == 0
    assert rows[5]["url"] == "/old" and rows[5]["protocol"] == ""
    assert rows[6]["url"] == "http://example.com/a"
    assert rows[7]["url"] == "*" and rows[7]["size"] is None
    assert rows[3]["identity"] == "id7" and rows[1]["identity"] is None
    assert rows[14]["size"] == 3000000000
    rejected = requests.rejected_lines(log_df(spark)).collect()
    assert sorted(r["line_no"] for r in rejected) == [11, 12, 13, 15]


def test_counters_reconcile(spark):
    ips = as_dict(counters.ip_counters(log_df(spark)), "ip")
    urls = as_dict(counters.url_counters(log_df(spark)), "url")
    assert (len(ips), sum(ips.values())) == (6, 11)
    assert (len(urls), sum(urls.values())) == (10, 11)


def test_absent_keys_give_no_row(spark):
    lines = log_df(spark)
    assert hits.url_hit_count(lines, "/nope").count() == 0
    assert hits.ip_hit_count(lines, "10.9.9.9").count() == 0
    assert hits.substring_hit_count(lines, "/nope").count() == 0
    assert hits.substring_hit_count(lines, "/assets/img/loading.gif").first()["hits"] == 3
    assert hits.url_hit_count(lines, "/assets/img/loading.gif").first()["hits"] == 1


def test_multi_url_counts_null_when_absent(spark):
    got = as_dict(
        hits.multi_url_hit_counts(log_df(spark), ["/assets/js/lightbox.js", "/nope", "/nope"]),
        "url",
    )
    assert got == {"/assets/js/lightbox.js": 1, "/nope": None}


def test_top_and_ties(spark):
    top = hits.busiest(hits.hits_by_url(log_df(spark)), "url").collect()
    assert [(r["url"], r["hits"]) for r in top] == [("/assets/img/home-logo.png", 2)]
    tie = hits.busiest(hits.hits_by_ip(log_df(spark, LOG[:6])), "ip").collect()
    assert [(r["ip"], r["hits"]) for r in tie] == [("10.0.0.1", 2)]
    empty = hits.busiest(hits.hits_by_ip(log_df(spark, [])), "ip")
    assert empty.count() == 0


def test_rank_is_gap_free_and_ordered(spark):
    ranked = hits.rank_by_hits(hits.hits_by_ip(log_df(spark)), "ip").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r["hits"], r["ip"]) for r in ranked]
    assert keys == sorted(keys)


def test_increment_counters_doubles(spark):
    once = counters.ip_counters(log_df(spark))
    twice = counters.merge_counters(once, log_df(spark), "ip")
    assert as_dict(twice, "ip") == {k: 2 * v for k, v in as_dict(once, "ip").items()}


def test_time_to_utc(spark):
    from pyspark.sql import functions as F

    from loglens.functions.accesslog import utc_time

    df = spark.createDataFrame(
        [("15/Jul/2009:14:58:01 -0700",), ("01/Feb/2026:00:10:00 +0530",), ("31/Feb/2026:00:00:00 +0000",), ("junk",)],
        "t string",
    )
    got = [r[0] for r in df.select(utc_time(F.col("t"))).collect()]
    assert str(got[0]) == "2009-07-15 21:58:01"
    assert str(got[1]) == "2026-01-31 18:40:00"
    assert got[2] is None and got[3] is None


def test_caching_the_input_does_not_change_results(spark):
    lines = log_df(spark)
    urls = ["/assets/img/loading.gif", "/assets/js/lightbox.js", "/nope"]
    plain = sorted(map(tuple, hits.multi_url_hit_counts(lines, urls).collect()), key=str)
    cached = lines.cache()
    try:
        again = sorted(map(tuple, hits.multi_url_hit_counts(cached, urls).collect()), key=str)
        twice = sorted(map(tuple, hits.multi_url_hit_counts(cached, urls).collect()), key=str)
    finally:
        cached.unpersist()
    assert plain == again == twice


def test_counts_are_64_bit(spark):
    from pyspark.sql import functions as F

    from loglens.operators import traffic

    line = '10.0.0.1 - - [01/Feb/2026:00:00:00 +0000] "GET /big HTTP/1.1" 200 999999999999999999'
    df = log_df(spark, [line] * 30)
    row = traffic.bytes_by_url(df).first()
    assert row["bytes"] == 30 * 999999999999999999
    assert traffic.bytes_by_url(df).schema["bytes"].dataType.simpleString() == "decimal(38,0)"
    assert df.select(F.lit(1)).count() == 30


def test_reports_do_not_depend_on_the_session_time_zone(spark, odd_root):
    from loglens.plans import traffic

    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append(
                (
                    sorted(map(tuple, traffic.hourly_hits(spark, odd_root).collect())),
                    sorted(map(tuple, traffic.daily_top_urls(spark, odd_root).collect())),
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]
