"""Plan shapes that matter at scale: pushed filters, top-k, partial limits, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io

from loglens.plans import hits, loading, text, traffic


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_top_k_is_not_a_full_sort(spark, small_root):
    p = plan(hits.top_urls(spark, small_root))
    assert "TakeOrderedAndProject" in p
    assert "RangePartitioning" not in p


def test_counts_aggregate_partially_before_the_shuffle(spark, small_root):
    p = plan(loading.url_counters(spark, small_root))
    assert "partial_count" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_daily_top_urls_limits_each_day_before_the_shuffle(spark, small_root):
    p = plan(traffic.daily_top_urls(spark, small_root))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_lookups_push_filters_into_the_scan(spark, small_root):
    for df, needle in [
        (loading.requests_by_id(spark, small_root), "EqualTo(id,500)"),
        (loading.requests_by_client(spark, small_root), "EqualTo(ip,10.153.239.5)"),
        (loading.requests_by_url(spark, small_root), "EqualTo(url,/assets/img/loading.gif)"),
    ]:
        p = plan(df)
        assert "PushedFilters" in p and needle in p
        assert "Exchange" not in p


def test_scans_read_only_needed_columns(spark, small_root):
    p = plan(hits.top_urls(spark, small_root))
    assert "ReadSchema: struct<line:string>" in p
    p = plan(text.top_words(spark, small_root))
    assert "ReadSchema: struct<line:string>" in p


def test_hourly_parse_is_not_pushed_into_the_scan_filter(spark, small_root):
    p = plan(traffic.hourly_hits(spark, small_root))
    filters = [line for line in p.splitlines() if "Filter" in line]
    assert not any("dd/MMM/yyyy" in line or "gettimestamp" in line for line in filters)
