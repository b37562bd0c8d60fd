"""Invariants over generated log lines, checked with hypothesis."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens.functions import patterns
from loglens.operators import counters, hits, requests, text

# Made-up building blocks for log lines; some combinations are malformed on purpose.
IPS = ["10.0.0.1", "10.0.0.2", "2001:db8::1", "host.example", ""]
USERS = ["-", "sam", "Jo Doe", "Åru Selast"]
TIMES = ["01/Feb/2026:10:00:00 +0000", "02/Feb/2026:23:59:59 -0700", "31/Feb/2026:00:00:00 +0000", "bad"]
REQUESTS = ['"GET / HTTP/1.1"', '"GET /a?b=1 HTTP/1.0"', '"POST /old"', '"OPTIONS * HTTP/1.0"',
            '"GET http://h.example/x HTTP/1.1"', '"-"', '"GET /loading.gif HTTP/1.1"']
TAILS = ["200 5", "304 -", "abc 1", "500 99999999999", "200 12 \"http://r/loading.gif\" \"UA\"", ""]


@st.composite
def log_line(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.text(alphabet="ab /\"[]\t-", max_size=20))
    sep = draw(st.sampled_from([" ", " ", " ", "\t"]))
    parts = [draw(st.sampled_from(IPS)), "-", draw(st.sampled_from(USERS)),
             f"[{draw(st.sampled_from(TIMES))}]", draw(st.sampled_from(REQUESTS)), draw(st.sampled_from(TAILS))]
    return sep.join(parts)


lines_strategy = st.lists(log_line(), min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, values, parts=3):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string").repartition(parts)


@SETTINGS
@given(values=lines_strategy)
def test_split_and_counters_reconcile(spark, values):
    df = frame(spark, values)
    valid, rejected = requests.split_malformed(df)
    n_valid, n_rejected = valid.count(), rejected.count()
    assert n_valid + n_rejected == len(values)
    clf = re.compile(patterns.re2_pattern(patterns.CLF))
    assert n_valid == sum(1 for v in values if clf.search(v) and "\n" not in v)
    for key in ("ip", "url"):
        total = sum(r["hits"] for r in counters.accepted_counters(df, key).collect())
        assert total == n_valid


@SETTINGS
@given(values=lines_strategy)
def test_substring_count_covers_exact_path(spark, values):
    df = frame(spark, values)
    exact = hits.url_hit_count(df, "/loading.gif").collect()
    anywhere = hits.substring_hit_count(df, "/loading.gif").collect()
    e = exact[0]["hits"] if exact else 0
    a = anywhere[0]["hits"] if anywhere else 0
    assert a >= e
    assert a == sum(1 for v in values if "/loading.gif" in v)


@SETTINGS
@given(values=lines_strategy, cut=st.integers(0, 40))
def test_increment_over_any_split_equals_one_shot(spark, values, cut):
    first, second = frame(spark, values[:cut]), frame(spark, values[cut:])
    stepwise = counters.merge_counters(counters.ip_counters(first), second, "ip")
    once = counters.ip_counters(frame(spark, values))
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, once.collect()))


@SETTINGS
@given(values=st.lists(st.text(max_size=30), max_size=20), n=st.integers(1, 4))
def test_ngram_total_law(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "line string")
    got = sum(r["count"] for r in text.char_ngram_counts(df, n).collect())
    want = sum(max(0, len(re.sub(r"[ \t\n\x0b\f\r]+", "", v)) - n + 1) for v in values)
    assert got == want


@SETTINGS
@given(values=lines_strategy)
def test_partition_count_does_not_change_results(spark, values):
    one = hits.rank_by_hits(hits.hits_by_url(frame(spark, values, 1)), "url").collect()
    many = hits.rank_by_hits(hits.hits_by_url(frame(spark, values, 7)), "url").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    content=st.lists(
        st.tuples(
            st.text(alphabet=st.characters(codec="utf-8", exclude_characters="\r\n"), max_size=300),
            st.sampled_from(["\n", "\r\n", "\r"]),
        ),
        min_size=1,
        max_size=120,
    )
)
def test_line_positions_survive_any_split(spark, content):
    import os
    import tempfile

    from loglens.sources.files import read_log_folder

    folder = tempfile.mkdtemp(prefix="positions-")
    text = "".join(line + end for line, end in content)
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    expected = re.split(r"\r\n|\r|\n", text)[:-1]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = read_log_folder(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["line"] for r in sorted(got, key=lambda r: r["line_no"])] == expected
    assert sorted(r["line_no"] for r in got) == list(range(1, len(expected) + 1))
