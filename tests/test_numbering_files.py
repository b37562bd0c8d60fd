"""Gap-free numbering under skew, line positions from text files, TSV round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loglens.operators import requests
from loglens.operators.listening import read_listens_tsv
from loglens.sources.files import read_log_folder, write_counts


def test_requests_are_numbered_in_file_order_across_blocks(spark, monkeypatch):
    # Made-up lines: one large file, copies of a line, a rejected line and an unlisted file.
    monkeypatch.setattr(requests, "BLOCK_LINES", 7)
    text = '10.0.0.1 - - [01/Feb/2026:00:00:00 +0000] "GET /{} HTTP/1.1" 200 1'
    rows = [("b", n, text.format(n)) for n in range(1, 101)] + [("b", 50, text.format(50))] * 2
    rows += [("b", 101, "not a request"), ("a", 1, text.format("a")), ("unlisted", 1, text.format("u"))]
    lines = spark.createDataFrame(rows, "log_file string, line_no bigint, line string").repartition(5)
    files = spark.createDataFrame([("b", 1), ("a", 2)], "log_file string, arrived_at int")
    found = requests.parsed_requests(lines, files, start=11)
    got = [(r["id"], r["log_file"], r["line_no"]) for r in found.orderBy("id").collect()]
    order = [("b", n) for n in range(1, 101) for _ in range(3 if n == 50 else 1)] + [("a", 1), ("unlisted", 1)]
    assert got == [(at, *row) for at, row in enumerate(order, start=11)]
    # Every task holds one run of ids, so stored files can be skipped by id.
    runs = found.groupBy(F.spark_partition_id()).agg(F.max("id") - F.min("id") + 1, F.count("*")).collect()
    assert len(runs) > 1 and all(span == count for _, span, count in runs)
    unnumbered = requests.parse_access_log(lines)
    assert unnumbered.exceptAll(found.select(unnumbered.columns)).count() == 0
    assert requests.parsed_requests(lines.limit(0), files).count() == 0


def test_log_folder_positions_round_trip(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(os.path.join(folder, "srv-a"))
    # Invented content; the large file is read as several splits.
    big = [f"line {i}" if i % 5 else "" for i in range(20000)]
    files = {"srv-a/access.log-1": big, "srv-a/access.log-2": ["x", "x", "  y  "], "z+1.log": ["only"]}
    for name, content in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("".join(line + "\n" for line in content))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_log_folder(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rebuilt: dict[str, dict[int, str]] = {}
    for r in got:
        rebuilt.setdefault(r["log_file"], {})[r["line_no"]] = r["line"]
    assert set(rebuilt) == set(files)
    for name, content in files.items():
        assert [rebuilt[name][i + 1] for i in range(len(content))] == content


def test_listens_tsv_round_trip(spark, scratch):
    folder = os.path.join(scratch, "tsv")
    os.makedirs(folder)
    for i, rows in enumerate([["1\t51\t100", "2\t51\t"], ["3\t53\t2000000000", "3\t53\t2000000000"]]):
        with open(os.path.join(folder, f"part-{i}.tsv"), "w") as fh:
            fh.write("userID\tartistID\tweight\n" + "\n".join(rows) + "\n")
    got = sorted(map(tuple, read_listens_tsv(spark, folder).collect()), key=str)
    assert got == sorted([(1, 51, 100), (2, 51, None), (3, 53, 2000000000), (3, 53, 2000000000)], key=str)


def test_count_output_is_sorted_text(spark, scratch):
    counts = spark.createDataFrame([("b", 2), ('/old"', 1), ("a", None)], "url string, hits bigint")
    out = os.path.join(scratch, "out")
    write_counts(counts, out, "url", "hits")
    text = "".join(
        open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-")
    )
    assert text == '/old"\t1\na\tnull\nb\t2\n'
    from loglens.sources.files import read_counts

    back = sorted(map(tuple, read_counts(spark, out, "url", "hits").collect()), key=str)
    assert back == sorted([("b", 2), ('/old"', 1), ("a", None)], key=str)
    import pytest

    with pytest.raises(Exception):
        write_counts(counts, out, "url", "hits")


def test_a_stored_line_is_matched_once_for_its_fields(spark):
    line = '10.0.0.1 - - [01/Feb/2026:00:00:00 +0000] "GET /made-up HTTP/1.1" 200 5'
    lines = spark.createDataFrame([("made-up", 1, line)], "log_file string, line_no bigint, line string")
    parsed = requests.parse_access_log(lines)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
    assert tuple(parsed.first())[2:5] == ("10.0.0.1", None, None)
