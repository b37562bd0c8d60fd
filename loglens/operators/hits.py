"""Hit counts over raw log lines: per key, for one key, top-k and full rankings.

A "hit" here is one raw line.  The client key is the text before the first
space; the path key is the positional request path (see
``loglens.functions.patterns``).  Lines without a key are skipped, malformed
or not.  Counting is a ``groupBy().count()``: Spark aggregates partially on
each map task, so a hot key is collapsed before the shuffle.

Ties are always broken by the key in ascending binary (UTF-8 byte) order,
Spark's default string ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.accesslog import client_ip, request_path
from loglens.operators.counters import kept_group
from loglens.operators.numbering import rank_rows


def with_client_ip(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``ip``: the text before the first space, NULL when there is none."""
    return lines.withColumn("ip", client_ip(line))


def with_request_path(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``url``: the positional request path, NULL when there is none."""
    return lines.withColumn("url", request_path(line))


def count_by(keys: DataFrame, key: str, count_col: str = "hits") -> DataFrame:
    """Rows per non-NULL ``key``: (key, hits).

    The NULL group is dropped after the aggregate, so the key expression is
    evaluated once per row rather than again in a pushed-down filter.
    """
    return keys.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).where(
        kept_group(key, count_col)
    )


def hits_by_url(lines: DataFrame) -> DataFrame:
    """Lines per positional request path: (url, hits)."""
    return count_by(lines.select(request_path("line").alias("url")), "url")


def hits_by_ip(lines: DataFrame) -> DataFrame:
    """Lines per client: (ip, hits)."""
    return count_by(lines.select(client_ip("line").alias("ip")), "ip")


def key_hit_count(keys: DataFrame, key: str, value: str) -> DataFrame:
    """Hits on one exact key: one row (key, hits), or no row when it is absent.

    The equality filter is applied before the aggregate, so only matching
    rows reach the (single-group) aggregation.
    """
    return count_by(keys.where(F.col(key) == F.lit(value)), key)


def url_hit_count(lines: DataFrame, url: str) -> DataFrame:
    """Lines whose positional path equals ``url`` exactly: (url, hits) or no row."""
    return key_hit_count(lines.select(request_path("line").alias("url")), "url", url)


def ip_hit_count(lines: DataFrame, ip: str) -> DataFrame:
    """Lines from client ``ip`` exactly, malformed lines included: (ip, hits) or no row."""
    return key_hit_count(lines.select(client_ip("line").alias("ip")), "ip", ip)


def substring_hit_count(lines: DataFrame, needle: str) -> DataFrame:
    """Lines holding ``needle`` literally anywhere, counted once per line.

    Returns (needle, hits), or no row when no line holds it.
    """
    return (
        lines.where(F.col("line").contains(F.lit(needle)))
        .groupBy(F.lit(needle).alias("needle"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def multi_url_hit_counts(lines: DataFrame, urls: Sequence[str]) -> DataFrame:
    """Hits on several exact paths in one scan: one row per distinct url.

    ``hits`` is NULL for a path no line has.  The requested list is a tiny
    literal table; the scan is filtered to the listed paths before the
    aggregate, and the left join keeps every requested path.
    """
    wanted = list(dict.fromkeys(urls))
    spark = lines.sparkSession
    requested = spark.createDataFrame([(u,) for u in wanted], "url string")
    found = count_by(
        lines.select(request_path("line").alias("url")).where(
            F.col("url").isin(wanted)
        ),
        "url",
    )
    return requested.join(found, "url", "left").select("url", "hits")


def url_hit_meanings(lines: DataFrame, urls: Sequence[str]) -> DataFrame:
    """For each url, three counts in one scan: positional path, parsed target, substring.

    (url, path_hits, parsed_hits, line_hits); counts are 0 when nothing matches.
    Each url becomes one conditional count, so the scan is read once and the
    aggregate is a single group per url list.
    """
    from loglens.functions.accesslog import accepted_group

    wanted = list(dict.fromkeys(urls))
    path = request_path("line")
    parsed = accepted_group("line", 6)
    exprs = []
    for i, u in enumerate(wanted):
        exprs += [
            F.count_if(path == F.lit(u)).alias(f"p{i}"),
            F.count_if(F.coalesce(parsed == F.lit(u), F.lit(False))).alias(f"q{i}"),
            F.count_if(F.col("line").contains(F.lit(u))).alias(f"l{i}"),
        ]
    totals = lines.agg(*exprs)
    rows = F.array(
        *[
            F.struct(
                F.lit(u).alias("url"),
                F.col(f"p{i}").cast("bigint").alias("path_hits"),
                F.col(f"q{i}").cast("bigint").alias("parsed_hits"),
                F.col(f"l{i}").cast("bigint").alias("line_hits"),
            )
            for i, u in enumerate(wanted)
        ]
    )
    return totals.select(F.inline(rows))


def _order(key: str, count_col: str = "hits") -> list[Column]:
    return [F.col(count_col).desc_nulls_last(), F.col(key).asc()]


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "hits") -> DataFrame:
    """The first k rows by count descending, then key ascending, with rank 1..k.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps k rows, never a full sort.  The rank window then runs over at
    most k rows.
    """
    top = counts.orderBy(*_order(key, count_col)).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(*_order(key, count_col))).cast("bigint")
    ).orderBy("rank")


def busiest(counts: DataFrame, key: str, count_col: str = "hits") -> DataFrame:
    """The single busiest key: (key, hits), or no row for an empty input."""
    return counts.orderBy(*_order(key, count_col)).limit(1)


def rank_by_hits(counts: DataFrame, key: str, count_col: str = "hits") -> DataFrame:
    """Every key with rank 1..N by count descending, then key; rows in rank order.

    Numbered with a range partition on the count, not a one-task window, so
    it holds for any number of distinct keys.
    """
    return rank_rows(counts, _order(key, count_col), rank_col="rank").select(
        key, count_col, F.col("rank").cast("bigint")
    )


def top_url(lines: DataFrame, k: int = 1) -> DataFrame:
    """The k most requested positional paths of raw lines: (url, hits, rank)."""
    return top_k(hits_by_url(lines), "url", k)


def top_ip(lines: DataFrame, k: int = 1) -> DataFrame:
    """The k busiest clients of raw lines: (ip, hits, rank)."""
    return top_k(hits_by_ip(lines), "ip", k)
