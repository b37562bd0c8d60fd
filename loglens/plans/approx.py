"""Approximate reports: busiest keys and distinct counts within stated errors.

Top-k estimates are at most 0.03 % of all keyed lines off, distinct counts use
HyperLogLog sketches, and artist totals, which weigh each row, are exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.functions.accesslog import client_ip, request_path
from loglens.operators import sketches
from loglens.operators.counters import kept_group
from loglens.operators.hits import top_k
from loglens.operators.listening import artist_totals
from loglens.operators.traffic import accepted
from loglens.sources import tables

TOP_K = 10
TOP_ARTISTS_N = 30


def approx_top_urls(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Estimated k busiest request paths: (url, est_hits, rank)."""
    paths = tables.raw_lines(spark, root).select(request_path("line").alias("url"))
    return sketches.approx_top_k(paths, "url", k)


def approx_top_ips(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Estimated k busiest clients: (ip, est_hits, rank)."""
    clients = tables.raw_lines(spark, root).select(client_ip("line").alias("ip"))
    return sketches.approx_top_k(clients, "ip", k)


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients and parsed URLs of accepted lines."""
    rows = accepted(tables.raw_lines(spark, root), ip=1, url=6)
    return sketches.approx_distinct(rows, {"clients_est": "ip", "urls_est": "url"})


def approx_url_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact requests and estimated distinct clients per parsed URL."""
    rows = accepted(tables.raw_lines(spark, root), ip=1, url=6)
    return sketches.approx_reach(rows, "url", "ip", "clients_est").where(kept_group("url"))


def approx_top_artists(spark: SparkSession, root: str, n: int = TOP_ARTISTS_N) -> DataFrame:
    """The n artists with the highest listening totals: (artist_id, est_count, rank)."""
    totals = artist_totals(tables.listens(spark, root)).withColumnRenamed("count", "est_count")
    return top_k(totals.where("est_count IS NOT NULL"), "artist_id", n, "est_count")
