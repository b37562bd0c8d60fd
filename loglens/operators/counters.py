"""Request counters per client and per parsed URL, and merging them with stored ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.accesslog import accepted_group


def accepted_keys(lines: DataFrame, *keys: str) -> DataFrame:
    """The ``ip`` and/or ``url`` (CLF groups 1 and 6) of every line, NULL when rejected.

    No row is filtered out here: each key costs one regex evaluation, which
    also decides acceptance, and consumers drop the NULL group after their
    aggregate (see :func:`kept_group`).
    """
    group = {"ip": 1, "url": 6}
    return lines.select(*[accepted_group("line", group[k]).alias(k) for k in keys])


def kept_group(key: str, count_col: str = "hits") -> Column:
    """Drop the NULL-key group after an aggregate; keep every other group.

    The predicate also reads the aggregate, so Catalyst keeps it above the
    aggregation instead of pushing a second regex evaluation into the scan.
    """
    return F.when(F.col(key).isNull(), F.lit(False)).otherwise(F.col(count_col) > 0)


def counters(requests: DataFrame, key: str) -> DataFrame:
    """Requests per ``key``: (key, hits).  Sums to the rows of ``requests``."""
    return requests.groupBy(key).agg(F.count(F.lit(1)).alias("hits"))


def accepted_counters(lines: DataFrame, key: str) -> DataFrame:
    """Accepted raw lines per ``key`` ('ip' or 'url'): (key, hits)."""
    return counters(accepted_keys(lines, key), key).where(kept_group(key))


def ip_counters(lines: DataFrame) -> DataFrame:
    """Accepted requests per client, from raw lines: (ip, hits)."""
    return accepted_counters(lines, "ip")


def url_counters(lines: DataFrame) -> DataFrame:
    """Accepted requests per parsed URL, from raw lines: (url, hits)."""
    return accepted_counters(lines, "url")


def increment_counters(stored: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Add new counts to stored ones: (key, hits), upserting unseen keys.

    A union followed by one aggregate: map tasks pre-sum their rows, so a hot
    key costs one row per task in the shuffle, and no join is needed.
    Applying the same delta twice counts it twice.
    """
    both = stored.select(key, "hits").unionByName(delta.select(key, "hits"))
    return both.groupBy(key).agg(F.sum("hits").cast("bigint").alias("hits"))


def merge_counters(stored: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Stored counters plus the accepted requests of ``lines``, per ``key``."""
    return increment_counters(stored, accepted_counters(lines, key), key)
