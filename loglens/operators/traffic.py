"""Traffic reports over accepted requests: status, bytes, hours, days, reach.

Each report starts from raw lines, keeps only accepted ones and extracts just
the fields it needs, so no report pays for parsing all nine fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.accesslog import accepted_group, utc_hour, utc_time
from loglens.operators.counters import kept_group


def accepted(lines: DataFrame, **fields: int) -> DataFrame:
    """The named CLF groups of every line, e.g. ``ip=1, url=6``; NULL when rejected.

    No row is filtered out: each field costs one regex evaluation, which also
    decides acceptance, and each report drops the NULL group after its
    aggregate (``kept_group``), where Catalyst cannot push a copy back down.
    """
    return lines.select(*[accepted_group("line", g).alias(name) for name, g in fields.items()])


def status_counts(lines: DataFrame) -> DataFrame:
    """Accepted requests per HTTP status: (status, hits)."""
    return (
        accepted(lines, status=8)
        .groupBy(F.col("status").cast("int").alias("status"))
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(kept_group("status"))
    )


def bytes_by_url(lines: DataFrame) -> DataFrame:
    """Per parsed URL: requests, requests with a size, and the exact byte total.

    The total is ``decimal(38,0)``: sizes reach 18 digits and their sums can
    pass 64 bits.  NULL when no request of the URL has a size.
    """
    rows = accepted(lines, url=6, size=9).select(
        "url", F.nullif(F.col("size"), F.lit("-")).cast("decimal(38,0)").alias("size")
    )
    return (
        rows.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("size").alias("sized"),
            F.sum("size").cast("decimal(38,0)").alias("bytes"),
        )
        .where(kept_group("url", "requests"))
    )


def with_utc_time(rows: DataFrame, time: str = "time", out: str = "utc") -> DataFrame:
    return rows.withColumn(out, utc_time(time))


def hourly_hits(lines: DataFrame) -> DataFrame:
    """Accepted requests per UTC hour, with the 5xx among them: (hour_utc, hits, errors).

    Times in any zone offset are brought to UTC; a late or out-of-order line
    counts in its own hour.  Lines whose time does not read are skipped.
    """
    rows = with_utc_time(accepted(lines, time=4, status=8))
    per_hour = rows.groupBy(
        utc_hour("utc").alias("hour_utc")
    ).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("status").cast("int").between(500, 599)).cast("bigint").alias("errors"),
    )
    return per_hour.where(readable_group("hour_utc"))


def hourly_status_mix(lines: DataFrame) -> DataFrame:
    """Accepted requests per UTC hour split by status class.

    (hour_utc, hits, s2xx, s3xx, s4xx, s5xx, other): the error-rate view
    behind the hourly counts.  One aggregate with conditional counts, so the
    hour parse and the status extraction run once per line.
    """
    rows = with_utc_time(accepted(lines, time=4, status=8)).select(
        "utc", F.col("status").cast("int").alias("status")
    )
    cls = F.floor(F.col("status") / 100)
    per_hour = rows.groupBy(
        utc_hour("utc").alias("hour_utc")
    ).agg(
        F.count(F.lit(1)).alias("hits"),
        *[F.count_if(cls == c).cast("bigint").alias(f"s{c}xx") for c in (2, 3, 4, 5)],
        F.count_if(~cls.between(2, 5)).cast("bigint").alias("other"),
    )
    return per_hour.where(readable_group("hour_utc"))


def readable_group(key: str, count_col: str = "hits") -> Column:
    """Keep groups whose time key is set, dropping the group of unreadable times.

    Rejected lines have no time either, so they fall in the same dropped
    group.  See ``kept_group`` for why the predicate reads the aggregate.
    """
    return kept_group(key, count_col)


def daily_top_urls(lines: DataFrame, k: int = 3) -> DataFrame:
    """The k most requested parsed URLs of each UTC day: (day, rank, url, hits).

    The per-day ranking filters ``row_number() <= k``, which Spark plans with
    a partial per-day limit before the shuffle (``WindowGroupLimit``), so a
    day with many URLs never sends them all to one task.
    """
    rows = with_utc_time(accepted(lines, time=4, url=6))
    per_day = (
        rows.groupBy(F.to_date("utc").alias("day"), "url")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(readable_group("day"))
    )
    w = Window.partitionBy("day").orderBy(F.col("hits").desc(), F.col("url").asc())
    return (
        per_day.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "url", "hits")
    )


def client_url_hits(lines: DataFrame) -> DataFrame:
    """Accepted requests per (client, parsed URL): (ip, url, hits)."""
    return (
        accepted(lines, ip=1, url=6)
        .groupBy("ip", "url")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(kept_group("ip"))
    )


def url_reach(lines: DataFrame) -> DataFrame:
    """Per parsed URL, its accepted requests and distinct clients: (url, hits, clients).

    Two aggregates: first per (url, client), then per url.  Both pre-aggregate
    on map tasks; no distinct set is held per group.
    """
    pairs = client_url_hits(lines)
    return pairs.groupBy("url").agg(
        F.sum("hits").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("clients")
    )


def top_url_per_client(lines: DataFrame) -> DataFrame:
    """Each client's most requested parsed URL: (ip, url, hits, total).

    Ties go to the smallest URL.  The pick is a ``min`` over (-hits, url)
    structs inside one aggregate: it combines on map tasks, so a client with
    a third of all requests is still spread over many tasks.
    """
    pairs = client_url_hits(lines)
    best = pairs.groupBy("ip").agg(
        F.min(F.struct((-F.col("hits")).alias("neg"), F.col("url").alias("url"))).alias("best"),
        F.sum("hits").cast("bigint").alias("total"),
    )
    return best.select(
        "ip",
        F.col("best.url").alias("url"),
        (-F.col("best.neg")).alias("hits"),
        "total",
    )


def client_sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each client's runs of requests with gaps under ``gap_minutes``: (ip, first_utc, last_utc, hits).

    Requests of one second count as one row, and each client's days are cut
    into runs on their own; only those runs, a few per day, are then joined
    over midnight.  So a client with a third of all requests is not one task's
    work.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    seconds = (
        with_utc_time(accepted(lines, ip=1, time=4))
        .groupBy("ip", "utc")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(readable_group("utc"))
        .select("ip", F.to_date("utc").alias("day"), F.col("utc").alias("first_utc"), F.col("utc").alias("last_utc"), "hits")
    )

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("first_utc")
        apart = F.col("first_utc") - F.lag("last_utc").over(order) >= gap
        return (
            rows.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(order))
            .groupBy(*keys, "run")
            .agg(
                F.min("first_utc").alias("first_utc"),
                F.max("last_utc").alias("last_utc"),
                F.sum("hits").alias("hits"),
            )
            .drop("run")
        )

    return joined(joined(seconds, "ip", "day"), "ip").select("ip", "first_utc", "last_utc", "hits")


def returning_clients(lines: DataFrame) -> DataFrame:
    """Clients first seen on a day that are back some days later: (first_day, days_later, clients)."""
    days = (
        with_utc_time(accepted(lines, ip=1, time=4))
        .groupBy("ip", F.to_date("utc").alias("day"))
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(readable_group("day"))
    )
    first = F.min("day").over(Window.partitionBy("ip"))
    return (
        days.select(first.alias("first_day"), "day")
        .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("clients"))
    )
