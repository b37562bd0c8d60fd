"""Traffic reports over the accepted requests of the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import navigation, networks, routes, summaries, traffic
from loglens.operators.counters import accepted_counters
from loglens.plans.sql_fragments import ACCEPTED, clf_group, utc_time
from loglens.session import stored
from loglens.sources import tables

DAILY_TOP_K = 3


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests per HTTP status: (status, hits)."""
    return traffic.status_counts(tables.raw_lines(spark, root))


def bytes_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Requests, sized requests and exact bytes per parsed URL."""
    return traffic.bytes_by_url(tables.raw_lines(spark, root))


def hourly_hits(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests and 5xx errors per UTC hour."""
    return traffic.hourly_hits(tables.raw_lines(spark, root))


def hourly_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests per UTC hour, split into 2xx, 3xx, 4xx, 5xx and other."""
    return traffic.hourly_status_mix(tables.raw_lines(spark, root))


def daily_top_urls(spark: SparkSession, root: str, k: int = DAILY_TOP_K) -> DataFrame:
    """The k most requested parsed URLs of each UTC day."""
    return traffic.daily_top_urls(tables.raw_lines(spark, root), k)


def url_reach(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct clients per parsed URL."""
    return traffic.url_reach(tables.raw_lines(spark, root))


def top_url_per_client(spark: SparkSession, root: str) -> DataFrame:
    """Each client's most requested parsed URL, with its count and the client's total."""
    return traffic.top_url_per_client(tables.raw_lines(spark, root))


def client_url_hits(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests per (client, parsed URL)."""
    return traffic.client_url_hits(tables.raw_lines(spark, root))


def client_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each client's sessions, runs of requests with gaps under 30 minutes."""
    return traffic.client_sessions(tables.raw_lines(spark, root))


def returning_clients(spark: SparkSession, root: str) -> DataFrame:
    """How many clients first seen on each day are back on each later day."""
    return traffic.returning_clients(tables.raw_lines(spark, root))


def request_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile of response sizes per URL, for each day and, with day NULL, for all."""
    daily = stored(summaries.daily_sizes(tables.raw_lines(spark, root)), "daily_sizes")
    return summaries.size_quantiles(daily)


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Estimated clients of every two site sections and how many they share, from daily summaries."""
    daily = stored(summaries.daily_audiences(tables.raw_lines(spark, root)), "daily_audiences")
    return summaries.audience_overlap(daily)


def network_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Networks that send 1 % of all requests beyond what their listed members explain."""
    return networks.network_heavy_hitters(tables.raw_lines(spark, root))


def page_importance(spark: SparkSession, root: str) -> DataFrame:
    """Each page's importance by the moves that lead to it."""
    return navigation.page_importance(tables.raw_lines(spark, root))


def url_templates(spark: SparkSession, root: str) -> DataFrame:
    """URLs grouped into routes such as /item/{}, with their URLs and requests."""
    return routes.url_templates(accepted_counters(tables.raw_lines(spark, root), "url"))


# ------------------------------------------------------------ result SQL
# What each report returns, in SQL over a view ``access_lines``.

_ACCEPTED_ROWS = f"""
  SELECT {clf_group(1)} AS ip, {clf_group(4)} AS time, {clf_group(6)} AS url,
         CAST({clf_group(8)} AS INTEGER) AS status,
         CAST(NULLIF({clf_group(9)}, '-') AS DECIMAL(38,0)) AS size
  FROM access_lines WHERE {ACCEPTED}"""

_TIMED_ROWS = f"""
  SELECT *, {utc_time("time")} AS utc FROM ({_ACCEPTED_ROWS})"""

STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS hits FROM ({_ACCEPTED_ROWS}) GROUP BY status"""

BYTES_BY_URL_SQL = f"""
SELECT url, count(*) AS requests, count(size) AS sized,
       CAST(sum(size) AS DECIMAL(38,0)) AS bytes
FROM ({_ACCEPTED_ROWS}) GROUP BY url"""

HOURLY_HITS_SQL = f"""
SELECT date_trunc('hour', utc) AS hour_utc, count(*) AS hits,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
FROM ({_TIMED_ROWS}) WHERE utc IS NOT NULL GROUP BY 1"""

DAILY_TOP_URLS_SQL = f"""
SELECT day, rank, url, hits FROM (
  SELECT day, url, hits,
         row_number() OVER (PARTITION BY day ORDER BY hits DESC, url) AS rank
  FROM (SELECT CAST(utc AS DATE) AS day, url, count(*) AS hits
        FROM ({_TIMED_ROWS}) WHERE utc IS NOT NULL GROUP BY 1, 2))
WHERE rank <= {DAILY_TOP_K}"""

CLIENT_URL_HITS_SQL = f"""
SELECT ip, url, count(*) AS hits FROM ({_ACCEPTED_ROWS}) GROUP BY ip, url"""

URL_REACH_SQL = f"""
SELECT url, count(*) AS hits, count(DISTINCT ip) AS clients
FROM ({_ACCEPTED_ROWS}) GROUP BY url"""

TOP_URL_PER_CLIENT_SQL = f"""
SELECT ip, url, hits, total FROM (
  SELECT ip, url, hits, sum(hits) OVER (PARTITION BY ip) AS total,
         row_number() OVER (PARTITION BY ip ORDER BY hits DESC, url) AS pick
  FROM ({CLIENT_URL_HITS_SQL}))
WHERE pick = 1"""

HOURLY_STATUS_MIX_SQL = f"""
SELECT date_trunc('hour', utc) AS hour_utc, count(*) AS hits,
       count(*) FILTER (WHERE status // 100 = 2) AS s2xx,
       count(*) FILTER (WHERE status // 100 = 3) AS s3xx,
       count(*) FILTER (WHERE status // 100 = 4) AS s4xx,
       count(*) FILTER (WHERE status // 100 = 5) AS s5xx,
       count(*) FILTER (WHERE status // 100 NOT BETWEEN 2 AND 5) AS other
FROM ({_TIMED_ROWS}) WHERE utc IS NOT NULL GROUP BY 1"""

CLIENT_SESSIONS_SQL = f"""
WITH t AS (SELECT ip, utc FROM ({_TIMED_ROWS}) WHERE utc IS NOT NULL),
     o AS (SELECT *, CASE WHEN utc - lag(utc) OVER (PARTITION BY ip ORDER BY utc)
                       < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM t),
     r AS (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY utc) AS run FROM o)
SELECT ip, min(utc) AS first_utc, max(utc) AS last_utc, count(*) AS hits FROM r GROUP BY ip, run"""

RETURNING_CLIENTS_SQL = f"""
WITH d AS (SELECT DISTINCT ip, CAST(utc AS DATE) AS day FROM ({_TIMED_ROWS}) WHERE utc IS NOT NULL),
     f AS (SELECT ip, min(day) AS first_day FROM d GROUP BY ip)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS clients
FROM d JOIN f USING (ip) GROUP BY 1, 2"""


_IPV4 = f"""
  SELECT ip, count(*) AS hits FROM ({_ACCEPTED_ROWS})
  WHERE regexp_full_match(ip, '{networks.IPV4.strip("^$")}') GROUP BY ip"""


def _networks_sql(octets: int, smaller: str) -> str:
    """Listed networks that fix some octets, given the rows left by smaller ones."""
    network = f"array_to_string(list_slice(string_split(ip, '.'), 1, {octets}), '.')"
    return f"""
  SELECT {network} AS n, sum(hits) AS hits, sum(own) AS own_hits FROM {smaller}
  GROUP BY 1 HAVING sum(own) * 100 >= (SELECT sum(hits) FROM c)"""


def _left_sql(octets: int, rows: str) -> str:
    """The rows again, with nothing of their own left in listed networks."""
    network = f"array_to_string(list_slice(string_split(ip, '.'), 1, {octets}), '.')"
    return f"SELECT ip, hits, CASE WHEN {network} IN (SELECT n FROM n{octets}) THEN 0 ELSE own END AS own FROM {rows}"


NETWORK_HEAVY_HITTERS_SQL = f"""
WITH c AS ({_IPV4}), r4 AS (SELECT ip, hits, hits AS own FROM c),
n4 AS ({_networks_sql(4, "r4")}), r3 AS ({_left_sql(4, "r4")}),
n3 AS ({_networks_sql(3, "r3")}), r2 AS ({_left_sql(3, "r3")}),
n2 AS ({_networks_sql(2, "r2")}), r1 AS ({_left_sql(2, "r2")}),
n1 AS ({_networks_sql(1, "r1")})
SELECT n || '/32' AS network, CAST(hits AS BIGINT) AS hits, CAST(own_hits AS BIGINT) AS own_hits FROM n4
UNION ALL SELECT n || '.0/24', hits, own_hits FROM n3
UNION ALL SELECT n || '.0.0/16', hits, own_hits FROM n2
UNION ALL SELECT n || '.0.0.0/8', hits, own_hits FROM n1"""
