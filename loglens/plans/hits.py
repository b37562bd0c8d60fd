"""Hit-count jobs over the raw access log.

Each job is a function of (spark, table_root): it reads ``access_lines``
from the table folder and returns a DataFrame.  Jobs that publish a text
report also write it, ``key<TAB>hits`` sorted by key, to a new folder under
the shared checkpoint root, and refuse to reuse an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import hits
from loglens.plans.sql_fragments import ACCEPTED, CLIENT, REQUEST_PATH, clf_group
from loglens.session import new_output_folder
from loglens.sources import tables
from loglens.sources.files import write_counts

# Keys the log reports ask about: a page asset, a client, two scripts and images.
HOME_LOGO = "/assets/img/home-logo.png"
WATCHED_CLIENT = "10.153.239.5"
LOADING_GIF = "/assets/img/loading.gif"
LIGHTBOX_JS = "/assets/js/lightbox.js"
SITE_CSS = "/assets/css/site.css"
TOP_K = 10


def _publish(result: DataFrame, job: str, key: str, count_col: str = "hits") -> DataFrame:
    """Write a one-row ``result`` as a text report in a new folder and return it.

    The row is fetched once; writing and returning it does not read the log again.
    """
    result = result.sparkSession.createDataFrame(result.collect(), result.schema)
    write_counts(result, new_output_folder(result.sparkSession, job), key, count_col)
    return result


def url_hit_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every request path ranked by lines, busiest first: (url, hits, rank)."""
    return hits.rank_by_hits(hits.hits_by_url(tables.raw_lines(spark, root)), "url")


def ip_hit_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every client ranked by lines, busiest first: (ip, hits, rank)."""
    return hits.rank_by_hits(hits.hits_by_ip(tables.raw_lines(spark, root)), "ip")


def top_urls(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The k request paths with most lines: (url, hits, rank)."""
    return hits.top_k(hits.hits_by_url(tables.raw_lines(spark, root)), "url", k)


def top_ips(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The k clients with most lines: (ip, hits, rank)."""
    return hits.top_k(hits.hits_by_ip(tables.raw_lines(spark, root)), "ip", k)


def busiest_url(spark: SparkSession, root: str) -> DataFrame:
    """The request path with most lines, also written as text: (url, hits)."""
    top = hits.busiest(hits.hits_by_url(tables.raw_lines(spark, root)), "url")
    return _publish(top, "busiest_url", "url")


def busiest_ip(spark: SparkSession, root: str) -> DataFrame:
    """The client with most lines, also written as text: (ip, hits)."""
    top = hits.busiest(hits.hits_by_ip(tables.raw_lines(spark, root)), "ip")
    return _publish(top, "busiest_ip", "ip")


def exact_url_hit_count(spark: SparkSession, root: str, url: str = HOME_LOGO) -> DataFrame:
    """Lines whose request path is exactly ``url``, also written as text: (url, hits)."""
    counted = hits.url_hit_count(tables.raw_lines(spark, root), url)
    return _publish(counted, "exact_url_hit_count", "url")


def exact_ip_hit_count(spark: SparkSession, root: str, ip: str = WATCHED_CLIENT) -> DataFrame:
    """Lines from client ``ip``, malformed ones included, also written as text: (ip, hits)."""
    counted = hits.ip_hit_count(tables.raw_lines(spark, root), ip)
    return _publish(counted, "exact_ip_hit_count", "ip")


def loading_gif_line_hits(spark: SparkSession, root: str) -> DataFrame:
    """Lines holding the loading image's path anywhere: (needle, hits)."""
    return hits.substring_hit_count(tables.raw_lines(spark, root), LOADING_GIF)


def lightbox_line_hits(spark: SparkSession, root: str) -> DataFrame:
    """Lines holding the lightbox script's path anywhere: (needle, hits)."""
    return hits.substring_hit_count(tables.raw_lines(spark, root), LIGHTBOX_JS)


def two_url_hit_counts(
    spark: SparkSession, root: str, urls: tuple[str, ...] = (LOADING_GIF, LIGHTBOX_JS)
) -> DataFrame:
    """Lines per listed request path in one scan, NULL when absent: (url, hits)."""
    return hits.multi_url_hit_counts(tables.raw_lines(spark, root), urls)


def url_hit_meanings(
    spark: SparkSession,
    root: str,
    urls: tuple[str, ...] = (SITE_CSS, HOME_LOGO, LOADING_GIF, LIGHTBOX_JS),
) -> DataFrame:
    """Path, parsed-target and substring hits side by side for each url."""
    return hits.url_hit_meanings(tables.raw_lines(spark, root), urls)


# ------------------------------------------------------------ result SQL
# What each job returns, in SQL over a view ``access_lines``; the tests
# compare the jobs with these.

_URL_COUNTS = f"""
  SELECT url, count(*) AS hits
  FROM (SELECT {REQUEST_PATH} AS url FROM access_lines)
  WHERE url IS NOT NULL GROUP BY url"""

_IP_COUNTS = f"""
  SELECT ip, count(*) AS hits
  FROM (SELECT {CLIENT} AS ip FROM access_lines)
  WHERE ip IS NOT NULL GROUP BY ip"""

URL_HIT_RANKING_SQL = f"""
SELECT url, hits, row_number() OVER (ORDER BY hits DESC, url) AS rank
FROM ({_URL_COUNTS}) ORDER BY rank"""

IP_HIT_RANKING_SQL = f"""
SELECT ip, hits, row_number() OVER (ORDER BY hits DESC, ip) AS rank
FROM ({_IP_COUNTS}) ORDER BY rank"""

TOP_URLS_SQL = URL_HIT_RANKING_SQL + f" LIMIT {TOP_K}"

TOP_IPS_SQL = IP_HIT_RANKING_SQL + f" LIMIT {TOP_K}"

BUSIEST_URL_SQL = f"SELECT url, hits FROM ({_URL_COUNTS}) ORDER BY hits DESC, url LIMIT 1"

BUSIEST_IP_SQL = f"SELECT ip, hits FROM ({_IP_COUNTS}) ORDER BY hits DESC, ip LIMIT 1"

EXACT_URL_HIT_COUNT_SQL = f"SELECT url, hits FROM ({_URL_COUNTS}) WHERE url = '{HOME_LOGO}'"

EXACT_IP_HIT_COUNT_SQL = f"SELECT ip, hits FROM ({_IP_COUNTS}) WHERE ip = '{WATCHED_CLIENT}'"

LOADING_GIF_LINE_HITS_SQL = f"""
SELECT '{LOADING_GIF}' AS needle, count(*) AS hits FROM access_lines
WHERE contains(line, '{LOADING_GIF}') HAVING count(*) > 0"""

LIGHTBOX_LINE_HITS_SQL = f"""
SELECT '{LIGHTBOX_JS}' AS needle, count(*) AS hits FROM access_lines
WHERE contains(line, '{LIGHTBOX_JS}') HAVING count(*) > 0"""

TWO_URL_HIT_COUNTS_SQL = f"""
SELECT w.url, c.hits
FROM (VALUES ('{LOADING_GIF}'), ('{LIGHTBOX_JS}')) AS w(url)
LEFT JOIN ({_URL_COUNTS}) AS c ON c.url = w.url"""

URL_HIT_MEANINGS_SQL = f"""
WITH urls(url) AS (VALUES ('{SITE_CSS}'), ('{HOME_LOGO}'), ('{LOADING_GIF}'), ('{LIGHTBOX_JS}')),
paths AS (SELECT {REQUEST_PATH} AS path,
                 CASE WHEN {ACCEPTED}
                      THEN {clf_group(6)} END AS target,
                 line
          FROM access_lines)
SELECT u.url,
       (SELECT count(*) FROM paths WHERE path = u.url) AS path_hits,
       (SELECT count(*) FROM paths WHERE target = u.url) AS parsed_hits,
       (SELECT count(*) FROM paths WHERE contains(line, u.url)) AS line_hits
FROM urls AS u"""
