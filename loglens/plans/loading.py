"""Jobs that parse the access log, store it, and serve counters and lookups.

The stored request table lives in a store folder derived from the table
folder, under the shared checkpoint root.  Lookup jobs load the store first
when it has no completed load, then read it with pushed-down filters.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.accesslog import is_access_line
from loglens.operators import counters, hits, requests
from loglens.plans.sql_fragments import ACCEPTED, REQUEST_FIELDS, clf_group
from loglens.session import job_folder, new_output_folder, source_key, stored
from loglens.sources import erasure, sharing, store, tables

LOOKUP_ID = 500
LOOKUP_CLIENT = "10.153.239.5"
LOOKUP_URL = "/assets/img/loading.gif"
# Arrival time that splits the log into its two incremental batches (UTC).
INCREMENT_CUTOFF = dt.datetime(2026, 2, 8, 0, 0, 0)


def store_folder(spark: SparkSession, root: str) -> str:
    """The request store built from the table folder ``root``."""
    return job_folder(spark, "store", source_key(root))


def parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines as typed requests numbered 1..N in file order."""
    return requests.parsed_requests(
        tables.access_lines(spark, root), tables.log_files(spark, root)
    )


def rejected_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that does not fit the format: (log_file, line_no, line)."""
    return requests.rejected_lines(tables.access_lines(spark, root))


def _sources(spark: SparkSession, root: str) -> list:
    return store.source_signature(
        spark, [tables.table_path(root, "access_lines"), tables.table_path(root, "log_files")]
    )


def load_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the request store; one row (inserted, rejected)."""
    return store.load_access_log(
        spark,
        tables.access_lines(spark, root),
        tables.log_files(spark, root),
        store_folder(spark, root),
        sources=_sources(spark, root),
    )


def _loaded_store(spark: SparkSession, root: str) -> str:
    """The store of ``root``, reloaded first unless it holds a load of the current tables."""
    folder = store_folder(spark, root)
    if not store.is_loaded(spark, folder, _sources(spark, root)):
        load_access_log(spark, root)
    return folder


def ip_counters(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests per client: (ip, hits)."""
    return counters.ip_counters(tables.raw_lines(spark, root))


def url_counters(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests per parsed URL: (url, hits)."""
    return counters.url_counters(tables.raw_lines(spark, root))


def busiest_url_from_counters(spark: SparkSession, root: str) -> DataFrame:
    """The URL with the highest stored counter, from the counter table alone."""
    return hits.busiest(tables.prior_counters(spark, root, "url"), "url")


def busiest_ip_from_counters(spark: SparkSession, root: str) -> DataFrame:
    """The client with the highest stored counter, from the counter table alone."""
    return hits.busiest(tables.prior_counters(spark, root, "ip"), "ip")


def requests_by_id(spark: SparkSession, root: str, id: int = LOOKUP_ID) -> DataFrame:
    """The stored request with number ``id`` (at most one row)."""
    folder = _loaded_store(spark, root)
    return store.lookup_requests(store.read_requests(spark, folder), id=id)


def requests_by_client(spark: SparkSession, root: str, ip: str = LOOKUP_CLIENT) -> DataFrame:
    """All stored requests of client ``ip``."""
    folder = _loaded_store(spark, root)
    return store.lookup_requests(store.read_requests(spark, folder), ip=ip)


def requests_by_url(spark: SparkSession, root: str, url: str = LOOKUP_URL) -> DataFrame:
    """All stored requests for exactly ``url``."""
    folder = _loaded_store(spark, root)
    return store.lookup_requests(store.read_requests(spark, folder), url=url)


def _merge(spark: SparkSession, root: str, key: str) -> DataFrame:
    merged = counters.merge_counters(
        tables.prior_counters(spark, root, key), tables.raw_lines(spark, root), key
    )
    version = new_output_folder(spark, f"merge_{key}_counters")
    merged.write.mode("errorifexists").parquet(version)
    return spark.read.parquet(version)


def merge_ip_counters(spark: SparkSession, root: str) -> DataFrame:
    """Stored client counters plus the current log, written as a new version."""
    return _merge(spark, root, "ip")


def merge_url_counters(spark: SparkSession, root: str) -> DataFrame:
    """Stored URL counters plus the current log, written as a new version."""
    return _merge(spark, root, "url")


def incremental_load_access_log(
    spark: SparkSession, root: str, cutoff: dt.datetime = INCREMENT_CUTOFF
) -> DataFrame:
    """Load the log in two arrival batches into a new store; one row per batch.

    Batch 1 holds the files that arrived before ``cutoff``, batch 2 the rest,
    with those that ``log_files`` does not list.
    """
    return store.read_increment_report(spark, _load_in_batches(spark, root, cutoff))


def _load_in_batches(spark: SparkSession, root: str, cutoff: dt.datetime) -> str:
    """Load the log into a new incremental store, split at ``cutoff``; its folder."""
    folder = new_output_folder(spark, "incremental_store")
    lines = tables.access_lines(spark, root)
    named = lines.select("log_file").distinct().join(tables.log_files(spark, root), "log_file", "left")
    files = stored(named, "arrived_files")
    # A zone-less literal: a Python datetime literal would pass through the
    # local time zone of this process.
    cut = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    early = F.coalesce(F.col("arrived_at") < cut, F.lit(False))
    store.load_increment(spark, lines, files.where(early), folder, 1)
    store.load_increment(spark, lines, files.where(~early), folder, 2)
    return folder


def incremental_counters_from_store(
    spark: SparkSession, root: str, cutoff: dt.datetime = INCREMENT_CUTOFF
) -> DataFrame:
    """Both counter tables as they stood after each arrival batch: (batch, counter, item, hits).

    Loads the log in two batches into a new store and reads the counter
    version that each batch left, so they can be held against one full load.
    """
    folder = _load_in_batches(spark, root, cutoff)
    return store.read_increment_counter_versions(spark, folder)


def erase_client(spark: SparkSession, root: str, ip: str = LOOKUP_CLIENT) -> DataFrame:
    """Load the log into a new store, then erase client ``ip`` from it: (url, erased, hits_left).

    One row per URL that the client had requested, with its deleted requests
    and those of other clients.
    """
    folder = new_output_folder(spark, "erased_store")
    store.load_access_log(spark, tables.access_lines(spark, root), tables.log_files(spark, root), folder)
    return erasure.erase_client(spark, folder, ip)


def shareable_request_log(spark: SparkSession, root: str, keys_path: str | None = None) -> DataFrame:
    """Write a new copy of the request log with pseudonyms for clients and users, and read it back.

    ``keys_path`` is the folder that keeps the secret keys, by default one
    beside the copies.  Don't share it.
    """
    keys = sharing.pseudonym_keys(spark, keys_path or job_folder(spark, "pseudonym_keys"))
    return stored(sharing.shareable_requests(tables.raw_lines(spark, root), keys), "shareable_requests")


def load_report_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per listed log file: lines, accepted and rejected counts (zeros when empty)."""
    lines = tables.access_lines(spark, root).select("log_file", "line")
    per_file = lines.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_access_line("line")).cast("bigint").alias("accepted"),
    )
    files = tables.log_files(spark, root)
    joined = files.join(per_file, "log_file", "left")
    lines_col = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    accepted_col = F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint")
    return joined.select(
        "log_file",
        "server",
        "arrived_at",
        lines_col.alias("lines"),
        accepted_col.alias("accepted"),
        (lines_col - accepted_col).alias("rejected"),
    )


def redelivered_copies(spark: SparkSession, root: str) -> DataFrame:
    """Log files whose lines repeat an earlier-arrived file, with the file they copy."""
    from loglens.operators import deliveries

    return deliveries.redelivered_copies(
        tables.access_lines(spark, root), tables.log_files(spark, root)
    )


def load_without_redelivered_copies(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of a separate store that leaves out re-delivered log files.

    One row (inserted, rejected, skipped_files): the files found by
    :func:`redelivered_copies` are not loaded, so their lines count once.
    """
    from loglens.operators import deliveries

    lines, files = tables.access_lines(spark, root), tables.log_files(spark, root)
    listed = new_output_folder(spark, "redelivered_copies")
    deliveries.redelivered_copies(lines, files).select("log_file").write.parquet(listed)
    copies = spark.read.schema("log_file string").parquet(listed)
    kept_files = files.join(copies, "log_file", "left_anti")
    kept_lines = lines.join(copies, "log_file", "left_anti")
    folder = job_folder(spark, "store-without-copies", source_key(root))
    report = store.load_access_log(spark, kept_lines, kept_files, folder)
    skipped = copies.agg(F.count(F.lit(1)).alias("skipped_files"))
    return report.crossJoin(skipped)


def store_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Paths of the four stored tables of ``root``'s store."""
    folder = store_folder(spark, root)
    return {name: os.path.join(folder, name) for name in store.TABLES}


# ------------------------------------------------------------ result SQL
# What each job returns, in SQL over views named after the tables.

PARSED_REQUESTS_SQL = f"""
SELECT row_number() OVER (ORDER BY f.arrived_at NULLS LAST, a.log_file, a.line_no) AS id,
       a.log_file, a.line_no, {REQUEST_FIELDS}
FROM access_lines AS a LEFT JOIN log_files AS f USING (log_file)
WHERE {ACCEPTED}"""

REJECTED_LOG_LINES_SQL = f"""
SELECT log_file, line_no, line FROM access_lines WHERE NOT {ACCEPTED}"""

LOAD_ACCESS_LOG_SQL = f"""
SELECT count(*) FILTER (WHERE {ACCEPTED}) AS inserted,
       count(*) FILTER (WHERE NOT {ACCEPTED}) AS rejected
FROM access_lines"""

IP_COUNTERS_SQL = f"""
SELECT ip, count(*) AS hits
FROM (SELECT {clf_group(1)} AS ip FROM access_lines WHERE {ACCEPTED})
GROUP BY ip"""

URL_COUNTERS_SQL = f"""
SELECT url, count(*) AS hits
FROM (SELECT {clf_group(6)} AS url FROM access_lines WHERE {ACCEPTED})
GROUP BY url"""

BUSIEST_URL_FROM_COUNTERS_SQL = """
SELECT url, hits FROM url_counts_prior ORDER BY hits DESC, url LIMIT 1"""

BUSIEST_IP_FROM_COUNTERS_SQL = """
SELECT ip, hits FROM ip_counts_prior ORDER BY hits DESC, ip LIMIT 1"""

REQUESTS_BY_ID_SQL = f"SELECT * FROM ({PARSED_REQUESTS_SQL}) WHERE id = {LOOKUP_ID}"

REQUESTS_BY_CLIENT_SQL = f"SELECT * FROM ({PARSED_REQUESTS_SQL}) WHERE ip = '{LOOKUP_CLIENT}'"

REQUESTS_BY_URL_SQL = f"SELECT * FROM ({PARSED_REQUESTS_SQL}) WHERE url = '{LOOKUP_URL}'"

MERGE_IP_COUNTERS_SQL = f"""
SELECT ip, CAST(sum(hits) AS BIGINT) AS hits
FROM (SELECT ip, hits FROM ip_counts_prior UNION ALL {IP_COUNTERS_SQL})
GROUP BY ip"""

MERGE_URL_COUNTERS_SQL = f"""
SELECT url, CAST(sum(hits) AS BIGINT) AS hits
FROM (SELECT url, hits FROM url_counts_prior UNION ALL {URL_COUNTERS_SQL})
GROUP BY url"""

ERASE_CLIENT_SQL = f"""
SELECT url, count(*) FILTER (WHERE ip = '{LOOKUP_CLIENT}') AS erased,
       count(*) FILTER (WHERE ip <> '{LOOKUP_CLIENT}') AS hits_left
FROM (SELECT {clf_group(1)} AS ip, {clf_group(6)} AS url FROM access_lines WHERE {ACCEPTED})
GROUP BY url HAVING erased > 0"""

LOAD_REPORT_BY_FILE_SQL = f"""
SELECT f.log_file, f.server, f.arrived_at,
       count(a.line) AS lines,
       count(a.line) FILTER (WHERE {ACCEPTED}) AS accepted,
       count(a.line) FILTER (WHERE NOT {ACCEPTED}) AS rejected
FROM log_files AS f LEFT JOIN access_lines AS a USING (log_file)
GROUP BY f.log_file, f.server, f.arrived_at"""

INCREMENTAL_LOAD_ACCESS_LOG_SQL = f"""
WITH per_line AS (
  SELECT CASE WHEN f.arrived_at < TIMESTAMP '{INCREMENT_CUTOFF:%Y-%m-%d %H:%M:%S}' THEN 1 ELSE 2 END AS batch,
         {ACCEPTED} AS ok
  FROM access_lines AS a LEFT JOIN log_files AS f USING (log_file)),
per_batch AS (
  SELECT b.batch,
         count(p.ok) FILTER (WHERE p.ok) AS inserted,
         count(p.ok) FILTER (WHERE NOT p.ok) AS rejected
  FROM (VALUES (1), (2)) AS b(batch) LEFT JOIN per_line AS p USING (batch)
  GROUP BY b.batch)
SELECT CAST(batch AS INTEGER) AS batch, inserted, rejected,
       CAST(sum(inserted) OVER (ORDER BY batch) AS BIGINT) AS last_id
FROM per_batch ORDER BY batch"""

REDELIVERED_COPIES_SQL = """
WITH file_lines AS (
  SELECT DISTINCT log_file, line_no, line FROM access_lines),
files AS (
  SELECT f.log_file, f.arrived_at, count(*) AS lines
  FROM log_files AS f JOIN file_lines AS r USING (log_file) GROUP BY ALL),
pairs AS (
  SELECT a.log_file, a.arrived_at, a.lines, b.log_file AS earlier, b.arrived_at AS earlier_at
  FROM files AS a JOIN files AS b
    ON a.lines = b.lines AND (b.arrived_at < a.arrived_at
       OR (b.arrived_at = a.arrived_at AND b.log_file < a.log_file))
  WHERE NOT EXISTS (
    SELECT line_no, line FROM file_lines WHERE log_file = a.log_file
    EXCEPT
    SELECT line_no, line FROM file_lines WHERE log_file = b.log_file))
SELECT log_file, earlier AS copy_of, arrived_at, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY log_file ORDER BY earlier_at, earlier) AS k
  FROM pairs)
WHERE k = 1"""

LOAD_WITHOUT_REDELIVERED_COPIES_SQL = f"""
WITH copies AS (SELECT log_file FROM ({REDELIVERED_COPIES_SQL})),
kept AS (SELECT line FROM access_lines WHERE log_file NOT IN (SELECT log_file FROM copies))
SELECT count(*) FILTER (WHERE {ACCEPTED}) AS inserted,
       count(*) FILTER (WHERE NOT {ACCEPTED}) AS rejected,
       (SELECT count(*) FROM copies) AS skipped_files
FROM kept"""

_BATCHED_KEYS = f"""
SELECT f.arrived_at < TIMESTAMP '{INCREMENT_CUTOFF}' AS early, {clf_group(1)} AS ip, {clf_group(6)} AS url
FROM access_lines LEFT JOIN log_files AS f USING (log_file) WHERE {ACCEPTED}"""

INCREMENTAL_COUNTERS_FROM_STORE_SQL = f"""
WITH k AS ({_BATCHED_KEYS}),
     i AS (SELECT early, 'ip' AS counter, ip AS item FROM k
           UNION ALL SELECT early, 'url', url FROM k)
SELECT 1 AS batch, counter, item, count(*) AS hits FROM i WHERE early GROUP BY ALL
UNION ALL
SELECT 2, counter, item, count(*) FROM i GROUP BY ALL"""
