"""The request store: a folder of Parquet tables built from an access log.

Layout under a store folder:

- ``requests``: typed requests, ids 1..N in file order, in one folder
  ``part=<p>`` per million ids.  Files follow id order and each is sorted by (ip, url) with Parquet bloom filters on both,
  so lookups by id, client or URL skip most row groups instead of shuffling.
- ``rejected``: the quarantine of lines that do not fit the format.
- ``ip_counters`` and ``url_counters``: (key, hits) rollups of ``requests``.
- ``_load.json``: marked incomplete when a load starts and complete when it
  ends; only a complete marker makes the store readable by lookups.

A full load replaces exactly these tables.  Requests are written first and
the counters are computed from the written requests, so a failed run leaves
no marker and rerunning it repairs every table.

An incremental store (see :func:`load_increment`) keeps one folder per batch
under ``requests/batch=<b>`` and ``rejected/batch=<b>``, versions the
counters under ``<key>_counters/version=<b>`` and records loaded files, so a
rerun of a batch overwrites its own folders and never adds rows twice.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.counters import counters, increment_counters
from loglens.operators.requests import REQUEST_COLUMNS, parsed_requests, rejected_lines

TABLES = ("requests", "rejected", "ip_counters", "url_counters")


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def request_writer(requests: DataFrame, *parts: str):
    """Requests sorted by (ip, url) inside each id-ranged file, with bloom filters."""
    return (
        requests.sortWithinPartitions(*parts, "ip", "url")
        .write.option("parquet.bloom.filter.enabled#ip", "true")
        .option("parquet.bloom.filter.enabled#url", "true")
    )


# Layout version of a store; a store written with another layout is reloaded.
STORE_LAYOUT = 2
#: Ids that share a folder of the request table, which can be replaced on its own.
REQUESTS_PER_PART = 1_000_000


def source_signature(spark: SparkSession, paths: list[str]) -> list:
    """(path, bytes, newest modification time) of each source path, for staleness checks."""
    out = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            out.append([path, None, None])
            continue
        newest, size = 0, 0
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            newest = max(newest, int(status.getModificationTime()))
            size += int(status.getLen())
        out.append([path, size, newest])
    return out


def load_access_log(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    store: str,
    sources: list | None = None,
) -> DataFrame:
    """Full refresh of the store from raw lines; returns one row (inserted, rejected).

    ``lines`` has (log_file, line_no, line); ``files`` has (log_file,
    arrived_at).  ``sources`` (see :func:`source_signature`) is recorded in
    the completion marker so later readers can tell whether the store is
    current.  Any failed write raises.
    """
    marker = os.path.join(store, "_load.json")
    # Mark the store incomplete before touching any table, so a load that
    # fails part-way never leaves an earlier completion marker in place.
    if path_exists(spark, marker):
        write_text(spark, marker, json.dumps({"complete": False, "layout": STORE_LAYOUT}))
    numbered = parsed_requests(lines, files)
    parted = numbered.withColumn("part", F.floor(F.col("id") / REQUESTS_PER_PART))
    request_writer(parted, "part").partitionBy("part").mode("overwrite").parquet(os.path.join(store, "requests"))
    rejected_lines(lines).write.mode("overwrite").parquet(os.path.join(store, "rejected"))
    stored = spark.read.parquet(os.path.join(store, "requests"))
    for key in ("ip", "url"):
        counters(stored.select(key), key).write.mode("overwrite").parquet(
            os.path.join(store, f"{key}_counters")
        )
    report = read_load_report(spark, store, require_marker=False)
    inserted, rejected = report.first()
    write_text(
        spark,
        marker,
        json.dumps(
            {
                "complete": True,
                "inserted": inserted,
                "rejected": rejected,
                "layout": STORE_LAYOUT,
                "sources": sources or [],
            }
        ),
    )
    return report


def read_load_report(
    spark: SparkSession, store: str, require_marker: bool = True
) -> DataFrame:
    """(inserted, rejected) of the stored tables, counted from their files' metadata."""
    if require_marker and not is_loaded(spark, store):
        raise FileNotFoundError(f"no completed load in {store}")
    inserted = spark.read.parquet(os.path.join(store, "requests")).agg(
        F.count(F.lit(1)).alias("inserted")
    )
    rejected = spark.read.parquet(os.path.join(store, "rejected")).agg(
        F.count(F.lit(1)).alias("rejected")
    )
    return inserted.crossJoin(rejected)


def is_loaded(spark: SparkSession, store: str, sources: list | None = None) -> bool:
    """Whether the store holds a completed load of this layout (and of ``sources``)."""
    text = read_text(spark, os.path.join(store, "_load.json"))
    if text is None:
        return False
    marker = json.loads(text)
    if not marker.get("complete") or marker.get("layout") != STORE_LAYOUT:
        return False
    return sources is None or marker.get("sources") == sources


def read_requests(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "requests")).select(*REQUEST_COLUMNS)


def read_rejected(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "rejected")).select(
        "log_file", "line_no", "line"
    )


def read_counters(spark: SparkSession, store: str, key: str) -> DataFrame:
    """A stored counter table: (key, hits) for key 'ip' or 'url'."""
    return spark.read.parquet(os.path.join(store, f"{key}_counters")).select(key, "hits")


def lookup_requests(
    requests: DataFrame,
    *,
    id: int | None = None,
    ip: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Stored requests matching every given key exactly.

    The equality predicates reach the Parquet scan (``PushedFilters``): row
    groups are skipped on min/max statistics for ``id`` and bloom filters for
    ``ip`` and ``url``.  No shuffle is involved.
    """
    cond = F.lit(True)
    if id is not None:
        cond = cond & (F.col("id") == F.lit(id).cast("bigint"))
    if ip is not None:
        cond = cond & (F.col("ip") == F.lit(ip))
    if url is not None:
        cond = cond & (F.col("url") == F.lit(url))
    return requests.where(cond)


# ---------------------------------------------------------------- increments


def _batches(spark: SparkSession, store: str) -> list[dict]:
    """What each committed batch loaded, in batch order."""
    fs, folder = _fs(spark, os.path.join(store, "_commits"))
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    texts = [read_text(spark, os.path.join(store, "_commits", n)) for n in names if n.endswith(".json")]
    return sorted((json.loads(text) for text in texts), key=lambda entry: entry["batch"])


def _commit(spark: SparkSession, store: str, entry: dict) -> None:
    """Commit a batch in one step: its entry is written aside, then renamed.

    A crash before the rename leaves the batch uncommitted and all others as
    they were.
    """
    place = os.path.join(store, "_commits", f"batch-{entry['batch']}.json")
    aside = f"{place}.{uuid.uuid4().hex}"
    write_text(spark, aside, json.dumps(entry))
    fs, source = _fs(spark, aside)
    if not fs.rename(source, _fs(spark, place)[1]):
        raise RuntimeError(f"batch {entry['batch']} was committed by another load")


def load_increment(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    store: str,
    batch: int,
) -> dict:
    """Append one arrival batch of log files to an incremental store.

    ``files`` lists the batch's log files (log_file, arrived_at); ``lines``
    may hold more files, only the batch's are used, and files recorded as
    loaded by an earlier batch are skipped.  Ids continue after the previous
    batch's largest id.  Requests and rejects go to the batch's own folders
    (overwritten on a rerun); counters get a new version that adds the batch
    to the previous version, which stays readable.  The batch is committed
    last: without that it counts as not loaded and is redone in full.
    Returns the batch's (batch, inserted, rejected, last_id).
    """
    done = _batches(spark, store)
    committed = {b["batch"]: b for b in done}
    if batch in committed:
        return committed[batch]
    previous = [b for b in done if b["batch"] < batch]
    last_id = max((b["last_id"] for b in previous), default=0)
    loaded_path = os.path.join(store, "loaded_files")
    batch_files = files.select("log_file", "arrived_at")
    if previous:
        loaded = spark.read.parquet(
            *[os.path.join(loaded_path, f"batch={b['batch']}") for b in previous]
        ).select("log_file")
        batch_files = batch_files.join(loaded, "log_file", "left_anti")
    batch_lines = lines.join(batch_files.select("log_file"), "log_file", "left_semi")

    numbered = parsed_requests(batch_lines, batch_files, start=last_id + 1)
    req_path = os.path.join(store, "requests", f"batch={batch}")
    rej_path = os.path.join(store, "rejected", f"batch={batch}")
    request_writer(numbered).mode("overwrite").parquet(req_path)
    rejected_lines(batch_lines).write.mode("overwrite").parquet(rej_path)

    written = spark.read.parquet(req_path)
    stats = written.agg(
        F.count(F.lit(1)).alias("inserted"), F.max("id").alias("max_id")
    ).first()
    rejected = spark.read.parquet(rej_path).count()
    for key in ("ip", "url"):
        delta = counters(written.select(key), key)
        if previous:
            prior_version = max(b["batch"] for b in previous)
            prior = spark.read.parquet(
                os.path.join(store, f"{key}_counters", f"version={prior_version}")
            )
            merged = increment_counters(prior, delta, key)
        else:
            merged = delta
        merged.write.mode("overwrite").parquet(
            os.path.join(store, f"{key}_counters", f"version={batch}")
        )
    batch_files.select("log_file", F.lit(batch).alias("batch")).write.mode(
        "overwrite"
    ).parquet(os.path.join(loaded_path, f"batch={batch}"))

    entry = {
        "batch": batch,
        "inserted": int(stats["inserted"]),
        "rejected": int(rejected),
        "last_id": int(stats["max_id"]) if stats["max_id"] is not None else last_id,
    }
    _commit(spark, store, entry)
    return entry


def read_increment_report(spark: SparkSession, store: str) -> DataFrame:
    """One row per committed batch: (batch, inserted, rejected, last_id)."""
    rows = [
        (b["batch"], b["inserted"], b["rejected"], b["last_id"])
        for b in _batches(spark, store)
    ]
    return spark.createDataFrame(
        rows, "batch int, inserted bigint, rejected bigint, last_id bigint"
    )


def read_increment_counters(spark: SparkSession, store: str, key: str) -> DataFrame:
    """The newest committed counter version of an incremental store."""
    latest = max(b["batch"] for b in _batches(spark, store))
    return spark.read.parquet(
        os.path.join(store, f"{key}_counters", f"version={latest}")
    ).select(key, "hits")


def read_increment_counter_versions(spark: SparkSession, store: str) -> DataFrame:
    """Both counters after every committed batch: (batch, counter, item, hits)."""
    versions = [
        spark.read.schema(f"{key} string, hits bigint")
        .parquet(os.path.join(store, f"{key}_counters", f"version={entry['batch']}"))
        .select(
            F.lit(entry["batch"]).cast("int").alias("batch"),
            F.lit(key).alias("counter"),
            F.col(key).alias("item"),
            "hits",
        )
        for entry in _batches(spark, store)
        for key in ("ip", "url")
    ]
    return reduce(DataFrame.unionByName, versions)


def top_url_from_counters(spark: SparkSession, store: str, k: int = 1) -> DataFrame:
    """The k URLs with the highest stored counters, without rereading the log."""
    from loglens.operators.hits import top_k

    return top_k(read_counters(spark, store, "url"), "url", k)


def top_ip_from_counters(spark: SparkSession, store: str, k: int = 1) -> DataFrame:
    """The k clients with the highest stored counters, without rereading the log."""
    from loglens.operators.hits import top_k

    return top_k(read_counters(spark, store, "ip"), "ip", k)


def _committed(spark: SparkSession, store: str, table: str) -> DataFrame:
    batches = _batches(spark, store)
    if not batches:
        raise FileNotFoundError(f"no committed batch in {store}")
    paths = [os.path.join(store, table, f"batch={b['batch']}") for b in batches]
    return spark.read.option("basePath", os.path.join(store, table)).parquet(*paths)


def read_increment_requests(spark: SparkSession, store: str) -> DataFrame:
    """Requests of every committed batch of an incremental store (a failed batch is left out)."""
    return _committed(spark, store, "requests").select(*REQUEST_COLUMNS)


def read_increment_rejected(spark: SparkSession, store: str) -> DataFrame:
    """Quarantined lines of every committed batch of an incremental store."""
    return _committed(spark, store, "rejected").select("log_file", "line_no", "line")
