"""Structured Streaming jobs over arriving files.

Sources are folders that files land in (Parquet with the table's columns);
each job reads them with ``readStream``, keeps progress and state in its
checkpoint folder, and publishes after every micro-batch through
``foreachBatch``:

- running totals (counters, windows, words, artists) use update mode and
  publish the changed rows to ``<output>/epoch=<n>``; readers take each key's
  newest row (``read_totals``), so a key costs a write only when it changes;
- small results (hours, top URLs) use complete mode and publish a full
  snapshot, of which readers take the newest (``read_snapshot``);
- the request load uses append mode and writes each micro-batch's rows to
  its own ``epoch=<n>`` folders.

A micro-batch that is replayed after a stop or failure gets the same epoch
number, and its folder is overwritten, so nothing is lost or counted twice.

Totals never expire, so state grows with the number of distinct keys; on a
cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider before the first start of a query to keep that state off the heap.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.accesslog import (
    accepted_group,
    event_instant,
    utc_hour,
    utc_time,
    utc_wall_clock,
)
from loglens.operators import hits, text
from loglens.operators.requests import parsed_requests, rejected_lines
from loglens.sources.files import relative_path, with_line_positions

ACCESS_LINES_SCHEMA = "log_file string, line_no bigint, line string"
TEXT_LINES_SCHEMA = "text_file string, line_no bigint, line string"
LISTENS_SCHEMA = "user_id bigint, artist_id bigint, weight bigint"
#: Partitions, at most, of a state with one row per hour.
HOUR_PARTITIONS = 8


def last_request_id(spark: SparkSession, requests_out: str, epoch: int) -> int:
    """The largest id written before micro-batch ``epoch``; 0 if there is none.

    Ids grow with the epoch, so the newest earlier one that holds any row has
    it, and reading it takes only Parquet statistics.
    """
    for earlier in range(epoch - 1, -1, -1):
        rows = spark.read.schema("id bigint").parquet(os.path.join(requests_out, f"epoch={earlier}"))
        largest = rows.agg(F.max("id")).first()[0]
        if largest is not None:
            return largest
    return 0


def landed_files(
    spark: SparkSession, folder: str, schema: str, files_per_trigger: int = 1
) -> DataFrame:
    """A stream of rows from Parquet files as they land in ``folder``.

    Files are taken oldest first, at most ``files_per_trigger`` per micro-batch;
    files in subfolders count too, so a writer may land each file in a folder
    of its own.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def landed_log_text(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of raw access-log lines from text files as they land.

    Rows are (log_file, line, path, block): ``log_file`` is the file's path
    relative to ``folder``; ``path`` and ``block`` locate the split, so the
    load stream can recover line numbers.  Whole files are taken, oldest
    first, at most ``files_per_trigger`` per micro-batch; the counter,
    top-URL, hourly and windowed streams accept this stream as is.
    """
    raw = (
        spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .text(folder)
    )
    return raw.select(
        relative_path(spark, folder, F.col("_metadata.file_path")).alias("log_file"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def _snapshot_writer(output: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    def publish(batch: DataFrame, epoch: int) -> None:
        result = shape(batch) if shape else batch
        result.write.mode("overwrite").parquet(os.path.join(output, f"epoch={epoch}"))

    return publish


def _start(
    result: DataFrame,
    mode: str,
    writer,
    checkpoint: str,
    name: str,
    available_now: bool,
    most_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream; ``most_partitions`` limits those of its state.

    Every micro-batch opens and commits each partition of the state, so a small
    state in many costs more than the rows.  A checkpoint keeps the number that
    its first start gave it.
    """
    stream = (
        result.writeStream.outputMode(mode)
        .foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(
        processingTime="30 seconds"
    )
    if most_partitions is None:
        return stream.start()
    # A stream takes its settings from the session when it starts.
    conf = result.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", min(int(usual), most_partitions))
    try:
        return stream.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", usual)


def read_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete snapshot a totals stream has published."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(output)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    epochs = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(
            spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            epochs.append(int(name.split("=", 1)[1]))
    if not epochs:
        raise FileNotFoundError(f"no snapshot published in {output}")
    return spark.read.parquet(os.path.join(output, f"epoch={max(epochs)}"))


def read_totals(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The current rows of a totals stream: for each key, the last one published."""
    published = spark.read.parquet(output)
    values = [c for c in published.columns if c not in (*keys, "epoch")]
    # Column by column: Spark would sort all rows to keep a struct for each key.
    return published.groupBy(*keys).agg(*[F.max_by(c, "epoch").alias(c) for c in values])


def read_appended(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Every row an append stream has written, all epochs together."""
    return spark.read.schema(schema).parquet(output).select(
        *[f.split()[0] for f in schema.split(",")]
    )


# ------------------------------------------------------------------ counters


def _computed_once(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, each computed once a row, also when a later filter needs it.

    Spark moves a filter below a plain projection and then computes its
    columns for the filter and again for the result; past a generator it does not.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))


def accepted_key_stream(lines: DataFrame, key: str) -> DataFrame:
    """The client ('ip') or parsed URL ('url') of each accepted line."""
    group = {"ip": 1, "url": 6}[key]
    return _computed_once(lines, accepted_group("line", group).alias(key)).where(F.col(key).isNotNull())


def start_counter_stream(
    lines: DataFrame, key: str, checkpoint: str, output: str, available_now: bool = True
) -> StreamingQuery:
    """Running accepted-request totals per client ('ip') or parsed URL ('url')."""
    totals = accepted_key_stream(lines, key).groupBy(key).agg(F.count(F.lit(1)).alias("hits"))
    return _start(
        totals, "update", _snapshot_writer(output), checkpoint, f"{key}_counters", available_now
    )


def start_top_urls_stream(
    lines: DataFrame, checkpoint: str, output: str, k: int = 10, available_now: bool = True
) -> StreamingQuery:
    """The k most requested parsed URLs, republished after every micro-batch."""
    totals = accepted_key_stream(lines, "url").groupBy("url").agg(
        F.count(F.lit(1)).alias("hits")
    )
    writer = _snapshot_writer(output, lambda batch: hits.top_k(batch, "url", k))
    return _start(totals, "complete", writer, checkpoint, "top_urls", available_now)


def start_hourly_hits_stream(
    lines: DataFrame, checkpoint: str, output: str, available_now: bool = True
) -> StreamingQuery:
    """Accepted requests per UTC hour; a late line still updates its hour.

    There is no watermark: every hour stays open, which is what keeps late
    lines.  State is one row per hour (plus one for unreadable times), so it
    stays small.
    """
    timed = lines.select(accepted_group("line", 4).alias("time")).select(utc_time("time").alias("utc"))
    totals = timed.groupBy(
        utc_hour("utc").alias("hour_utc")
    ).agg(F.count(F.lit(1)).alias("hits"))
    # Rejected lines and unreadable times form one NULL-hour group, left out
    # when publishing.
    writer = _snapshot_writer(output, lambda batch: batch.where(F.col("hour_utc").isNotNull()))
    return _start(
        totals, "complete", writer, checkpoint, "hourly_hits", available_now, HOUR_PARTITIONS
    )


def timed_url_stream(lines: DataFrame) -> DataFrame:
    """The event time and parsed URL of each line, NULL where it has none."""
    cut = _computed_once(
        lines, accepted_group("line", 4).alias("time"), accepted_group("line", 6).alias("url")
    )
    return _computed_once(cut, event_instant("time").alias("event_time"), "url")


def start_windowed_url_hits_stream(
    lines: DataFrame,
    checkpoint: str,
    output: str,
    window: str = "1 hour",
    watermark: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Requests per parsed URL in event-time windows, closed by a watermark.

    Every window is published as it stands after each micro-batch, open ones
    included.  When the watermark (the newest event time seen before the batch
    minus ``watermark``) passes a window's end, its state is released and
    later rows for it are dropped.
    """
    rows = timed_url_stream(lines)
    # The window drops rows without an event time: rejected lines and
    # unreadable times.
    counted = (
        rows.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", window), "url")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(
            utc_wall_clock("window.start").alias("window_start"),
            utc_wall_clock("window.end").alias("window_end"),
            "url",
            "hits",
        )
    )
    return _start(
        counted, "update", _snapshot_writer(output), checkpoint, "windowed_url_hits", available_now
    )


# ---------------------------------------------------------------- request load


def start_load_stream(
    lines: DataFrame,
    checkpoint: str,
    requests_out: str,
    quarantine_out: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append typed requests and quarantined lines as log files arrive.

    ``lines`` has (log_file, line_no, line), or comes from
    :func:`landed_log_text`, whose line numbers are recovered per micro-batch.
    Each micro-batch numbers its accepted rows on from the last id of the one
    before and writes them to ``requests_out/epoch=<n>``, and its rejected
    rows to ``quarantine_out/epoch=<n>``.  A replayed
    micro-batch rewrites both folders, so every row is written exactly once.
    """

    def write_batch(batch: DataFrame, epoch: int) -> None:
        if "line_no" not in batch.columns:
            # Raw text files: a micro-batch holds whole files, so positions
            # within each file can be recovered from its splits.
            batch = with_line_positions(batch).drop("path", "block")
        start = last_request_id(batch.sparkSession, requests_out, epoch) + 1
        parsed_requests(batch, start=start).write.mode("overwrite").parquet(
            os.path.join(requests_out, f"epoch={epoch}")
        )
        rejected_lines(batch).write.mode("overwrite").parquet(
            os.path.join(quarantine_out, f"epoch={epoch}")
        )

    return _start(lines, "append", write_batch, checkpoint, "load_access_log", available_now)


# ------------------------------------------------------------ words and artists


def start_word_count_stream(
    docs: DataFrame, checkpoint: str, output: str, available_now: bool = True
) -> StreamingQuery:
    """Running word counts over text lines as documents arrive."""
    totals = text.word_counts(docs)
    return _start(
        totals, "update", _snapshot_writer(output), checkpoint, "word_counts", available_now
    )


def start_artist_totals_stream(
    plays: DataFrame, checkpoint: str, output: str, available_now: bool = True
) -> StreamingQuery:
    """Running listening totals per artist; NULL while every weight seen is NULL."""
    totals = plays.groupBy("artist_id").agg(F.sum("weight").cast("bigint").alias("count"))
    return _start(
        totals, "update", _snapshot_writer(output), checkpoint, "artist_totals", available_now
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
