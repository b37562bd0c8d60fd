"""Readers for the stored Parquet tables of a table folder.

A table folder holds one ``<name>.parquet`` per table.  Each reader selects
only the columns its callers use, so the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than task slots over all of them.

    Regex work on raw lines is CPU-bound; a small table stored as a few
    row groups would otherwise keep most cores idle.  Large inputs already
    have more splits than slots and are left as they are, with no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    # Hash on the scan position: deterministic for a file scan, so a retried
    # task gets the same rows, and no sort is needed as for round-robin.
    return (
        df.withColumn("__spread", F.monotonically_increasing_id())
        .repartition(slots, "__spread")
        .drop("__spread")
    )


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def access_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw log lines: (log_file, line_no, line)."""
    return spread(
        read_table(spark, root, "access_lines").select(
            F.col("log_file").cast("string"),
            F.col("line_no").cast("bigint"),
            F.col("line").cast("string"),
        )
    )


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Only the text of every raw log line: (line)."""
    return spread(read_table(spark, root, "access_lines").select(F.col("line").cast("string")))


def log_files(spark: SparkSession, root: str) -> DataFrame:
    """Log files as they landed: (log_file, server, arrived_at)."""
    return read_table(spark, root, "log_files").select(
        F.col("log_file").cast("string"),
        F.col("server").cast("string"),
        F.col("arrived_at").cast("timestamp_ntz"),
    )


def listens(spark: SparkSession, root: str) -> DataFrame:
    """Play counts: (user_id, artist_id, weight)."""
    return read_table(spark, root, "listens").select(
        F.col("user_id").cast("bigint"),
        F.col("artist_id").cast("bigint"),
        F.col("weight").cast("bigint"),
    )


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of plain-text documents: (text_file, line_no, line)."""
    return spread(
        read_table(spark, root, "text_lines").select(
            F.col("text_file").cast("string"),
            F.col("line_no").cast("bigint"),
            F.col("line").cast("string"),
        )
    )


def prior_counters(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Counters kept from an earlier period: (key, hits) for key 'ip' or 'url'."""
    return read_table(spark, root, f"{key}_counts_prior").select(
        F.col(key).cast("string"), F.col("hits").cast("bigint")
    )
