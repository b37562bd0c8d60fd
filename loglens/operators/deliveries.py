"""Re-delivered log files: files whose rows repeat an earlier file's rows.

Rows repeated by the log shipper (same file and line number) count once.
Each file then gets an order-independent fingerprint of its lines (line
count, sum of one 64-bit hash, sum of another) in partially aggregated
passes; files with equal fingerprints hold the same (line number, line)
pairs up to a hash collision.  Files are grouped by fingerprint, so no line
is ever joined against another file's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """(log_file, lines, fp1, fp2) for every file, over its distinct line numbers."""
    # Lines are hashed where they are read, so only hashes are shuffled.
    hashed = lines.select(
        "log_file",
        "line_no",
        F.xxhash64("line_no", "line").alias("h1"),
        F.xxhash64(F.lit("second"), "line", "line_no").alias("h2"),
    )
    distinct = hashed.groupBy("log_file", "line_no").agg(F.min("h1").alias("h1"), F.min("h2").alias("h2"))
    return distinct.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("fp1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("fp2"),
    )


def redelivered_copies(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files that repeat an earlier-arrived file: (log_file, copy_of, arrived_at, lines).

    ``copy_of`` is the earliest-arrived file (then smallest name) with the
    same lines; ``lines`` is the number of distinct line numbers, each of
    which a load of both files counts at least twice.
    """
    prints = file_fingerprints(lines).join(
        files.select("log_file", "arrived_at"), "log_file", "left"
    )
    same = Window.partitionBy("lines", "fp1", "fp2").orderBy(
        F.col("arrived_at").asc_nulls_last(), F.col("log_file").asc()
    )
    ranked = prints.withColumn("first", F.first("log_file").over(same)).withColumn(
        "n", F.row_number().over(same)
    )
    return ranked.where(F.col("n") > 1).select(
        "log_file", F.col("first").alias("copy_of"), "arrived_at", "lines"
    )
