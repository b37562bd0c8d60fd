"""Erase a client from a request store on request.

The erased state of every table is first written aside, and a note in the store
says where it lies.  Only then are the store's own files replaced: of the request
table the folders that hold the client, and the small tables whole.  Replacing can
be repeated, so after a failure the next call carries on from the note; nothing is
subtracted twice, and no file with the client's rows is left.

Only the store is changed.  A later load of the same raw log brings the client back.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import new_output_folder
from loglens.sources.store import read_text, request_writer, write_text

NOTE = "_erasure.json"
REPORT_SCHEMA = "url string, erased bigint, hits_left bigint"
SMALL_TABLES = {
    "rejected": "log_file string, line_no bigint, line string",
    "ip_counters": "ip string, hits bigint",
    "url_counters": "url string, hits bigint",
}
#: The first run of characters other than ASCII white space.
FIRST_WORD = r"^[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]+)"


def _write_aside(spark: SparkSession, store: str, ip: str) -> dict:
    """Write what the store will hold without the client, and what was erased; returns the note."""
    aside = new_output_folder(spark, "erasure")
    requests = spark.read.parquet(os.path.join(store, "requests"))
    table = {name: spark.read.schema(schema).parquet(os.path.join(store, name)) for name, schema in SMALL_TABLES.items()}

    erased = requests.where(F.col("ip") == ip).groupBy("url").agg(F.count(F.lit(1)).alias("erased"))
    left = (F.col("hits") - F.col("erased")).alias("hits_left")
    table["url_counters"].join(erased, "url").select("url", "erased", left).write.parquet(f"{aside}/report")
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{aside}/report")

    parts = [row["part"] for row in requests.where(F.col("ip") == ip).select("part").distinct().collect()]
    requests.where(F.col("part").isin(parts) & (F.col("ip") != ip)).write.partitionBy("part").parquet(f"{aside}/requests")
    first_word = F.regexp_extract("line", FIRST_WORD, 1)
    table["rejected"].where(first_word != ip).write.parquet(f"{aside}/rejected")
    table["ip_counters"].where(F.col("ip") != ip).write.parquet(f"{aside}/ip_counters")
    lowered = table["url_counters"].join(report, "url", "left").select("url", F.coalesce("hits_left", "hits").alias("hits"))
    lowered.where("hits > 0").write.parquet(f"{aside}/url_counters")
    return {"ip": ip, "aside": aside, "parts": parts}


def _replace(spark: SparkSession, store: str, note: dict) -> None:
    """Put what was written aside in the place of the store's files."""
    aside, target = note["aside"], os.path.join(store, "requests")
    for name, schema in SMALL_TABLES.items():
        spark.read.schema(schema).parquet(f"{aside}/{name}").write.mode("overwrite").parquet(os.path.join(store, name))
    if not note["parts"]:
        return
    columns = spark.read.parquet(target).schema
    kept = spark.read.schema(columns).parquet(f"{aside}/requests")
    full = {row["part"] for row in kept.select("part").distinct().collect()}
    if full:
        writer = request_writer(kept.repartition("part"), "part").partitionBy("part")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    for part in set(note["parts"]) - full:
        kept.drop("part").limit(0).write.mode("overwrite").parquet(os.path.join(target, f"part={part}"))


def erase_client(spark: SparkSession, store: str, ip: str) -> DataFrame:
    """Delete client ``ip`` from a fully loaded store: (url, erased, hits_left).

    Its requests, its rejected lines (those whose first word is the client)
    and its counter go; the counters of the URLs it requested are lowered, and
    dropped at 0.  All other rows stay, ids included.  The result has one row
    per URL of the deleted requests; an unknown client gives none.  An erasure
    that was interrupted, of whatever client, is completed first.
    """
    place = os.path.join(store, NOTE)
    note = json.loads(read_text(spark, place) or "{}")
    if note:
        _replace(spark, store, note)
    if note.get("ip") != ip:
        note = _write_aside(spark, store, ip)
        write_text(spark, place, json.dumps(note))
        _replace(spark, store, note)
    # The note names the client, so it goes as well.
    write_text(spark, place, "{}")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{note['aside']}/report")
