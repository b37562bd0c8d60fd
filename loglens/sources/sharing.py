"""A copy of the request log for outsiders, with pseudonyms for clients and users.

A pseudonym is a keyed hash (two nested SHA-256 hashes, each with a key of its
own), so that nobody can try out addresses or names without the keys.  The keys
are drawn once and kept in a folder apart from the copies; every later run
reads them and gives known clients and users the same pseudonyms.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.accesslog import is_access_line, request_fields
from loglens.sources.store import path_exists

#: One block of SHA-256.
KEY_BYTES = 64


def pseudonym_keys(spark: SparkSession, path: str) -> DataFrame:
    """The one row (inner, outer) of keys kept in the folder ``path``, drawn if there is none.

    Let the very first run finish before others start.  A run that fails while
    it stores the keys has published nothing yet, so the next may draw others.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        drawn = [(secrets.token_bytes(KEY_BYTES), secrets.token_bytes(KEY_BYTES))]
        spark.createDataFrame(drawn, "inner binary, outer binary").coalesce(1).write.mode("append").parquet(path)
    keys = spark.read.schema("inner binary, outer binary").parquet(path)
    return keys.orderBy("inner").limit(1)


def pseudonym(kind: str, value: Column, keys: DataFrame) -> Column:
    """The pseudonym of ``value`` as 64 hex digits; NULL stays NULL.

    Equal values of different kinds get different pseudonyms.  The keys are
    read by a subquery, so they stand in no query plan.
    """
    message = F.encode(F.concat(F.lit(f"{kind}:"), value), "UTF-8")
    inner = F.sha2(F.concat(keys.select("inner").scalar(), message), 256)
    return F.sha2(F.concat(keys.select("outer").scalar(), F.unhex(inner)), 256)


def shareable_requests(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Every accepted line without its address and names.

    (client, username, time, method, url, protocol, status, size), one row per
    line, repeated lines included; ``username`` is NULL when the log has '-'.
    """
    parsed = lines.where(is_access_line("line")).select(*request_fields("line"))
    return parsed.select(
        pseudonym("client", F.col("ip"), keys).alias("client"),
        pseudonym("user", F.col("username"), keys).alias("username"),
        "time",
        "method",
        "url",
        "protocol",
        "status",
        "size",
    )
