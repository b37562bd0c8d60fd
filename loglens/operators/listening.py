"""Listening totals per artist and the artist ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTENS_SCHEMA = "user_id bigint, artist_id bigint, weight bigint"

# The artist ranking as one SQL query over a view of the listening table:
# total weight per artist, NULL totals last, ties by artist id, first n rows.
TOP_ARTISTS_QUERY = """
SELECT artist_id, `count`, CAST(row_number() OVER (
         ORDER BY `count` DESC NULLS LAST, artist_id ASC) AS BIGINT) AS rank
FROM (
  SELECT artist_id, CAST(sum(weight) AS BIGINT) AS `count`
  FROM {view}
  GROUP BY artist_id
  ORDER BY `count` DESC NULLS LAST, artist_id ASC
  LIMIT {n}
) AS top
ORDER BY rank
"""


def artist_totals(plays: DataFrame, key: str = "artist_id", weight: str = "weight") -> DataFrame:
    """Sum of weight per artist: (artist_id, count), NULL when every weight is NULL.

    The column is named ``count`` although it is a sum.  Sums are 64-bit.
    """
    return plays.groupBy(key).agg(F.sum(F.col(weight).cast("bigint")).alias("count"))


def artist_listen_totals(
    plays: DataFrame, key: str = "artist_id", weight: str = "weight"
) -> DataFrame:
    """Alias of :func:`artist_totals` under the listening source's own name."""
    return artist_totals(plays, key, weight)


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Publish ``df`` as ``global_temp.<name>`` (replacing it) and run ``query``.

    ``{view}`` in the query stands for the qualified view name.
    """
    df.createOrReplaceGlobalTempView(name)
    return df.sparkSession.sql(query.replace("{view}", f"global_temp.`{name}`"))


def top_artists(plays: DataFrame, n: int = 30, view: str = "listens") -> DataFrame:
    """The n artists with the highest total weight: (artist_id, count, rank).

    One SQL query over a global temporary view; the LIMIT plans as a top-k,
    and the rank window runs over at most n rows.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    return sql_over_view(plays, view, TOP_ARTISTS_QUERY.replace("{n}", str(int(n))))


def read_listens(spark: SparkSession, path: str) -> DataFrame:
    """Listening rows stored as Parquet, read with the declared schema."""
    return spark.read.schema(LISTENS_SCHEMA).parquet(path)


# Header and types of the listening source's tab-separated files.
LISTENS_TSV_SCHEMA = "userID bigint, artistID bigint, weight bigint"


def read_listens_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Listening rows from tab-separated files with a ``userID artistID weight`` header.

    Read with the declared schema in fail-fast mode, so a malformed data line
    fails the job instead of being dropped; an empty weight reads as NULL.
    """
    from loglens.sources.files import read_tsv

    raw = read_tsv(spark, folder, LISTENS_TSV_SCHEMA)
    return raw.select(
        F.col("userID").alias("user_id"),
        F.col("artistID").alias("artist_id"),
        F.col("weight"),
    )
