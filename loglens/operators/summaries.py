"""Daily summaries that can be combined for any period without rereading the log.

Each summary is a sketch stored as one value per key and day: of response sizes for
quantiles, of clients for audiences.  Longer periods merge the stored sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.traffic import accepted, readable_group, with_utc_time

#: Sizes that a quantile sketch keeps; the rank error stays well under 0.5 %.
QUANTILE_ITEMS = 2000
#: Log2 of the clients that an audience sketch keeps; smaller audiences are counted exactly.
AUDIENCE_BITS = 16


def daily_sizes(lines: DataFrame) -> DataFrame:
    """Response sizes per URL and UTC day: (url, day, sized, sizes), with a sketch in ``sizes``."""
    rows = with_utc_time(accepted(lines, time=4, url=6, size=9))
    size = F.nullif(F.col("size"), F.lit("-")).cast("bigint")
    return (
        rows.select("url", F.to_date("utc").alias("day"), size.alias("size"))
        .groupBy("url", "day")
        .agg(F.count("size").alias("sized"), F.kll_sketch_agg_bigint("size", F.lit(QUANTILE_ITEMS)).alias("sizes"))
        .where(readable_group("day", "sized"))
    )


def size_quantiles(daily: DataFrame) -> DataFrame:
    """Median and 95th percentile per URL and day, and over all days where ``day`` is NULL.

    Reads only the summaries of :func:`daily_sizes`.
    """
    whole = daily.groupBy("url").agg(
        F.lit(None).cast("date").alias("day"),
        F.sum("sized").alias("sized"),
        F.kll_merge_agg_bigint("sizes", F.lit(QUANTILE_ITEMS)).alias("sizes"),
    )
    return daily.unionByName(whole).select(
        "url",
        "day",
        "sized",
        F.kll_sketch_get_quantile_bigint("sizes", F.lit(0.5)).alias("median"),
        F.kll_sketch_get_quantile_bigint("sizes", F.lit(0.95)).alias("p95"),
    )


def daily_audiences(lines: DataFrame) -> DataFrame:
    """Clients per site section and UTC day: (section, day, hits, clients), with a sketch in ``clients``.

    A section is the start of the URL before its second slash or its query.
    """
    rows = with_utc_time(accepted(lines, ip=1, time=4, url=6))
    return (
        rows.select(F.regexp_extract("url", r"^\S[^/?]*", 0).alias("section"), F.to_date("utc").alias("day"), "ip")
        .groupBy("section", "day")
        .agg(F.count("ip").alias("hits"), F.theta_sketch_agg("ip", AUDIENCE_BITS).alias("clients"))
        .where(readable_group("day"))
    )


def audience_overlap(daily: DataFrame) -> DataFrame:
    """Clients that every two sections share: (section_a, section_b, clients_a, clients_b, shared).

    Reads only the summaries of :func:`daily_audiences`.  A site has few
    sections, and the result has a row for every two of them, also where they
    share nobody.
    """
    whole = daily.groupBy("section").agg(F.theta_union_agg("clients", AUDIENCE_BITS).alias("clients"))
    a, b = (whole.toDF(f"section_{side}", f"sketch_{side}") for side in "ab")
    return a.join(b, F.col("section_a") < F.col("section_b")).select(
        "section_a",
        "section_b",
        F.theta_sketch_estimate("sketch_a").cast("double").alias("clients_a"),
        F.theta_sketch_estimate("sketch_b").cast("double").alias("clients_b"),
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).cast("double").alias("shared"),
    )
