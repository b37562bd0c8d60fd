"""Approximate heavy hitters and distinct counts, from Spark's DataSketches aggregates.

Heavy hitters: every task keeps a frequent-items sketch of its rows and the
sketches are merged, so only sketches are shuffled and the cost does not grow
with the number of distinct keys.  Every key passes through the sketch; one
that tracks ``tracked`` keys is at most about 3.5 / (4/3 tracked) of all rows
off, 0.03 % at the default, and exact while there are fewer keys.

Distinct counts use the HyperLogLog aggregate (``hll_sketch_agg``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.hits import top_k

TRACKED_KEYS = 10_000


def approx_top_k(
    df: DataFrame, key: str, k: int, est_col: str = "est_hits", tracked: int = TRACKED_KEYS
) -> DataFrame:
    """Estimated first k keys by rows: (key, est, rank), ties by key ascending.

    Rows with a NULL key are skipped.
    """
    if tracked < k:
        raise ValueError("the sketch must track at least k keys")
    rows = df.where(F.col(key).isNotNull())
    found = rows.agg(F.expr(f"approx_top_k(`{key}`, {int(k)}, {int(tracked)})").alias("top"))
    estimates = found.select(F.inline("top")).select(
        F.col("item").alias(key), F.col("count").cast("bigint").alias(est_col)
    )
    return top_k(estimates, key, k, est_col)


def approx_distinct(df: DataFrame, cols: dict[str, str], lg_k: int = 16) -> DataFrame:
    """One row of HyperLogLog distinct-count estimates, as doubles.

    ``cols`` maps output names to input columns.  Uses Spark's DataSketches
    HLL aggregate: a sketch of 2^lg_k buckets has a relative standard error
    of about 1.04 / 2^(lg_k/2) (0.4 % at 16), is exact while small, and
    merges cheaply across tasks.
    """
    return df.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double").alias(name)
            for name, c in cols.items()
        ]
    )


def approx_reach(
    df: DataFrame,
    group: str,
    distinct: str,
    est_col: str,
    count_col: str = "hits",
    lg_k: int = 14,
) -> DataFrame:
    """Exact rows and estimated distinct ``distinct`` values per ``group``.

    One HLL sketch per group (relative standard error about 0.8 % at
    lg_k = 14; a sketch stays a short list while its group is small).  The
    estimate is clamped to [1, rows]: a group has at least one row, and never
    more distinct values than rows.
    """
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_col),
        F.hll_sketch_estimate(F.hll_sketch_agg(distinct, lg_k)).alias("__est"),
    )
    return agg.select(
        group,
        count_col,
        F.least(F.greatest(F.col("__est"), F.lit(1)), F.col(count_col))
        .cast("double")
        .alias(est_col),
    )
