"""Contiguous shards of near-equal byte size from global prefix sums.

Rows are range-partitioned on their order.  Each partition's total size, one
number per partition, gives the bytes before it; a running sum inside the
partition gives the bytes before each row.  Cutting that global scale at equal
targets puts rows into shards that follow each other.  Only DataFrame
operations are used, and no task sees more than a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import add_columns
from loglens.session import stored


def shard_by_bytes(rows: DataFrame, order_by: list[str], size_col: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    A row goes where the middle of its bytes falls, so no shard is further from
    the target than one row's size.  Sizes must not be negative; a null size
    counts as 0.  Rows equal in ``order_by`` follow each other in any order,
    and a group of any size may be cut.  Fewer bytes than shards leave some
    shards empty.  Input columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # The scan position splits a group of equal rows over several ranges.
    placed = stored(
        rows.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(*order_by, "__tie")
        .withColumn("__part", F.spark_partition_id()),
        "sharding",
    )
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("bigint")
    totals = placed.groupBy("__part").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "__part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("__bytes"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("__rows"),
        F.sum("bytes").over(Window.partitionBy(F.lit(0))).alias("__total"),
    )
    here = Window.partitionBy("__part").orderBy(*order_by, "__tie").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("__bytes") + F.sum(size).over(here) - size
    scaled = (2 * start + size).cast("decimal(38,0)") * shards / F.greatest(2 * F.col("__total"), F.lit(1))
    cut = (
        placed.join(F.broadcast(before), "__part")
        .withColumn("__row", F.col("__rows") + F.row_number().over(here.rowsBetween(Window.unboundedPreceding, 0)) - 1)
        .withColumn("__shard", F.least(F.floor(scaled), F.lit(shards - 1)).cast("int"))
    )
    first = cut.groupBy("__shard").agg(F.min("__row").alias("__first"))
    numbered = cut.join(F.broadcast(first), "__shard")
    result = add_columns(numbered, {"shard": F.col("__shard"), "slot": F.col("__row") - F.col("__first")})
    return result.drop(*[c for c in result.columns if c.startswith("__")])


def write_shards(rows: DataFrame, order_by: list[str], size_col: str, shards: int, path: str) -> None:
    """Write ``rows`` as Parquet to the new folder ``path``, with a subfolder for each shard."""
    placed = shard_by_bytes(rows, order_by, size_col, shards)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
