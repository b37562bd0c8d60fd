"""Cluster wide vectors with Lloyd's method, split by columns as well as by rows.

Vectors are stored in chunks, and each chunk in blocks of columns.  A task works on
one block against the same columns of the centroids and gives exact partial
distances; added up over the blocks of a chunk, they show each vector's nearest
centroid.  Each block then sums its own columns per cluster, which moves its slice
of the centroids.  So no task needs whole vectors or whole centroids, and the blocks
stay where they are: the stored table is bucketed, and only distances and cluster
numbers travel.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import new_output_folder, stored

#: Columns of a block.
BLOCK_COLUMNS = 32
#: Vectors of a chunk.
CHUNK_VECTORS = 4096
#: Vectors whose blocks one task reads, about 60 MB a block.
BUCKET_VECTORS = 500_000


def whole_vectors(table: DataFrame, size: int, scale: int, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector has ``size`` finite components, each turned into floor(scale * x), as ``vector``.

    Rows with another number of components, or with one missing, are left out.
    """
    found = F.col(vector_col)
    finite = F.forall(found, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform(found, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return table.where((F.size(found) == size) & finite).withColumn("vector", whole)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of vectors (id, vector), a row per block of columns; the first block carries the ids."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for begin in range(0, batch.num_rows, CHUNK_VECTORS):
            part = batch.slice(begin, CHUNK_VECTORS)
            values = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
            most = min(math.isqrt(2**61 // values.shape[1]), 2**31 - 1)
            if values.max() > most or values.min() < -most:
                raise ValueError(f"a component is beyond {most}, and squared distances would not fit 64 bits")
            firsts = range(0, values.shape[1], BLOCK_COLUMNS)
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0))
            columns = {
                "block": pa.array(range(len(firsts)), pa.int32()),
                "chunk": pa.array([chunk] * len(firsts), pa.int64()),
                "ids": pa.concat_arrays([ids, pa.nulls(len(firsts) - 1, ids.type)]),
                "components": pa.array([values[:, at : at + BLOCK_COLUMNS].ravel() for at in firsts], pa.list_(pa.int32())),
            }
            yield pa.RecordBatch.from_pydict(columns)
            chunk += 1


def _assign(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The nearest centroid and squared distance of every vector: (chunk, clusters, distances)."""
    clusters = len(centroids)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = []
            for block, components in zip(batch["block"], batch["components"], strict=True):
                own = centroids[:, block * BLOCK_COLUMNS : (block + 1) * BLOCK_COLUMNS]
                x = components.astype(np.int64).reshape(-1, own.shape[1])
                sums.append(((x * x).sum(axis=1)[:, None] - 2 * (x @ own.T) + (own * own).sum(axis=1)).ravel())
            yield pd.DataFrame({"chunk": batch["chunk"], "partial": sums})

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack(rows["partial"]), axis=0).reshape(-1, clusters)
        cluster = total.argmin(axis=1)
        distance = total[np.arange(len(total)), cluster]
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "clusters": [cluster], "distances": [distance]})

    partials = blocks.select("block", "chunk", "components").mapInPandas(partial, "chunk bigint, partial array<bigint>")
    assigned = partials.groupBy("chunk").applyInPandas(nearest, "chunk bigint, clusters array<int>, distances array<bigint>")
    return stored(assigned, "vector_clusters")


def _moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids, each non-empty one moved to the floored mean of its vectors."""
    clusters, size = centroids.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, components, cluster in batch.itertuples(index=False):
                x = components.astype(np.int64).reshape(len(cluster), -1)
                count = np.bincount(cluster, minlength=clusters)
                total = np.stack([x[cluster == c].sum(axis=0) for c in range(clusters)])
                yield pd.DataFrame(
                    {
                        "cluster": np.repeat(np.arange(clusters), x.shape[1]),
                        "column": np.tile(block * BLOCK_COLUMNS + np.arange(x.shape[1]), clusters),
                        "total": total.ravel(),
                        "count": np.repeat(count, x.shape[1]),
                    }
                )

    each = F.explode(F.sequence(F.lit(0), F.lit((size - 1) // BLOCK_COLUMNS)))
    told = assigned.select(each.alias("block"), "chunk", "clusters")
    moved = (
        blocks.join(told, ["block", "chunk"])
        .select("block", "components", "clusters")
        .mapInPandas(sums, "cluster int, column int, total bigint, count bigint")
        .groupBy("cluster", "column")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("count").cast("decimal(38,0)").alias("n"))
        .where("n > 0")
        .selectExpr("cluster", "column", "(total - pmod(total, n)) div n AS mean")
    )
    after = centroids.copy()
    for cluster, column, mean in moved.collect():
        after[cluster, column] = mean
    return after


def lloyd(vectors: DataFrame, id_col: str, order: Column, clusters: int, rounds: int) -> DataFrame:
    """Cluster whole-number vectors, starting from the first ones by ``order``.

    ``vectors`` has ids of any type and ``vector``, arrays of one length.  In each round every
    vector joins the nearest centroid (the lower number on a tie), and each
    centroid with vectors moves to their mean, rounded down; afterwards the
    vectors are assigned once more.  Returns one row per vector: (id_col,
    cluster, distance, cluster_inertia, inertia, centroid_sha256), where
    distances are squared, inertia is their sum over the cluster and over all,
    and the digest is of the centroid's components joined by commas.

    All arithmetic is exact; components too large for that raise an error.
    Repeated and missing ids are vectors like any other, but those whose
    ``order`` is missing start a centroid last.  With fewer vectors than
    ``clusters`` there are fewer clusters; an empty table gives no row.  Only the
    centroids, clusters x components numbers, pass through the driver.
    """
    spark = vectors.sparkSession
    starts = vectors.select(order.alias("place"), "vector").orderBy(F.col("place").asc_nulls_last(), "vector").limit(clusters)
    centroids = np.array([row["vector"] for row in starts.collect()], dtype=np.int64)
    id_type = vectors.schema[id_col].dataType.simpleString()
    result = f"`{id_col}` {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], result)

    buckets = max(spark.sparkContext.defaultParallelism, vectors.count() // BUCKET_VECTORS)
    table = f"vector_blocks_{uuid.uuid4().hex}"
    (
        vectors.select(id_col, "vector")
        .mapInArrow(_cut, f"block int, chunk bigint, ids array<{id_type}>, components array<int>")
        .repartition(buckets, "block", "chunk")
        .write.bucketBy(buckets, "block", "chunk")
        .sortBy("block", "chunk")
        .option("path", new_output_folder(spark, "vector_blocks"))
        .saveAsTable(table)
    )
    try:
        blocks = spark.table(table)
        for _ in range(rounds):
            centroids = _moved(blocks, _assign(blocks, centroids), centroids)
        assigned = (
            blocks.where("block = 0")
            .join(_assign(blocks, centroids), "chunk")
            .select(F.inline(F.arrays_zip("ids", "clusters", "distances")).alias(id_col, "cluster", "distance"))
        )
        assigned = stored(assigned, "clustered_vectors")
    finally:
        spark.sql(f"DROP TABLE {table}")

    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()]
    summary = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(id_col, "cluster", "distance", *summary.columns[1:])
