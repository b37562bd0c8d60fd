"""Where jobs put what they write.

Jobs that write (stored tables, text outputs, streaming checkpoints) place
their files under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own, so nothing on a cluster lands on one machine's disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a new folder is made and set as
    the checkpoint folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="loglens-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    checkpoint_root(spark)


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root for ``parts`` (not created)."""
    return os.path.join(checkpoint_root(spark), "loglens", *parts)


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A path that does not exist yet, for one run of ``job``."""
    return job_folder(spark, job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str, rows_together: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    What follows neither repeats the work nor depends on the executors that
    did it.  The table's true size is then known, so Spark itself decides by
    bytes whether a join may broadcast it.

    Parquet holds at least 100 rows in memory before it looks at their size, and
    a reader takes up to 4,096 of a row group at once.  For rows of megabytes,
    ``rows_together`` limits the rows of a row group, and so both.
    """
    path = new_output_folder(df.sparkSession, job)
    options = {"parquet.block.row.count.limit": rows_together} if rows_together else {}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_key(table_root: str) -> str:
    """A short stable name for a table folder, used to key derived stores."""
    return hashlib.sha1(table_root.rstrip("/").encode("utf-8")).hexdigest()[:16]
