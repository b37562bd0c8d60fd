"""Text and TSV files: reading lines with their positions, writing count outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.session import stored


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder: (line).  Blank and repeated lines stay."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def with_line_positions(raw: DataFrame, path: str = "path", block: str = "block") -> DataFrame:
    """Add ``line_no``, each line's 1-based position in its file, to freshly read text.

    ``raw`` must come straight from a text scan (no shuffle in between) with
    ``_metadata.file_path`` as ``path`` and ``_metadata.file_block_start`` as
    ``block``.  Each split is read by one task, in order, so a row's place
    inside its split is its rank by ``monotonically_increasing_id``; a table
    with one row per split (bounded by the number of splits) turns
    split-local places into file positions.
    """
    tagged = raw.withColumn("__pos", F.monotonically_increasing_id())
    blocks = tagged.groupBy(path, block).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")
    )
    per_file = Window.partitionBy(path).orderBy(block).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        path,
        block,
        "__first",
        F.coalesce(F.sum("__n").over(per_file), F.lit(0)).alias("__before"),
    )
    joined = tagged.join(stored(offsets, "split_offsets"), [path, block])
    return joined.withColumn(
        "line_no", F.col("__before") + F.col("__pos") - F.col("__first") + 1
    ).drop("__pos", "__first", "__before")


def read_lines_with_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file under ``folder`` with their file and 1-based position.

    Returns (file, line_no, line), ``file`` relative to ``folder``.  Large
    files are read as several splits in parallel (see
    :func:`with_line_positions`).  The text reader ends a line at ``\\n``,
    ``\\r`` or ``\\r\\n``.
    """
    base = folder.rstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(base)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
        )
    )
    return with_line_positions(raw).select(
        relative_path(spark, base, F.col("path")).alias("file"), "line_no", "line"
    )


def relative_path(spark: SparkSession, folder: str, file_path: Column) -> Column:
    """A file's path relative to ``folder``, from Spark's ``_metadata.file_path``.

    That metadata is a percent-encoded URI: the folder's own encoded path is
    cut off the front and the rest decoded ('+' is kept as is).
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/"))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(jvm_path).toUri().getRawPath().rstrip("/") + "/"
    encoded = F.substr(file_path, F.instr(file_path, prefix) + F.lit(len(prefix)))
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def read_tsv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Tab-separated files with a header line.

    With a schema, columns are typed as declared and malformed data lines
    fail the read (``FAILFAST``) rather than vanish; without one, types are
    inferred, which costs an extra pass over the data.  An empty field reads
    as NULL.
    """
    reader = spark.read.option("sep", "\t").option("header", True).option("mode", "FAILFAST")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def count_lines(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """``key<TAB>count`` text of each row; a NULL count is written as ``null``."""
    return counts.select(
        F.concat_ws(
            "\t",
            F.col(key).cast("string"),
            F.coalesce(F.col(count_col).cast("string"), F.lit("null")),
        ).alias("value")
    )


def write_counts(
    counts: DataFrame, path: str, key: str, count_col: str, mode: str = "errorifexists"
) -> None:
    """Write ``key<TAB>count`` lines, no header, sorted by key, as text files.

    The sort is a distributed range sort: part files follow each other in key
    order and each is sorted.  The text writer (not CSV) keeps keys such as
    ``/old"`` byte for byte.  ``errorifexists`` refuses an existing folder;
    ``overwrite`` replaces it.
    """
    count_lines(counts.orderBy(F.col(key).asc()), key, count_col).write.mode(mode).text(path)


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Raw access-log text files as (log_file, line_no, line).

    ``log_file`` is the file's path relative to ``folder``; ``line_no`` its
    1-based line position.  Blank and repeated lines are kept untrimmed.
    """
    return read_lines_with_positions(spark, folder).withColumnRenamed("file", "log_file")


def read_counts(
    spark: SparkSession, path: str, key: str, count_col: str, key_type: str = "string"
) -> DataFrame:
    """Read ``key<TAB>count`` text written by :func:`write_counts`.

    The count is whatever follows the last tab, so this is exact for keys
    that hold no tab or line break (words, n-grams).
    """
    # Neither . nor $ may stop at a Unicode line separator inside a key.
    parts = r"(?s)^(.*)\t(-?[0-9]+|null)\z"
    raw = spark.read.text(path)
    return raw.select(
        F.regexp_extract("value", parts, 1).cast(key_type).alias(key),
        F.nullif(F.regexp_extract("value", parts, 2), F.lit("null")).cast("bigint").alias(count_col),
    )
