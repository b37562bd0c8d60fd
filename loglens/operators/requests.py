"""From raw log lines to typed, numbered request rows.

The accept rule is the anchored Common Log Format pattern in
``loglens.functions.patterns``.  Parsing is a projection (no shuffle);
numbering in file order is the only step that moves data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.accesslog import fields_of_match, is_access_line, request_match
from loglens.session import stored

#: Line numbers of a file that are counted together.
BLOCK_LINES = 10_000
#: Lines that one task numbers and parses, about 300 MB of log.
LINES_PER_TASK = 2_000_000

REQUEST_COLUMNS = [
    "id",
    "log_file",
    "line_no",
    "ip",
    "identity",
    "username",
    "time",
    "method",
    "url",
    "protocol",
    "status",
    "size",
]

REQUEST_SCHEMA = (
    "id bigint, log_file string, line_no bigint, ip string, identity string, "
    "username string, time string, method string, url string, protocol string, "
    "status int, size bigint"
)


def split_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rows of ``lines``; together they hold every row once."""
    ok = is_access_line("line")
    return lines.where(ok), lines.where(~ok)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed request columns for every accepted line; other input columns pass through.

    Rejected lines are dropped here; :func:`split_malformed` returns them.
    """
    keep = [c for c in lines.columns if c != "line"]
    return _with_fields(lines.where(is_access_line("line")), *keep)


def _with_fields(accepted: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the typed request columns of accepted lines.

    The match passes a generator, so Spark makes it once a row; in a plain
    projection it makes it again for the columns that may be NULL.
    """
    matched = accepted.select(*keep, F.inline(F.array(F.struct(request_match("line").alias("__match")))))
    return matched.select(*keep, *fields_of_match("__match"))


def _block_starts(accepted: DataFrame, files: DataFrame | None) -> DataFrame:
    """How many accepted lines come before each block of a file: (log_file, __block, __n, __before).

    Files follow each other by arrival, then name; one that is not listed in
    ``files`` comes last.  The only global order is over one row per file.
    """
    blocks = accepted.groupBy("log_file", "__block").agg(F.count(F.lit(1)).alias("__n"))
    per_file = blocks.groupBy("log_file").agg(F.sum("__n").alias("__rows"))
    order = [F.col("log_file")]
    if files is not None:
        per_file = per_file.join(files.select("log_file", "arrived_at"), "log_file", "left")
        order = [F.col("arrived_at").asc_nulls_last(), *order]
    earlier_files = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = (
        Window.partitionBy("log_file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = per_file.select(
        "log_file", F.coalesce(F.sum("__rows").over(earlier_files), F.lit(0)).alias("__file_start")
    )
    in_file = F.coalesce(F.sum("__n").over(earlier_blocks), F.lit(0))
    return (
        blocks.withColumn("__in_file", in_file)
        .join(starts, "log_file")
        .select("log_file", "__block", "__n", (F.col("__file_start") + F.col("__in_file")).alias("__before"))
    )


def number_lines(accepted: DataFrame, files: DataFrame | None, start: int = 1) -> DataFrame:
    """Add ``id``: start, start+1, ... in file order, without gaps.

    Lines are counted per block of ``BLOCK_LINES`` line numbers, so a file of
    any size spreads over many tasks.  The counts, one small row per block,
    say where each block begins; a line's id is that plus its place in its
    block.  The same input always gives the same ids, so nothing of the log
    itself is stored on the way and a lost executor renumbers nothing.  Each
    task gets a run of blocks that follow each other, and the number of tasks
    grows with the log.  Copies of a line take adjacent ids.
    """
    spark = accepted.sparkSession
    blocked = accepted.withColumn("__block", F.floor(F.col("line_no") / BLOCK_LINES))
    starts = stored(_block_starts(blocked, files), "request_blocks")
    total = starts.agg(F.sum("__n")).first()[0] or 1
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // LINES_PER_TASK))
    task = F.floor(F.col("__before") * tasks / total).cast("int")
    place = F.row_number().over(Window.partitionBy("__task", "__before").orderBy("line_no", "line"))
    return (
        blocked.join(starts, ["log_file", "__block"])
        .withColumn("__task", task)
        .repartitionById(tasks, "__task")
        .withColumn("id", F.lit(start - 1).cast("bigint") + F.col("__before") + place)
        .drop("__block", "__n", "__before", "__task")
    )


def parsed_requests(lines: DataFrame, files: DataFrame | None = None, start: int = 1) -> DataFrame:
    """The request table: accepted lines, typed and numbered in file order.

    ``files`` lists (log_file, arrived_at), once per file; without it files
    follow each other by name.  Lines are numbered before they are parsed, so
    the nine-field parse runs once per line.
    """
    numbered = number_lines(lines.where(is_access_line("line")), files, start)
    return _with_fields(numbered, "id", "log_file", "line_no")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every row that does not fit the format, with its file, number and text."""
    return lines.where(~is_access_line("line")).select("log_file", "line_no", "line")
