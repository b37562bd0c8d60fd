"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import read_table


def pick(df: DataFrame, **wanted: str) -> DataFrame:
    """Select columns by exact name as ``output_name="input name"``.

    Columns are found by position, so a frame that also holds names differing
    only in case (``text`` and ``Text``) causes no ambiguity.
    """
    positions = {}
    for at, name in enumerate(df.columns):
        positions.setdefault(name, at)
    numbered = df.toDF(*[f"c{at}" for at in range(len(df.columns))])
    return numbered.select(*[F.col(f"c{positions[name]}").alias(out) for out, name in wanted.items()])


def add_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``withColumns``, replacing input columns whose name an output takes."""
    taken = {name.lower() for name in columns}
    clashing = [c for c in df.columns if c.lower() in taken]
    return df.drop(*clashing).withColumns(columns) if clashing else df.withColumns(columns)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus: (doc_id, text) of every row."""
    return read_table(spark, root, "documents").select("doc_id", "text")
