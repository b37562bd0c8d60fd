"""Word and character n-gram frequencies over text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import patterns


def words(line: str | Column = "line") -> Column:
    """The white-space separated words of a line, as an array (may hold '')."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, patterns.WORD_SEPARATORS)


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each word over all lines: (word, count).

    Words are maximal runs of characters other than space, tab, newline,
    carriage return and form feed; case and every other character count.
    Map tasks pre-aggregate, so frequent words cost one row per task in the
    shuffle.
    """
    return (
        lines.select(F.explode(words(line)).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def char_ngrams(line: Column, n: int) -> Column:
    """Overlapping n-code-point grams of ``line`` after deleting ASCII white space.

    One regex pass per line: a lookahead captures the next n code points at
    every position, and the trailing ``.`` steps one code point on, so an
    emoji is never split.  Lines shorter than n give an empty array.
    """
    stripped = F.regexp_replace(line, patterns.NGRAM_WHITESPACE, "")
    return F.regexp_extract_all(stripped, F.lit(f"(?s)(?=(.{{{n}}})).") , F.lit(1))


def char_ngram_counts(lines: DataFrame, n: int, line: str = "line") -> DataFrame:
    """Occurrences of each character n-gram over all lines: (ngram, count).

    Grams cross words but never lines.  ``n`` below 1 raises ``ValueError``.
    """
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    return (
        lines.select(F.explode(char_ngrams(F.col(line), n)).alias("ngram"))
        .groupBy("ngram")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_weights(lines: DataFrame, document: str, line: str = "line") -> DataFrame:
    """How characteristic each word is of each document: (document, word, count, documents, weight).

    ``documents`` is the number of documents with the word, and ``weight`` is
    count x ln(all documents / documents), 0 for a word that all hold.
    Documents without words count among all.
    """
    found = (
        lines.select(document, F.explode(words(line)).alias("word"))
        .where(F.col("word") != "")
        .groupBy(document, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    total = lines.agg(F.count_distinct(document).alias("total"))
    weight = F.col("count") * F.ln(F.col("total") / F.col("documents"))
    return (
        found.join(spread, "word")
        .join(F.broadcast(total))
        .select(document, "word", "count", "documents", weight.alias("weight"))
    )
