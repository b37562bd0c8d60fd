"""Word and character n-gram jobs over the text archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import hits, text
from loglens.session import job_folder, new_output_folder, source_key
from loglens.sources import tables
from loglens.sources.files import read_counts, write_counts

NGRAM_N = 2
TOP_WORDS_K = 50


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every text line, written as ``word<TAB>count`` text and read back."""
    counts = text.word_counts(tables.text_lines(spark, root))
    folder = new_output_folder(spark, "word_frequencies")
    write_counts(counts, folder, "word", "count")
    return read_counts(spark, folder, "word", "count")


def char_ngram_frequencies(spark: SparkSession, root: str, n: int = NGRAM_N) -> DataFrame:
    """Character n-gram counts over every text line, written as text and read back.

    The report folder is fixed per table folder and n, and each run replaces it.
    """
    counts = text.char_ngram_counts(tables.text_lines(spark, root), n)
    folder = job_folder(spark, "char_ngram_frequencies", f"{source_key(root)}-n{n}")
    write_counts(counts, folder, "ngram", "count", mode="overwrite")
    return read_counts(spark, folder, "ngram", "count")


def top_words(spark: SparkSession, root: str, k: int = TOP_WORDS_K) -> DataFrame:
    """The k most frequent words: (word, count, rank)."""
    return hits.top_k(text.word_counts(tables.text_lines(spark, root)), "word", k, "count")


def document_word_weights(spark: SparkSession, root: str) -> DataFrame:
    """How characteristic each word is of each text document, as a keyword index."""
    return text.word_weights(tables.text_lines(spark, root), "text_file")


# ------------------------------------------------------------ result SQL
# What each job returns, in SQL over a view ``text_lines``.

WORD_FREQUENCIES_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split_regex(line, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""

CHAR_NGRAM_FREQUENCIES_SQL = rf"""
WITH s AS (SELECT regexp_replace(line, '[ \t\n\x0B\f\r]+', '', 'g') AS t FROM text_lines)
SELECT substring(t, i, {NGRAM_N}) AS ngram, count(*) AS count
FROM s, range(1, length(t) - {NGRAM_N} + 2) AS r(i)
GROUP BY 1"""

TOP_WORDS_SQL = f"""
SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
FROM ({WORD_FREQUENCIES_SQL}) ORDER BY rank LIMIT {TOP_WORDS_K}"""

DOCUMENT_WORD_WEIGHTS_SQL = r"""
WITH w AS (SELECT text_file, unnest(string_split_regex(line, '[ \t\n\r\f]+')) AS word FROM text_lines),
     c AS (SELECT text_file, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL),
     d AS (SELECT word, count(*) AS documents FROM c GROUP BY word)
SELECT text_file, word, count, documents,
       count * ln((SELECT count(DISTINCT text_file) FROM text_lines) / documents) AS weight
FROM c JOIN d USING (word)"""
