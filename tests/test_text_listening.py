"""Character n-grams, word counts and the artist ranking on small inputs."""

from __future__ import annotations

import pytest

from loglens.operators import listening, text


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def counts(df, key):
    return {r[key]: r["count"] for r in df.collect()}


def test_ngrams_of_helloworld(spark):
    df = lines(spark, ["Helloworld", ""])
    one = counts(text.char_ngram_counts(df, 1), "ngram")
    assert one["l"] == 3 and one["o"] == 2 and one["H"] == 1
    two = counts(text.char_ngram_counts(df, 2), "ngram")
    assert set(two) == {"He", "el", "ll", "lo", "ow", "wo", "or", "rl", "ld"}
    assert counts(text.char_ngram_counts(df, 10), "ngram") == {"Helloworld": 1}
    assert text.char_ngram_counts(df, 11).count() == 0
    with pytest.raises(ValueError):
        text.char_ngram_counts(df, 0)


def test_ngrams_cross_words_not_lines_and_keep_emoji(spark):
    assert counts(text.char_ngram_counts(lines(spark, ["a b\tc"]), 2), "ngram") == {"ab": 1, "bc": 1}
    assert counts(text.char_ngram_counts(lines(spark, ["ab", "cd"]), 2), "ngram") == {"ab": 1, "cd": 1}
    assert counts(text.char_ngram_counts(lines(spark, ["aaaa"]), 2), "ngram") == {"aa": 3}
    emoji = counts(text.char_ngram_counts(lines(spark, ["a\U0001F600bc"]), 2), "ngram")
    assert emoji == {"a\U0001F600": 1, "\U0001F600b": 1, "bc": 1}
    # Vertical tab is deleted; a no-break space stays.
    kept = counts(text.char_ngram_counts(lines(spark, ["a\x0bb c"]), 2), "ngram")
    assert kept == {"ab": 1, "b ": 1, " c": 1}


def test_ngram_total_law(spark):
    values = ["Helloworld", "", "  x  ", "ab cd ef", "\U0001F600\U0001F600\U0001F600"]
    got = sum(counts(text.char_ngram_counts(lines(spark, values), 2), "ngram").values())
    import re

    want = sum(max(0, len(re.sub(r"[ \t\n\x0b\f\r]+", "", v)) - 1) for v in values)
    assert got == want


def test_word_counts_case_and_separators(spark):
    df = lines(spark, ["hello world hadoop mapreduce", "Hadoop in Docker for Mini project 1", "", " \t ", "a\x0bb c d"])
    got = counts(text.word_counts(df), "word")
    assert got["hadoop"] == 1 and got["Hadoop"] == 1
    assert "" not in got
    assert got["a\x0bb"] == 1 and got["c d"] == 1
    assert sum(got.values()) == 13


def test_artist_ranking(spark):
    plays = spark.createDataFrame(
        [(1, 51, 100), (2, 51, 50), (1, 52, 150), (3, 53, 2000000000), (4, 53, 2000000000), (5, 54, None)],
        listening.LISTENS_SCHEMA,
    )
    got = [(r["artist_id"], r["count"], r["rank"]) for r in listening.top_artists(plays, 30).collect()]
    assert got == [(53, 4000000000, 1), (51, 150, 2), (52, 150, 3), (54, None, 4)]
    again = listening.top_artists(plays, 2).collect()
    assert [r["artist_id"] for r in again] == [53, 51]
