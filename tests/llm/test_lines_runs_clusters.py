"""Line dedup, periodic runs and clustering against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens.llm import clustering, linededup, periods

DOCS = "doc_id bigint, text string, lines string, keys int, n_words int, kept_text string"


def made_up_texts() -> list[str | None]:
    """Odd texts, and texts of a few invented words that often repeat themselves."""
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \n\t", "one", "a " * 60, "a b " * 9_000, "x" * 40_000, "\x85 \x85", "q w e\n" * 7]
    for _ in range(120):
        words: list[str] = []
        while len(words) < rng.choice([20, 90, 250]):
            if words and rng.random() < 0.5:
                period = rng.randrange(1, min(len(words), 50) + 1)
                words += (words[-period:] * rng.randrange(1, 6))[: rng.randrange(1, 120)]
            else:
                words += rng.choices(["ba", "Do", "fé", "ΟΣ", "🙂"][: rng.randrange(1, 6)], k=rng.randrange(1, 15))
        texts.append("".join(word + rng.choice(["  ", "\n", " ", "\t"]) for word in words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(at, text, "other", 1, 1, "other") for at, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, *rows[20:25], (None, rows[30][1], "no id", 1, 1, "")], DOCS).repartition(5)


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), by trying each period at each word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)]
        at = 0
        while at < len(same):
            start = at
            while at < len(same) and same[at]:
                at += 1
            length = at - start + period
            if at > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_plain_search(spark, docs):
    short = docs.where("coalesce(length(text), 0) < 5000")
    for row in periods.collapse_repeats(short).collect():
        words = (row["text"] or "").encode().split()
        runs = plain_runs(words)
        repeated = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["n_words"] == len(words)
        assert row["collapsed"] == b" ".join(w for at, w in enumerate(words) if at not in repeated).decode()
        assert row["keys"] == 1


def test_long_periodic_text_collapses(spark, docs):
    row = periods.collapse_repeats(docs.where("doc_id = 5")).first()
    assert ([tuple(run) for run in row["runs"]], row["collapsed"]) == ([(0, 18_000, 2)], "a b")
    assert periods.collapse_repeats(docs.limit(0)).count() == 0


def test_random_numbers_match_plain_search():
    rng = random.Random(2)
    for _ in range(1500):
        words: list[int] = []
        while len(words) < rng.choice([12, 40, 150]):
            period = rng.randrange(1, len(words) + 2)
            words += (words[-period:] or [0]) * rng.randrange(1, 5) if rng.random() < 0.6 else [rng.randrange(3)]
        numbers = {word: at for at, word in enumerate(dict.fromkeys(words))}
        runs = periods.find_runs(np.array([numbers[word] for word in words], dtype=np.int64))
        assert [tuple(run) for run in runs.tolist()] == plain_runs(words)


def test_blocks_of_documents_are_read_a_few_at_a_time(spark, docs, monkeypatch):
    monkeypatch.setattr(linededup, "BLOCK_BYTES", 1)
    blocks = linededup._blocks(docs.select("doc_id", "text"), 10)
    files = [pq.ParquetFile(unquote(urlparse(file).path)).metadata for file in blocks.inputFiles()]
    assert max(file.num_rows for file in files) > linededup.BLOCKS_TOGETHER
    for file in files:
        assert all(file.row_group(at).num_rows <= linededup.BLOCKS_TOGETHER for at in range(file.num_row_groups))


@pytest.mark.parametrize("block_bytes, shard_questions", [(4_000_000, 2_000_000), (3_000, 40)])
def test_repeated_lines_match_plain_search(spark, docs, monkeypatch, block_bytes, shard_questions):
    monkeypatch.setattr(linededup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(linededup, "SHARD_QUESTIONS", shard_questions)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lined = docs.select(F.col("doc_id"), F.regexp_replace("text", "  ", "\n").alias("text"), "kept_text", "keys")
    rows = [(math.inf if row["doc_id"] is None else row["doc_id"], row["text"] or "") for row in lined.collect()]

    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(lower)

    holders: dict[str, set] = {}
    for doc_id, text in rows:
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    want = []
    for doc_id, text in rows:
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == doc_id]
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = linededup.drop_repeated_lines(lined).collect()
    assert sum(row[3] for row in want) > 20
    assert sorted((math.inf if row[0] is None else row[0], *row[1:4]) for row in got) == sorted(want)
    assert linededup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_every_hashed_key_has_its_own_slot():
    keys = np.frombuffer(np.random.default_rng(1).bytes(16 * 20_000), linededup.KEY)
    levels = linededup.perfect_hash(keys)
    assert sorted(linededup.slots(levels, keys)) == list(range(len(keys)))


def plain_lloyd(vectors: list[tuple[int, list[int]]], order, clusters: int, rounds: int) -> list[tuple]:
    centroids = [vector for _, vector in sorted(vectors, key=lambda row: (order(row[0]), row[1]))[:clusters]]

    def assign() -> list[tuple]:
        away = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in vectors]
        return [(i, d.index(min(d)), min(d), v) for (i, v), d in zip(vectors, away, strict=True)]

    for _ in range(rounds):
        assigned = assign()
        for c in range(len(centroids)):
            if own := [v for _, cluster, _, v in assigned if cluster == c]:
                centroids[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    assigned = assign()
    inertia = [sum(d for _, cluster, d, _ in assigned if cluster == c) for c in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i or -1, c, d, inertia[c], sum(inertia), digest[c]) for i, c, d, _ in assigned)


@pytest.mark.parametrize("clusters", [4, 60])
def test_clusters_match_plain_method(spark, clusters):
    rng = random.Random(7)
    rows = [(at, [rng.uniform(-3, 3) for _ in range(40)], 5) for at in range(1, 50)]
    rows += [*rows[:3], (None, rows[4][1], 5)]
    odd = [(90, None, 5), (91, [1.0], 5), (92, [None] * 40, 5), (93, [math.nan] * 40, 5), (94, [math.inf] * 40, 5)]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>, cluster int").repartition(3)
    vectors = clustering.whole_vectors(table, 40, 100)
    got = clustering.lloyd(vectors, "vec_id", -F.col("vec_id"), clusters, rounds=3)
    whole = [(i, [math.floor(100.0 * x) for x in v]) for i, v, _ in rows]
    want = plain_lloyd(whole, lambda i: math.inf if i is None else -i, clusters, 3)
    assert sorted((row[0] or -1, *row[1:]) for row in got.collect()) == want
    assert clustering.lloyd(vectors.limit(0), "vec_id", F.col("vec_id"), clusters, 3).count() == 0


def test_components_too_large_for_exact_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [2.0**40, 1.0])], "vec_id bigint, embedding array<double>")
    with pytest.raises(Exception, match="would not fit 64 bits"):
        clustering.lloyd(clustering.whole_vectors(table, 2, 1), "vec_id", F.col("vec_id"), 1, 1).collect()
