"""Find benchmark passages in documents by winnowed fingerprints.

A passage is any run of ``WINDOW`` words of a benchmark item (all of an item
that has fewer).  From every ``SPAN`` consecutive hashes of ``GRAM`` words the
smallest is kept on both sides.  Any passage both texts share holds one full
span, so they have a kept fingerprint in common: none is missed.  Around each
common fingerprint the hit is extended to the whole passages that hold it, and
those are compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import add_columns, pick
from loglens.session import stored

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1
#: Runs of digits, ASCII letters and everything beyond ASCII, in lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPANS = "array<struct<first: bigint, end: bigint>>"
#: Benchmark words searched for in one pass over the documents, at most.
MAX_PASS_WORDS = 2_000_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def _gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, given the words' own hashes."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for at in range(1, width):
        total = total * MULTIPLIER + words[at : at + count]
    return total ^ (total >> np.uint64(29))


def winnow(hashes: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest hash of every ``span`` in a row, the last of equals."""
    if len(hashes) < span:
        return np.zeros(0, dtype=np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, span)[:, ::-1]
    return np.unique(np.arange(len(runs)) + span - 1 - runs.argmin(axis=1))


class PassageIndex:
    """The passages of some benchmark items, ready to be found in documents.

    Built where it is used: the hashes of words are those of one process.
    """

    def __init__(self, items: list[tuple[str, list[str]]]):
        self.items = items
        prints: list[np.ndarray] = []
        #: Passage hash to the places (item, first word) where it occurs, by passage length.
        self.passages: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for at, (_, words) in enumerate(items):
            width = min(WINDOW, len(words))
            if not width:
                continue
            hashes = self.hashes(words)
            for start, value in enumerate(_gram_hashes(hashes, width).tolist()):
                self.passages[width][value].append((at, start))
            if width == WINDOW:
                grams = _gram_hashes(hashes, GRAM)
                prints.append(grams[winnow(grams, SPAN)])
        self.prints = np.unique(np.concatenate(prints)) if prints else np.zeros(0, dtype=np.uint64)
        self.short = {
            width: np.array(sorted(places), dtype=np.uint64)
            for width, places in self.passages.items()
            if width < WINDOW
        }

    @staticmethod
    def hashes(words: list[str]) -> np.ndarray:
        return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)

    @staticmethod
    def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
        if not len(known) or not len(values):
            return np.zeros(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        return np.flatnonzero(known[at] == values)

    def find(self, words: list[str]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a benchmark passage, and the items whose passages occur."""
        hit = np.zeros(len(words), dtype=bool)
        found: set[str] = set()
        hashes = self.hashes(words)
        starts: list[tuple[int, int]] = []
        if len(words) >= WINDOW:
            grams = _gram_hashes(hashes, GRAM)
            kept = winnow(grams, SPAN)
            common = kept[self._among(grams[kept], self.prints)]
            around = np.unique((common[:, None] - np.arange(SPAN)).ravel())
            starts += [(s, WINDOW) for s in around.tolist() if 0 <= s <= len(words) - WINDOW]
        for width, known in self.short.items():
            starts += [(s, width) for s in self._among(_gram_hashes(hashes, width), known).tolist()]
        if not starts:
            return hit, found
        passage_hashes = {width: _gram_hashes(hashes, width) for width in {w for _, w in starts}}
        for start, width in starts:
            places = self.passages[width].get(int(passage_hashes[width][start]), ())
            passage = words[start : start + width]
            for item, at in places:
                if self.items[item][1][at : at + width] == passage:
                    hit[start : start + width] = True
                    found.add(self.items[item][0])
        return hit, found


def _passes(benchmark: DataFrame, max_words: int) -> Iterator[list[tuple[str, list[str]]]]:
    """The items in lists of at most ``max_words`` words, or of one longer item."""
    part: list[tuple[str, list[str]]] = []
    size = 0
    for item, text in pick(benchmark, item_id="item_id", text="text").distinct().toLocalIterator():
        words = words_of(text)
        if part and size + len(words) > max_words:
            yield part
            part, size = [], 0
        part.append(("" if item is None else str(item), words))
        size += len(words)
    yield part


def _search(sent: Broadcast) -> Callable[..., Column]:
    """A function of (text, hit_spans, items) that adds what the sent items give."""

    @F.pandas_udf(f"struct<n_words: bigint, hit_spans: {SPANS}, items: array<string>>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = PassageIndex(sent.value)
        for texts, spans, items in batches:
            rows = []
            for text, before, named in zip(texts, spans, items, strict=True):
                words = words_of(text)
                hit, found = index.find(words)
                for span in before:
                    hit[span["first"] : span["end"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).reshape(-1, 2)
                ranges = [{"first": first, "end": end} for first, end in edges.tolist()]
                rows.append((len(words), ranges, sorted(found.union(named))))
            yield pd.DataFrame(rows, columns=["n_words", "hit_spans", "items"])

    # A filter on the hits must not run the function a second time.
    return search.asNondeterministic()


def mark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", max_pass_words: int = MAX_PASS_WORDS
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``items`` to every document.

    ``hit_spans`` lists the word ranges (first, end) covered by benchmark
    passages; ``items`` the ids of the items they come from, as sorted strings.
    A null text has no words; items without words match nothing, and a null
    item id reads as the empty string.  A benchmark of more than
    ``max_pass_words`` words takes several passes, with the same result.
    Input columns named like an output are replaced; other columns stay.
    """
    spark = docs.sparkSession
    marked = add_columns(
        docs,
        {
            "n_words": F.lit(0).cast("bigint"),
            "hit_spans": F.array().cast(SPANS),
            "items": F.array().cast("array<string>"),
        },
    )
    for at, part in enumerate(_passes(benchmark, max_pass_words)):
        if at:
            marked = stored(marked, "decontamination")
        sent = spark.sparkContext.broadcast(part)
        result = _search(sent)(marked[text_col], marked["hit_spans"], marked["items"])
        marked = marked.withColumn("__found", result)
        marked = marked.withColumns({c: F.col(f"__found.{c}") for c in ("n_words", "hit_spans", "items")})
        marked = marked.drop("__found")
    return marked
