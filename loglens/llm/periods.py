"""Find stretches of a text that repeat themselves back to back, and collapse them.

A run is a stretch of words with a period: each word equals the one a period
further on.  A run with a long period holds, near its beginning, an aligned
block of a power of two words that occurs again exactly one period later.  So
the text's aligned blocks ask where they occur next, in a neighbouring window:
the suffix array lists a block's occurrences, and a wavelet tree over it finds
the first one at or after a place.  The distances are candidate periods.  Where
a block is itself periodic, its occurrences form progressions, and only their
ends, or the places where two of them meet, matter.  Each candidate is then
extended both ways as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import add_columns

#: The shortest stretch, in words, that can count as a run.
SHORTEST = 12
#: Words of the smallest blocks; runs of ``SHORTEST`` words always hold a repeated one.
LEAST_BLOCK = 4
#: Texts are searched together until they hold this many words.
SEARCHED_WORDS = 100_000

RESULT = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


class WaveletTree:
    """A sequence of numbers, split bit by bit, for successor queries over parts of it."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = []
        for bit in reversed(range(self.size.bit_length())):
            ones = (values >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~ones)))))
            values = np.concatenate((values[~ones], values[ones]))

    def successor(self, first: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` at places first..end-1, else the sequence's size."""
        least = np.minimum(least, self.size)
        low, high, rank = first, end, np.zeros_like(first)
        for bit, zeros in self.levels:
            one = (least >> bit) & 1 == 1
            low0, high0 = zeros[low], zeros[high]
            rank = rank + np.where(one, high0 - low0, 0)
            low = np.where(one, zeros[-1] + low - low0, low0)
            high = np.where(one, zeros[-1] + high - high0, high0)
        found = rank < end - first
        low, high, value = first, end, np.zeros_like(first)
        for bit, zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            one = rank >= high0 - low0
            rank = np.where(one, rank - (high0 - low0), rank)
            value = value | (one.astype(np.int64) << bit)
            low = np.where(one, zeros[-1] + low - low0, low0)
            high = np.where(one, zeros[-1] + high - high0, high0)
        return np.where(found, value, self.size)


class Factors:
    """The suffix array of a word sequence, with the rank of every factor of a power of two words.

    ``ranks[k][i]`` is the first place in suffix order of the suffixes that
    begin with the 2**k words at i.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        begins = np.concatenate(([0], np.cumsum(np.bincount(words))[:-1]))
        rank = begins[words]
        self.order = np.argsort(rank, kind="stable")
        self.ranks = [np.append(rank, -1)]
        shared = np.bincount(rank, minlength=n)[rank[self.order]] > 1
        places = np.flatnonzero(shared)
        width = 1
        while len(places):
            # Only suffixes that still tie with others are sorted again, by the words that follow.
            tied = self.order[places]
            follows = np.where(tied + width < n, rank[np.minimum(tied + width, n - 1)] + 1, 0)
            key = rank[tied] * (n + 1) + follows
            sorting = np.argsort(key, kind="stable")
            tied, key = tied[sorting], key[sorting]
            new = np.concatenate(([True], key[1:] != key[:-1], [True]))
            self.order[places] = tied
            rank = rank.copy()
            rank[tied] = places[np.maximum.accumulate(np.where(new[:-1], np.arange(len(places)), 0))]
            places = places[~(new[:-1] & new[1:])]
            width *= 2
            if len(places):
                self.ranks.append(np.append(rank, -1))

    def forward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from i on equal those from j on (i < j)."""
        length = np.zeros_like(i)
        for k in reversed(range(len(self.ranks))):
            rank = self.ranks[k]
            length = length + ((rank[i + length] == rank[j + length]).astype(np.int64) << k)
        return length

    def backward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words just before i equal those just before j (i < j)."""
        length = np.zeros_like(i)
        for k in reversed(range(len(self.ranks))):
            rank, begin = self.ranks[k], i - length - (1 << k)
            same = (begin >= 0) & (rank[np.maximum(begin, 0)] == rank[j - length - (1 << k)])
            length = length + (same.astype(np.int64) << k)
        return length


def _candidates(factors: Factors, tree: WaveletTree, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) pairs from the blocks of 2**k words; every run of a matching period has one."""
    n, size = tree.size, 1 << k
    nearest = 1 if size == LEAST_BLOCK else size * 3 // 2 - 1
    farthest = 3 * size - 2
    counts = np.bincount(factors.ranks[k][:-1], minlength=n)
    at = np.arange(0, n, size // 2)
    at = at[counts[factors.ranks[k][at]] > 1]
    least = at + nearest
    while len(at):
        first = factors.ranks[k][at]
        end = first + counts[first]
        found = tree.successor(first, end, least)
        near = (found < n) & (found <= at + farthest)
        at, first, end, found = at[near], first[near], end[near], found[near]
        following = tree.successor(first, end, found + 1)
        step = following - found
        alone = (following == n) | (step > size // 2)
        yield at[alone], (found - at)[alone]

        # The other blocks have a period themselves, and so a stretch of it around each occurrence.
        place, other, step = at[~alone], found[~alone], step[~alone]
        start1, end1 = place - factors.backward(place, place + step), place + step + factors.forward(place, place + step)
        start2, end2 = other - factors.backward(other, other + step), other + step + factors.forward(other, other + step)
        one = start1 == start2
        yield place[one], step[one]
        for period in (end2 - end1, start2 - start1):
            fits = ~one & (period > 0) & (place + period < n)
            yield place[fits], period[fits]
        last = np.minimum(place + farthest, end2 - size)
        meet = np.flatnonzero(~one & (end1 >= start2))
        times = (last[meet] - other[meet]) // step[meet] + 1
        which = np.repeat(meet, times)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        yield place[which], other[which] + nth * step[which] - place[which]

        least = np.concatenate((found[alone] + 1, end2 - size + 1))
        at = np.concatenate((at[alone], place))


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of word numbers (0, 1, ...), as rows (start, length, period).

    A run's period is its smallest, it has at least ``SHORTEST`` words and two
    periods, and no neighbouring word continues it.  Ordered by start, then
    period.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    if len(words) < SHORTEST:
        return none
    factors = Factors(words)
    if len(factors.ranks) < LEAST_BLOCK.bit_length():
        return none
    tree = WaveletTree(factors.order)
    levels = range(LEAST_BLOCK.bit_length() - 1, len(factors.ranks))
    pairs = [pair for k in levels for pair in _candidates(factors, tree, k)]
    if not pairs:
        return none
    place, period = (np.concatenate(side) for side in zip(*pairs, strict=True))
    start = place - factors.backward(place, place + period)
    length = place + period + factors.forward(place, place + period) - start
    runs = np.stack((start, length, period), axis=1)[length >= np.maximum(SHORTEST, 2 * period)]
    # A multiple of a run's period gives the same stretch again; the smallest period is its own.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    own = np.ones(len(runs), dtype=bool)
    own[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[own]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each word list, all searched at once.

    The lists are numbered with different numbers for each, so that nothing
    repeats from one to the next.
    """
    numbers, used = [], 0
    for words in texts:
        own: dict[bytes, int] = {}
        numbers += [own.setdefault(word, used + len(own)) for word in words]
        used += len(own)
    runs = find_runs(np.array(numbers, dtype=np.int64))
    begins = np.cumsum([0, *map(len, texts)])
    cuts = np.searchsorted(runs[:, 0], begins)
    return [runs[a:b] - (begin, 0, 0) for a, b, begin in zip(cuts, cuts[1:], begins, strict=False)]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The words that no run holds after its first period, joined by one space."""
    if len(runs):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode()


def collapse(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, str]]:
    """(words, runs, text without the repetitions) of each text, in order."""
    group: list[list[bytes]] = []
    held = 0
    for at, text in enumerate(texts, 1):
        group.append((text or "").encode().split())
        held += len(group[-1])
        if held >= SEARCHED_WORDS or at == len(texts):
            for words, runs in zip(group, _joined_runs(group), strict=True):
                yield len(words), runs, _without_repeats(words, runs)
            group, held = [], 0


def collapse_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to every row.

    ``runs`` lists each periodic run as (start, length, period) in words;
    ``collapsed`` is the text's words, joined by one space, with only the first
    period of every run left.  Words are separated by ASCII white space.  A
    null or empty text has no words.  Input columns named like an output are
    replaced; all other columns and repeated rows stay.
    """

    @F.pandas_udf(RESULT)
    def collapsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = list(collapse(list(texts)))
            yield pd.DataFrame(
                {
                    "n_words": [n for n, _, _ in rows],
                    "runs": [[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.tolist()] for _, runs, _ in rows],
                    "collapsed": [text for _, _, text in rows],
                }
            )

    # A filter on the result must not run the function a second time.
    found = add_columns(docs, {"__repeats": collapsed.asNondeterministic()(docs[text_col])})
    names = ("n_words", "runs", "collapsed")
    return add_columns(found, {name: F.col(f"__repeats.{name}") for name in names}).drop("__repeats")
