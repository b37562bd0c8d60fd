"""Quality rules: fixed limits on text statistics, then an isolation forest on them.

Each document gets a few rule statistics.  Fixed limits reject the plainly
broken ones.  For the rest an isolation forest measures how unusual the
statistics are together: random splits separate an odd document after few
steps, so a short mean path means an anomaly.  Where to cut is not guessed but
calibrated on labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import add_columns, pick

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Labelled documents used for fitting and calibrating, at most.
MAX_LABELLED = 20_000
TREES = 200
TREE_ROWS = 256
#: Badly labelled rows that trees see, as a share of the good ones.
BAD_SHARE = 0.05
#: Share of well-labelled documents that the cut may reject, at most.
MAX_GOOD_REJECTED = 0.002


def _repeated_words(words: list[bytes]) -> int:
    """Words inside any window of five that occurs twice or more in the text."""
    windows = list(zip(*(words[at:] for at in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The rule statistics of one text, in the order of ``STATISTICS``.

    Words are runs of anything but ASCII white space; a null text has none.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def base_failed(stats: np.ndarray) -> np.ndarray:
    """Whether the fixed limits reject each row of statistics."""
    return (stats[:, 0] < MIN_WORDS) | (100 * stats[:, 4] > MAX_REPEATED_PERCENT * stats[:, 0])


def features(stats: np.ndarray) -> np.ndarray:
    """Statistics as logarithms of their rates per word.

    Rates do not depend on how long a text is, and on a logarithmic scale a
    random split parts none from some as easily as some from many.
    """
    return np.log(stats[:, 1:] / np.maximum(stats[:, :1], 1) + 0.01)


def _mean_path(rows: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of ``rows`` rows."""
    rows = np.asarray(rows, dtype=float)
    many = np.maximum(rows, 2)
    return np.where(rows > 1, 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many, 0.0)


@dataclass(frozen=True)
class IsolationForest:
    """Random trees as arrays: per tree and node, the split and the children or the path length."""

    column: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    path: np.ndarray
    depth: int
    expected: float

    @classmethod
    def fit(
        cls, rows: np.ndarray, weights: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7
    ) -> IsolationForest:
        """Grow random trees; a column is split on in proportion to its weight."""
        random = np.random.default_rng(seed)
        size = min(tree_rows, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (depth + 1)
        column = np.zeros((trees, nodes), dtype=np.int64)
        cut = np.full((trees, nodes), np.inf)
        below = np.zeros((trees, nodes), dtype=np.int64)
        path = np.zeros((trees, nodes))
        for tree in range(trees):
            free = 1
            waiting = [(0, rows[random.choice(len(rows), size, replace=False)], 0)]
            while waiting:
                node, part, level = waiting.pop()
                low, high = part.min(axis=0), part.max(axis=0)
                chances = np.where(high > low, weights, 0.0)
                if level == depth or not chances.any():
                    below[tree, node] = node
                    path[tree, node] = level + _mean_path(len(part))
                    continue
                at = random.choice(len(chances), p=chances / chances.sum())
                value = random.uniform(low[at], high[at])
                column[tree, node], cut[tree, node], below[tree, node] = at, value, free
                right = part[:, at] > value
                waiting += [(free, part[~right], level + 1), (free + 1, part[right], level + 1)]
                free += 2
        return cls(column, cut, below, path, depth, float(_mean_path(size)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores in (0, 1]: 1 for a path of no length, 0.5 for the expected one."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for column, cut, below, path in zip(self.column, self.cut, self.below, self.path, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = below[node] + (rows[every, column[node]] > cut[node])
            total += path[node]
        return 2.0 ** (-total / len(self.path) / max(self.expected, 1e-9))


def separation(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """How well each column alone tells the labels apart, from 0 (chance) to 1.

    Columns far behind the best get 0 and are not split on: a rare statistic
    that labels do not mind, such as one repeated line, is no anomaly.
    """
    ranks = pd.DataFrame(rows).rank().to_numpy()
    ones, zeros = good.sum(), (~good).sum()
    area = (ranks[good].sum(axis=0) - ones * (ones + 1) / 2) / (ones * zeros)
    apart = (2 * area - 1) ** 2
    apart[apart < 0.1 * apart.max()] = 0.0
    return apart if apart.any() else np.ones(rows.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A forest and the score above which a document counts as an anomaly."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(cls, stats: np.ndarray, good: np.ndarray) -> QualityModel | None:
        """Fit on labelled rows that pass the fixed limits; None without both labels.

        The threshold is the one that best separates the labels among those
        that reject no more than ``MAX_GOOD_REJECTED`` of the good rows.
        """
        passing = ~base_failed(stats)
        stats, good = stats[passing], good[passing]
        if not good.any() or good.all():
            return None
        rows = features(stats)
        # Only what is rare stands alone, so few of the bad rows shape the trees.
        bad = np.flatnonzero(~good)
        few = np.random.default_rng(7).permutation(bad)[: max(1, int(BAD_SHARE * good.sum()))]
        forest = IsolationForest.fit(np.concatenate([rows[good], rows[few]]), separation(rows, good))
        scores = forest.score(rows)
        cuts = np.unique(scores)
        kept_good = np.searchsorted(np.sort(scores[good]), cuts, side="right") / good.sum()
        caught = 1 - np.searchsorted(np.sort(scores[~good]), cuts, side="right") / (~good).sum()
        value = np.where(kept_good >= 1 - MAX_GOOD_REJECTED, caught + kept_good, -1.0)
        best = int(value.argmax())
        above = cuts[best + 1] if best + 1 < len(cuts) else cuts[best]
        return cls(forest, float((cuts[best] + above) / 2))


def fit_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel | None:
    """Fit on at most ``max_labelled`` documents with a quality label of 0 or 1.

    They are those with the smallest hashes of their ids, so the choice is the
    same on every run.  Only their statistics reach the driver.
    """
    chosen = (
        pick(labels, doc_id="doc_id", quality="quality")
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
    )
    rows = (
        pick(docs, doc_id="doc_id", text="text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", _measured(F.col("text"), None).alias("m"))
        # A repeated doc_id counts once, so labels bound what reaches the driver.
        .groupBy("doc_id", "quality")
        .agg(F.min("m").alias("m"))
        .select("quality", *[f"m.{name}" for name in STATISTICS])
        .toPandas()
    )
    if rows.empty:
        return None
    rows = rows.sort_values(list(rows.columns))
    return QualityModel.fit(rows[list(STATISTICS)].to_numpy(), rows["quality"].to_numpy() == 1)


def _measured(text: Column, model: QualityModel | None) -> Column:
    """A struct of the statistics and both verdicts."""
    counts = ", ".join(f"{name}: bigint" for name in STATISTICS)

    @F.pandas_udf(f"struct<{counts}, base_failed: boolean, kept: boolean, anomaly: double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            stats = np.array([statistics(t) for t in texts], dtype=np.int64).reshape(-1, len(STATISTICS))
            failed = base_failed(stats)
            scores = model.forest.score(features(stats)) if model else np.zeros(len(stats))
            normal = scores <= model.threshold if model else np.ones(len(stats), dtype=bool)
            yield pd.DataFrame(dict(zip(STATISTICS, stats.T, strict=True))).assign(
                base_failed=failed, kept=~failed & normal, anomaly=scores
            )

    # A filter on the verdict must not run the function a second time.
    return measure.asNondeterministic()(text)


def judge(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """Add the statistics, ``base_failed``, ``kept`` and ``anomaly`` to every row.

    A null or empty text fails the fixed limits.  Without a model only those
    limits decide.  Input columns named like an output are replaced; all other
    columns and repeated rows stay.
    """
    fields = [*STATISTICS, "base_failed", "kept", "anomaly"]
    judged = add_columns(docs, {"__rules": _measured(docs[text_col], model)})
    return add_columns(judged, {name: F.col(f"__rules.{name}") for name in fields}).drop("__rules")
