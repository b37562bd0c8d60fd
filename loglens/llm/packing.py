"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents of equal length are interchangeable, so the packing problem is the
count of pieces per length: at most one number per token of a sequence, however
large the corpus.  A grouping genetic algorithm solves that problem.  Its genes
are whole bins (which lengths share a sequence, and how often):

* crossover takes the well-filled bins of one parent, adds those of the other
  for which pieces remain, and best-fits the displaced pieces into new bins;
* islands, one Spark task each, evolve populations of their own; between epochs
  the best plan of every island migrates to all.

The plan then tells each piece its sequence from its rank among the pieces of
its length, so no task ever holds more than a slice of the documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import pick
from loglens.llm.wordtokens import word_tokenizer
from loglens.session import stored

SEQUENCE = 2048
END_OF_TEXT = 0

ISLANDS = 6
EPOCHS = 3
POPULATION = 6
GENERATIONS = 8
#: Texts whose pieces a task holds at once.
TEXTS_AT_ONCE = 200
#: Pieces of one length that one task ranks, about.
RANK_ROWS = 500_000

#: A plan: bins as (lengths from long to short, how many sequences hold them).
Plan = list[tuple[tuple[int, ...], int]]


def fill(left: np.ndarray, size: int, random: np.random.Generator | None = None) -> Plan:
    """Best-fit the pieces counted in ``left`` (by length) into bins; empties ``left``.

    Each bin starts with the longest piece and takes, again and again, the one
    that fits its gap best.  The same bin is used as often as pieces allow, so
    the work depends on the number of lengths, not of pieces.  With ``random``
    the second piece is drawn instead, for variety.
    """
    plan: Plan = []
    # best[g]: the longest length up to g that still has pieces.
    lengths = np.arange(size + 1)
    best = np.maximum.accumulate(np.where(left > 0, lengths, 0)).tolist()
    counts = left.tolist()

    def longest(gap: int) -> int:
        found = best[gap]
        while found and not counts[found]:
            best[found] = best[found - 1]
            found = best[found]
        best[gap] = found
        return found

    while first := longest(size):
        used = Counter([first])
        counts[first] -= 1
        gap = size - first
        if random is not None and gap and (second := longest(int(random.integers(gap)) + 1)):
            used[second] += 1
            counts[second] -= 1
            gap -= second
        while gap and (item := longest(gap)):
            used[item] += 1
            counts[item] -= 1
            gap -= item
        more = min(counts[item] // n for item, n in used.items())
        for item, n in used.items():
            counts[item] -= more * n
        plan.append((tuple(sorted(used.elements(), reverse=True)), more + 1))
    left[:] = 0
    return plan


def bins(plan: Plan) -> int:
    return sum(times for _, times in plan)


def crossover(one: Plan, other: Plan, counts: np.ndarray, size: int, random: np.random.Generator) -> Plan:
    """A plan from the well-filled bins of ``one``, what fits of ``other``, and new bins."""
    left = counts.copy()
    child: Counter[tuple[int, ...]] = Counter()
    least = size - int(random.integers(1, 5))
    for donor, floor in ((one, least), (other, size)):
        for at in random.permutation(len(donor)):
            lengths, times = donor[at]
            if sum(lengths) < floor or donor is one and random.random() < 0.1:
                continue
            # Bins whose pieces are placed already would be duplicates.
            need = Counter(lengths)
            times = min(times, *(int(left[item]) // n for item, n in need.items()))
            if times:
                child[lengths] += times
                for item, n in need.items():
                    left[item] -= times * n
    for lengths, times in fill(left, size, random if random.random() < 0.5 else None):
        child[lengths] += times
    return list(child.items())


def evolve(population: list[Plan], counts: np.ndarray, size: int, seed: int) -> list[Plan]:
    """Some generations on one island; the best plans, best first."""
    random = np.random.default_rng(seed)
    target = -(-int(counts @ np.arange(size + 1)) // size)
    while len(population) < POPULATION:
        population = [*population, fill(counts.copy(), size, random if population else None)]
    for _ in range(GENERATIONS):
        population = sorted(population, key=bins)
        if bins(population[0]) <= target:
            break
        one, other = random.choice(min(4, len(population)), 2, replace=False)
        population = [*population[: POPULATION - 1], crossover(population[one], population[other], counts, size, random)]
    return sorted(population, key=bins)


def plan_bins(spark: SparkSession, counts: np.ndarray, size: int = SEQUENCE) -> Plan:
    """The best plan that the islands find for pieces counted by length."""
    target = -(-int(counts @ np.arange(size + 1)) // size)
    elites: list[Plan] = [fill(counts.copy(), size)]
    for epoch in range(EPOCHS):
        if bins(elites[0]) <= target:
            break

        def island(batches: Iterator[pd.DataFrame], epoch=epoch, elites=elites) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for number in batch["id"]:
                    best = evolve(list(elites), counts, size, seed=epoch * ISLANDS + int(number))[0]
                    yield pd.DataFrame({"lengths": [list(b) for b, _ in best], "times": [n for _, n in best]}).assign(island=number)

        rows = (
            spark.range(0, ISLANDS, 1, ISLANDS)
            .mapInPandas(island, "lengths array<int>, times bigint, island bigint")
            .toPandas()
        )
        arrived = [
            [(tuple(map(int, b)), int(n)) for b, n in zip(part["lengths"], part["times"], strict=True)]
            for _, part in rows.groupby("island")
        ]
        elites = sorted([elites[0], *arrived], key=bins)[:POPULATION]
    return elites[0]


@dataclass(frozen=True)
class Slots:
    """Where the pieces of each length go, in the order of their ranks."""

    #: Per length: first rank, first sequence, place in the sequence, of each run of slots.
    runs: dict[int, np.ndarray]

    @classmethod
    def of(cls, plan: Plan) -> Slots:
        runs: dict[int, list[tuple[int, int, int]]] = {}
        ranks: Counter[int] = Counter()
        sequence = 0
        for lengths, times in plan:
            offset = 0
            for length in lengths:
                runs.setdefault(length, []).append((ranks[length], sequence, offset))
                ranks[length] += times
                offset += length
            sequence += times
        return cls({length: np.array(rows, dtype=np.int64) for length, rows in runs.items()})

    def place(self, length: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the pieces of one length with these ranks."""
        runs = self.runs[length]
        at = np.searchsorted(runs[:, 0], ranks, side="right") - 1
        return runs[at, 1] + ranks - runs[at, 0], runs[at, 2]


def cut_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE, keep_ids: bool = True) -> DataFrame:
    """Tokenize (id, text) rows and cut them: (id, piece, start, length, ids_crc32, ids), a row per piece.

    A document is its token ids and a closing 0.  Only one longer than ``size``
    is cut.  ``ids`` is null unless asked for, which saves moving them.
    """

    id_col = docs.columns[0]
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        closing = END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(begin, TEXTS_AT_ONCE)
                owners, starts, parts = [], [], []
                for row, text in enumerate(some.column(1)):
                    ids = tokenizer.encode(text.as_py() or "") + closing
                    for at in range(0, len(ids), 4 * size):
                        owners.append(row)
                        starts.append(at // 4)
                        parts.append(ids[at : at + 4 * size])
                start = np.array(starts, dtype=np.int64)
                length = np.array([len(part) // 4 for part in parts], dtype=np.int64)
                if keep_ids:
                    ends = pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32())
                    token_ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(parts), "<i4")))
                else:
                    token_ids = pa.nulls(len(parts), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(pa.array(owners)),
                        pa.array((start // size).astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array([zlib.crc32(part) for part in parts], pa.int64()),
                        token_ids,
                    ],
                    names=[id_col, "piece", "start", "length", "ids_crc32", "ids"],
                )

    return docs.mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack every row of ``docs``; one row per piece.

    Returns (id, piece, start, length, ids_crc32, ids, sequence_id, offset).  A
    null or empty text is one token, the closing 0.  Repeated rows are packed
    as often as they occur, ids may be null, and other columns are ignored.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    narrow = pick(docs, **{id_col: id_col, "text": text_col})
    pieces = stored(
        cut_pieces(narrow, tokenizer_path, size, keep_ids).withColumn("row", F.monotonically_increasing_id()),
        "packing_pieces",
    )
    counted = pieces.groupBy("length").count().toPandas()
    counts = np.zeros(size + 1, dtype=np.int64)
    counts[counted["length"].to_numpy(dtype=np.int64)] = counted["count"]
    slots = Slots.of(plan_bins(spark, counts, size))

    # Ranks within a length, counted in groups that no common length can fill.
    groups = int(counts.max()) // RANK_ROWS + 8
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        grouped.groupBy("length", "group")
        .count()
        .select("length", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    position = F.row_number().over(Window.partitionBy("length", "group").orderBy("row")) - 1
    ranked = grouped.withColumn("position", position).join(before, ["length", "group"])

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), dtype=np.int64)
        for length, rows in ranks.groupby(lengths.to_numpy()).indices.items():
            out[rows, 0], out[rows, 1] = slots.place(int(length), ranks.to_numpy()[rows])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("place", place("length", F.col("before") + F.col("position"))).select(
        id_col, "piece", "start", "length", "ids_crc32", "ids", "place.sequence_id", "place.offset"
    )
