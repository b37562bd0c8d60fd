"""Drop lines that repeat from one document to another, by probing arrays of shared lines.

Lines are compared by 128-bit hashes of their trimmed, lower-cased text.  Counting
them finds the lines that several documents hold.  A minimal perfect hash then gives
each of these a slot of its own, in 2 to 4 bits a line, and the slot leads into plain
arrays: a fingerprint to tell other lines apart, the number of blocks of documents
that hold the line, and its first document.  The index is split into shards by hash.

Documents are kept in blocks.  A block asks each shard about its distinct lines at
once, so a line that every document holds is one question per block, and no line is
ever joined with its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import pick
from loglens.session import stored

#: Bytes of text after which a block of documents ends.
BLOCK_BYTES = 4_000_000
#: Blocks that a task reads or writes at once.
BLOCKS_TOGETHER = 2
#: Questions that a shard should answer in one task.
SHARD_QUESTIONS = 2_000_000
#: ASCII white space, which is trimmed from lines.
WHITE = b" \t\n\x0b\x0c\r"
#: Stands for a missing doc_id: it comes after all others.
NO_ID = 2**63 - 1

KEY = np.dtype([("high", "<u8"), ("low", "<u8")])
#: What a block learns about a line: its place among the block's distinct lines, its first document, how many hold it.
FOUND = np.dtype([("at", "<i8"), ("first", "<i8"), ("copies", "<i8")])
BLOCK = pa.schema(
    {"ids": pa.list_(pa.int64()), "texts": pa.list_(pa.string()), "lines": pa.list_(pa.int32()), "keys": pa.binary()}
)


def line_keys(text: str | None, least_chars: int) -> np.ndarray:
    """The hash of each line's key, 0 for lines whose key is shorter than ``least_chars`` code points."""
    found = bytearray()
    for line in (text or "").encode().split(b"\n"):
        key = line.strip(WHITE).lower()
        # A code point takes at most four bytes.
        long = len(key) >= least_chars and (len(key) >= 4 * least_chars or len(key.decode()) >= least_chars)
        found += xxhash.xxh3_128_digest(key) if long else bytes(16)
    return np.frombuffer(found, dtype=KEY)


# ------------------------------------------------------------ perfect hash


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key falls among ``size`` places; every level deals them anew."""
    mixed = keys["low"] ^ (keys["high"] * np.uint64(2 * level + 0x9E3779B97F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct keys: per level, which places one key has to itself.

    Keys that share a place go on to the next level, until none is left.
    """
    levels = []
    while len(keys):
        size = 2 * len(keys) + 6
        place = _places(keys, len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's own slot, from 0 up to the number of hashed keys; other keys get any slot, or -1."""
    found = np.full(len(keys), -1, dtype=np.int64)
    left, before = np.arange(len(keys)), 0
    for level, alone in enumerate(levels):
        place = _places(keys[left], level, len(alone))
        here, rank = alone[place], np.cumsum(alone)
        found[left[here]] = before + rank[place[here]] - 1
        left, before = left[~here], before + int(rank[-1])
    return found


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """The arrays of one shard, from its shared lines."""
    keys = np.empty(len(rows), dtype=KEY)
    for name in KEY.names:
        keys[name] = rows[name].to_numpy(np.int64).view(np.uint64)
    levels = perfect_hash(keys)
    order = np.argsort(slots(levels, keys))
    marks = [len(level).to_bytes(8, "little") + np.packbits(level).tobytes() for level in levels]
    arrays = {"prints": keys["low"], "copies": rows["copies"].to_numpy(np.int64), "firsts": rows["first"].to_numpy(np.int64)}
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "marks": [marks]} | {k: [v[order].tobytes()] for k, v in arrays.items()})


def _probe(index: pd.Series, keys: np.ndarray) -> np.ndarray:
    """What the shard's arrays hold of these lines; entry ``at`` tells which line it is."""
    levels = [np.unpackbits(np.frombuffer(m[8:], np.uint8), count=int.from_bytes(m[:8], "little")) == 1 for m in index["marks"]]
    slot = slots(levels, keys)
    known = np.flatnonzero((slot >= 0) & (np.frombuffer(index["prints"], np.uint64)[slot] == keys["low"]))
    found = np.empty(len(known), dtype=FOUND)
    found["at"] = known
    found["first"] = np.frombuffer(index["firsts"], np.int64)[slot[known]]
    found["copies"] = np.frombuffer(index["copies"], np.int64)[slot[known]]
    return found


# ------------------------------------------------------------ documents


def _blocks(docs: DataFrame, least_chars: int) -> DataFrame:
    """Documents in blocks, one row each: (block, ids, texts, lines, keys)."""

    def packed(ids: list, texts: list, keys: list[np.ndarray]) -> pa.RecordBatch:
        row = [[ids], [texts], [[len(k) for k in keys]], [b"".join(k.tobytes() for k in keys)]]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, BLOCK.types, strict=True)], schema=BLOCK)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, keys, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids.append(NO_ID if doc_id is None else doc_id)
                texts.append(text)
                keys.append(line_keys(text, least_chars))
                held += len(text or "") + keys[-1].nbytes
                if held >= BLOCK_BYTES:
                    yield packed(ids, texts, keys)
                    ids, texts, keys, held = [], [], [], 0
        if ids:
            yield packed(ids, texts, keys)

    rows = docs.mapInArrow(pack, "ids array<bigint>, texts array<string>, lines array<int>, keys binary")
    return stored(rows.withColumn("block", F.monotonically_increasing_id()), "line_blocks", BLOCKS_TOGETHER)


def _distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's distinct lines, with their least and greatest document and how many hold them."""
    for batch in batches:
        for ids, lines, joined in batch.itertuples(index=False):
            keys, owners = np.frombuffer(joined, KEY), np.repeat(ids, lines)
            held = np.flatnonzero(keys["high"] | keys["low"])
            order = held[np.lexsort((owners[held], keys["low"][held], keys["high"][held]))]
            keys, owners = keys[order], owners[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            other = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))[: len(keys)]
            yield pd.DataFrame(
                {
                    "high": keys["high"][first].view(np.int64),
                    "low": keys["low"][first].view(np.int64),
                    "first": owners[first],
                    "last": owners[np.append(first[1:], len(keys))[: len(first)] - 1],
                    "copies": np.add.reduceat(other.astype(np.int64), first) if len(first) else first,
                }
            )


def _build_index(blocks: DataFrame, shards: int) -> DataFrame:
    """The arrays of every shard, over the lines that at least two documents hold."""
    lines = blocks.select("ids", "lines", "keys").mapInPandas(
        _distinct, "high bigint, low bigint, first bigint, last bigint, copies bigint"
    )
    shared = (
        lines.groupBy("high", "low")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("copies").alias("copies"))
        .where("first <> last")
    )
    return (
        shared.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInPandas(_index_shard, "shard int, marks array<binary>, prints binary, copies binary, firsts binary")
    )


def _distinct_keys(joined: bytes) -> np.ndarray:
    """A block's distinct lines, in one order."""
    keys = np.unique(np.frombuffer(joined, KEY))
    return keys[(keys["high"] | keys["low"]) > 0]


def _ask(blocks: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """What the index holds of each block's distinct lines: (block, found)."""

    def questions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, joined in batch.itertuples(index=False):
                keys = _distinct_keys(joined)
                shard = keys["high"].view(np.int64) % shards if len(keys) else np.zeros(0, np.int64)
                places = [np.flatnonzero(shard == s) for s in np.unique(shard)]
                yield pd.DataFrame(
                    {
                        "shard": np.unique(shard).astype(np.int32),
                        "block": block,
                        "places": [at.tobytes() for at in places],
                        "keys": [keys[at].tobytes() for at in places],
                    }
                )

    def answers(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or shard.empty:
            return pd.DataFrame({"block": np.zeros(0, np.int64), "found": np.zeros(0, object)})
        found = _probe(shard.iloc[0], np.frombuffer(b"".join(asked["keys"]), KEY))
        ends = np.cumsum([len(k) // KEY.itemsize for k in asked["keys"]])
        cuts = np.searchsorted(found["at"], ends)
        found["at"] = np.frombuffer(b"".join(asked["places"]), np.int64)[found["at"]]
        return pd.DataFrame({"block": asked["block"], "found": [part.tobytes() for part in np.split(found, cuts[:-1])]})

    asked = blocks.select("block", "keys").mapInPandas(questions, "shard int, block bigint, places binary, keys binary")
    return asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(answers, "block bigint, found binary")


def _without_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of a block with its lines that are first, or only, seen there."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, texts, lines, joined, found = (column[row].as_py() for column in batch.columns)
            keys, distinct = np.frombuffer(joined, KEY), _distinct_keys(joined)
            answers = np.frombuffer(b"".join(found or []), FOUND)
            first = np.full(len(distinct) + 1, NO_ID)
            copies = np.zeros(len(distinct) + 1, np.int64)
            first[answers["at"]], copies[answers["at"]] = answers["first"], answers["copies"]
            place = np.searchsorted(distinct, keys)
            place[(keys["high"] | keys["low"]) == 0] = -1
            dropped = first[place] < np.repeat(np.array(ids, np.int64), lines)
            kept, most = [], []
            for text, end, count in zip(texts, np.cumsum(lines), lines, strict=True):
                out = dropped[end - count : end]
                most.append(int(copies[place[end - count : end][out]].max(initial=0)))
                split = (text or "").split("\n")
                kept.append("\n".join(split[at] for at in np.flatnonzero(~out)) if out.any() else text or "")
            n_dropped = np.add.reduceat(dropped.astype(np.int64), np.cumsum([0, *lines[:-1]]))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(ids, pa.int64()), "kept_text": kept, "n_lines": pa.array(lines, pa.int64()), "n_dropped": n_dropped, "most_copies": pa.array(most, pa.int64())}
            )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 10) -> DataFrame:
    """Each document without the lines that an earlier one holds: (doc_id, kept_text, n_lines, n_dropped, most_copies).

    Lines end at line feeds and are compared without white space at their ends
    and without regard to the case of A-Z.  One of at least ``least_chars`` code
    points stays only in the document with the least id that holds it, there as
    often as it occurs.  ``most_copies`` tells in how many documents the most
    common dropped line was found.

    A null or empty text is one empty line.  Rows with the same id are one
    document as to where a line is first, and each is returned.  A missing id
    comes after all others.  Ids are whole numbers; other columns are left out.
    """
    blocks = _blocks(pick(docs, doc_id=id_col, text=text_col).select(F.col("doc_id").cast("bigint"), "text"), least_chars)
    total = blocks.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    shards = 1 + total // KEY.itemsize // SHARD_QUESTIONS
    index = stored(_build_index(blocks, shards), "line_index", 1)
    answers = _ask(blocks, index, shards).groupBy("block").agg(F.collect_list("found").alias("found"))
    cleaned = (
        blocks.join(stored(answers, "line_answers", BLOCKS_TOGETHER), "block", "left")
        .select("ids", "texts", "lines", "keys", "found")
        .mapInArrow(_without_shared, "doc_id bigint, kept_text string, n_lines bigint, n_dropped bigint, most_copies bigint")
    )
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
