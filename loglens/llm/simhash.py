"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint takes each bit by majority over the hashes of a text's
word shingles, so similar texts get fingerprints that differ in few bits.  To
find fingerprints within two bits without comparing all of them:

* the fingerprint is cut into three segments.  Two differing bits leave at
  least one segment untouched, and no segment gets more than two of them;
* the perfect binary Golay code turns a segment into one or six codeword
  numbers such that segments within two bits share at least one number;
* a key joins one segment as it is with the numbers of the next.  Linked
  fingerprints share a key, and few others do;
* fingerprints that share a key are verified exactly: two fingerprints are
  within two bits just when some value lies within one bit of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import pick
from loglens.llm.components import stars
from loglens.session import stored

HASH_SEED = 42
#: Shingles hashed and counted at a time, which bounds memory for very long texts.
BLOCK = 100_000
#: First bit and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the (23, 12) Golay code.
GOLAY_POLYNOMIAL = 0b101011100011


def fingerprint(text: str | None, shingle: int) -> int:
    """The unsigned SimHash of a text; 0 for one without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text of fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    total = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, total, BLOCK):
        to = min(at + BLOCK, total)
        spans = zip(starts[at:to].tolist(), ends[at + width - 1 : to + width - 1].tolist(), strict=True)
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a bigint holding the 64 bits."""

    @F.pandas_udf("bigint")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
            yield pd.Series(values.view(np.int64))

    return simhash(text)


def golay_errors() -> np.ndarray:
    """For each of the 2,048 syndromes, the error patterns of weight at most four.

    Each syndrome has either one pattern of weight at most two, repeated here
    to fill its row, or one of weight three and five of weight four.
    """
    single = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY_POLYNOMIAL << (high - 11)
        single.append(rest)
    found: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            found.setdefault(syndrome, []).append(sum(1 << bit for bit in bits))
    return np.array([(found[s] * 6)[:6] for s in range(2048)], dtype=np.int64)


def golay_numbers(segments: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """The numbers of the codewords near each 23-bit segment, six to a row."""
    syndromes = segments.copy()
    for high in range(22, 10, -1):
        syndromes ^= (syndromes >> high & 1) * (GOLAY_POLYNOMIAL << (high - 11))
    return (segments[:, None] ^ errors[syndromes]) >> 11


def fuzzy_keys(fingerprints: Column) -> Column:
    """The keys of a fingerprint (bigint): any two within two bits share one."""
    errors = golay_errors()

    @F.pandas_udf("array<bigint>")
    def keys(values: pd.Series) -> pd.Series:
        bits = values.to_numpy(dtype=np.int64).view(np.uint64)
        parts = [(bits >> np.uint64(s) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in SEGMENTS]
        numbers = [golay_numbers(part, errors) for part in parts]
        rows = [
            (np.int64(at) << 34 | parts[at] << 12)[:, None] | numbers[(at + 1) % 3]
            for at in range(3)
        ]
        return pd.Series([np.unique(row) for row in np.hstack(rows)])

    return keys(fingerprints)


def _balls(max_bits: int) -> Column:
    """Values that two distinct fingerprints share just when they are within ``max_bits``."""
    if max_bits == 1:
        return F.expr("transform(sequence(0, 63), i -> struct(i AS bit, fp & ~shiftleft(1L, i) AS value))")
    return F.expr(
        "transform(sequence(-1, 63), i -> struct(0 AS bit, IF(i < 0, fp, fp ^ shiftleft(1L, i)) AS value))"
    )


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct ``fp`` values within ``max_bits`` of each other.

    Not every pair is listed, but every pair is connected through listed links,
    each of which is itself within ``max_bits``.  A ball around a value holds
    at most 65 fingerprints, which bounds the lists below whatever the corpus.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keys = stored(prints.select("fp", F.explode(fuzzy_keys(F.col("fp"))).alias("key")), "simhash_keys")
    shared = keys.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    candidates = keys.join(shared, "key", "left_semi").select("fp").distinct()
    balls = (
        candidates.select("fp", F.explode(_balls(max_bits)).alias("ball"))
        .groupBy("ball")
        .agg(F.collect_set("fp").alias("members"))
        .where(F.size("members") > 1)
    )
    return balls.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the least
    id reachable over links of at most ``max_bits`` differing bits.  Null and
    empty texts have fingerprint 0 and link like others.  Repeated rows stay,
    a null id gets its group's component, and other columns are ignored.
    """
    narrow = pick(docs, **{id_col: id_col, "text": text_col})
    prints = stored(narrow.select(id_col, fingerprint_column(F.col("text"), shingle).alias("fp")), "simhash")
    first = stored(prints.groupBy("fp").agg(F.min(id_col).alias("first")), "simhash_distinct")
    roots = stars(linked_fingerprints(first, max_bits))
    rooted = first.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(components, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
