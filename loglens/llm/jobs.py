"""The corpus operators applied to the tables of a corpus folder.

Each job is a function (spark, table_root) -> DataFrame over every row of its
table.  Tokenizer files come from the folder named in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (
    classifier,
    clustering,
    decontaminate,
    extraction,
    identifiers,
    linededup,
    packing,
    periods,
    quality_rules,
    sharding,
    simhash,
    tokencount,
    warc,
)
from loglens.llm.common import documents
from loglens.session import new_output_folder
from loglens.sources.tables import read_table

SHARDS = 8
CLUSTERS = 8
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages per document: (doc_id, n_words, n_hit, n_items, items_sha256, contaminated)."""
    marked = decontaminate.mark_passages(documents(spark, root), read_table(spark, root, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["first"])
    return marked.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    packed = packing.pack(documents(spark, root), tokenizer_file("word_bpe_49k.json"), keep_ids=False)
    return packed.drop("ids")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars)."""
    pages = extraction.extract_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of near-equal byte size."""
    rows = documents(spark, root).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.shard_by_bytes(rows, ["doc_id"], "size", SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdicts of every document."""
    docs = documents(spark, root)
    model = quality_rules.fit_model(docs, read_table(spark, root, "labels"))
    return quality_rules.judge(docs, model).select("doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "anomaly")


def personal_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Personal identifiers of every document: counts by format, a digest of their spans, and all spans."""
    found = identifiers.find_identifiers(documents(spark, root))

    def count(number: int) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("bigint")

    formats = F.filter("spans", lambda s: s["kind"] < len(identifiers.FORMATS))
    return found.select(
        "doc_id",
        *[count(number).alias(f"n_{kind}") for number, kind in enumerate(identifiers.FORMATS)],
        F.sha2(identifiers.span_text(formats), 256).alias("base_sha256"),
        identifiers.span_text(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(documents(spark, root), shingle=3, max_bits=2)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of every document, learned without the held-out third: (doc_id, held_out, score, predicted)."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "n_chars")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, root, "labels").where(~held_out)
    scored = classifier.score(docs, classifier.fit(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Subword tokens of every document: (doc_id, n_bytes, n_tokens, over_limit)."""
    counted = tokencount.count_tokens(documents(spark, root), tokenizer_file("piece_bpe_32k.model"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, index them, and list what the index holds."""
    path = new_output_folder(spark, "warc")
    warc.write_archive(read_table(spark, root, "pages"), f"{path}/archive")
    warc.write_index(warc.read_captures(spark, f"{path}/archive"), f"{path}/index")
    return warc.read_index(spark, f"{path}/index").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file", "offset", "length"
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the longest, and digests of all runs and of the text without them."""
    found = periods.collapse_repeats(docs)
    longest = F.array_max(
        F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"]))
    )
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many were dropped as repeated elsewhere, and a digest of the text that stays."""
    kept = linededup.drop_repeated_lines(documents(spark, root))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the 64-dimensional embeddings, in whole numbers of 1/1024."""
    kept = clustering.whole_vectors(read_table(spark, root, "embeddings"), 64, 1024)
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return clustering.lloyd(kept, "vec_id", order, CLUSTERS, rounds=10)
