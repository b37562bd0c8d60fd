"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` reads ``documents`` from the folder and passes it through
``STAGES``.  Every stage gets all that the one before it kept, as a table written
in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontaminate, identifiers, packing, quality_rules, simhash
from loglens.llm.jobs import tokenizer_file
from loglens.session import stored
from loglens.sources.tables import read_table


def wrapped(docs: DataFrame) -> DataFrame:
    """Each document as one struct ``doc``, so that no column of its own meets one that a stage adds."""
    return docs.select(F.struct("*").alias("doc"))


def numbered(docs: DataFrame) -> DataFrame:
    """Wrapped documents with a ``number`` that tells repeated doc_ids apart.

    The numbers are written with the rows: a second scan may be split
    differently, and would then number them differently.
    """
    return stored(wrapped(docs).withColumn("number", F.monotonically_increasing_id()), "numbered_documents")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, those without words among them."""
    model = quality_rules.fit_model(docs, read_table(spark, folder, "labels"))
    return quality_rules.judge(wrapped(docs), model, text_col="doc.text").where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least doc_id of every group of near duplicates.

    One of several rows with that doc_id stays; null and empty texts form one
    group.
    """
    rows = numbered(docs)
    keyed = rows.select(F.struct("doc.doc_id", "number").alias("key"), "doc.text")
    groups = simhash.near_duplicates(keyed, id_col="key", shingle=3, max_bits=2)
    first = groups.where("key = component_id").select("key.number")
    return rows.join(first, "number", "left_semi").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    marked = decontaminate.mark_passages(wrapped(docs), read_table(spark, folder, "benchmark"), text_col="doc.text")
    return marked.where(F.size("hit_spans") == 0).select("doc.*")


def redact_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal identifiers by their kind, and bring n_chars up to date.

    Texts without identifiers stay as they are, null ones too.
    """
    rows = numbered(docs)
    texts = rows.select("number", "doc.text")
    found = identifiers.find_identifiers(texts, id_col="number").where(F.size("spans") > 0)
    joined = rows.join(stored(found, "identifier_spans"), "number", "left")
    text = F.col("doc.text")
    redacted = joined.withColumn(
        "redacted", F.when(F.col("spans").isNotNull(), identifiers.redact(text, F.col("spans"))).otherwise(text)
    )
    changed = {"text": F.col("redacted")}
    if "n_chars" in docs.columns:
        length = F.when(F.col("spans").isNotNull(), F.length("redacted")).otherwise(F.col("doc.n_chars"))
        changed["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return redacted.select([changed.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, one row per piece with its token ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("identifiers", redact_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
