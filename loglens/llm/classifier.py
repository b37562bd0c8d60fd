"""Score text quality with a factorization machine.

Every document is a sparse vector of hashed words, structure statistics and
metadata.  The machine weighs each feature and, through a short vector per
feature, each pair of features; the pairs are summed in time linear in the
features as half the square of sums less the sum of squares.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import add_columns, pick

HASHED_WORDS = 1 << 10
FACTORS = 4
#: Labelled documents to learn from, at most.
MAX_LABELLED = 10_000

SYMBOLS = "#*$%&|<>!{}"


def _columns(docs: DataFrame, text_col: str) -> DataFrame:
    """Add the words and the numeric features of every text."""
    text = F.coalesce(docs[text_col], F.lit(""))
    declared = F.col("n_chars") if "n_chars" in docs.columns else F.lit(None)
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda word: word != "")
    with_words = docs.withColumn("__text", text).withColumn("__words", words)
    count = F.greatest(F.size("__words"), F.lit(1))
    length = F.greatest(F.length("__text"), F.lit(1))

    def share(part: Column) -> Column:
        return F.least(part.cast("double"), F.lit(1.0))

    statistics = {
        "__symbols": share((length - F.length(F.translate("__text", SYMBOLS, ""))) / count),
        "__capitals": share(2 * F.regexp_count("__text", F.lit("[A-Z]")) / length),
        "__repeats": share(1 - F.size(F.array_distinct("__words")) / count),
        "__word_length": share(length / count / 20),
        "__words_log": share(F.log1p(count) / 12),
        # Metadata: the length on record.
        "__length_log": share(F.log1p(F.greatest(F.coalesce(declared, length), F.lit(0))) / 15),
    }
    return with_words.withColumns(statistics)


STATISTICS = ["__symbols", "__capitals", "__repeats", "__word_length", "__words_log", "__length_log"]


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> PipelineModel | None:
    """Learn from at most ``max_labelled`` documents labelled 0 or 1; None without both labels.

    They are those with the smallest hashes of their ids.
    """
    chosen = (
        pick(labels, doc_id="doc_id", quality="quality")
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
    )
    metadata = {"n_chars": "n_chars"} if "n_chars" in docs.columns else {}
    rows = pick(docs, doc_id="doc_id", text="text", **metadata).join(F.broadcast(chosen), "doc_id")
    known = _columns(rows, "text").withColumn("__label", F.col("quality").cast("double"))
    known = known.select("__label", "__words", *STATISTICS).persist()
    if known.select("__label").distinct().count() < 2:
        known.unpersist()
        return None
    model = Pipeline(
        stages=[
            HashingTF(inputCol="__words", outputCol="__hashed", numFeatures=HASHED_WORDS),
            Normalizer(inputCol="__hashed", outputCol="__scaled"),
            VectorAssembler(inputCols=[*STATISTICS, "__scaled"], outputCol="__features"),
            FMClassifier(
                featuresCol="__features",
                labelCol="__label",
                probabilityCol="__probability",
                rawPredictionCol="__raw",
                predictionCol="__predicted",
                factorSize=FACTORS,
                maxIter=60,
                stepSize=0.1,
                regParam=1e-5,
                seed=7,
            ),
        ]
    ).fit(known)
    known.unpersist()
    return model


def score(docs: DataFrame, model: PipelineModel | None, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for better text) and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored like others.  Without a model every score
    is 0.5.  Input columns named like an output are replaced; others stay.
    """
    if model is None:
        return add_columns(docs, {"score": F.lit(0.5), "predicted": F.lit(1)})
    scored = model.transform(_columns(docs, text_col))
    scored = add_columns(scored, {"score": vector_to_array("__probability")[1]})
    scored = add_columns(scored, {"predicted": (F.col("score") >= 0.5).cast("int")})
    return scored.drop(*[c for c in scored.columns if c.startswith("__")])
