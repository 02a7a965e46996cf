"""Learned document quality: a factorisation machine over words and structure.

A factorisation machine weighs single features and, through low-rank factors,
every pair of them. The pair term costs one pass over the features that a text
has, because the sum over pairs equals half of (the square of the sum minus the
sum of the squares). Spark's implementation scores that way.

Features are the text's hashed words, shares that describe its structure, and
its length. Labels, language, source and ids are never features.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.expressions import blank_separated, let
from mobiflow.llm.quality_votes import RULES, measures
from mobiflow.llm.tables import stored

WORD_FEATURES = 2048
LENGTHS = ("n_words", "word_chars", "n_lines")


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the feature vector of each text; null counts as empty."""
    text = F.col("text")

    def structure(m):
        shares = [F.least(m[r.measure] / F.greatest(m[r.per], F.lit(1)), F.lit(r.bad * 2)) / (r.bad * 2) for r in RULES]
        lengths = [F.log1p(m[c].cast("double")) / 10 for c in LENGTHS]
        return F.array(*shares, *lengths)

    described = docs.select(
        "doc_id", F.array_distinct(blank_separated(text)).alias("words"), array_to_vector(let(measures(text), structure)).alias("structure")
    )
    hashed = HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES, binary=True).transform(described)
    scaled = Normalizer(inputCol="counts", outputCol="hashed").transform(hashed)
    # Without the hint Spark would look at a row first, which an empty table does not have.
    sized = VectorSizeHint(inputCol="structure", size=len(RULES) + len(LENGTHS), handleInvalid="optimistic").transform(scaled)
    return VectorAssembler(inputCols=["structure", "hashed"], outputCol="features").transform(sized).select("doc_id", "features")


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, seed: int = 7) -> FMClassificationModel | float:
    """Train on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). At most about
    ``max_labels`` of them are used, chosen by a hash of the id. Ids with a null
    or contradicting label are left out. Without examples of both kinds the
    share of good labels is returned instead of a model.
    """
    clear = (
        labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other")
        .select("doc_id", F.col("label").cast("double"))
    )
    n = clear.count()
    share = min(1.0, max_labels / max(n, 1))
    chosen = clear.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = stored(with_features(docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi")).join(chosen, "doc_id"), "examples")
    seen = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("good")).first()
    if not 0 < seen["good"] < seen["n"]:
        return (seen["good"] + 1) / (seen["n"] + 2)
    machine = FMClassifier(factorSize=4, maxIter=60, stepSize=0.05, regParam=1e-4, initStd=0.05, seed=seed)
    # Few enough rows for a handful of tasks in each training step.
    return machine.fit(examples.coalesce(8).persist())


def score_quality(docs: DataFrame, model: FMClassificationModel | float) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every row.

    Null and empty texts are scored like any other. Takes ``doc_id`` and
    ``text`` and ignores other columns.
    """
    if isinstance(model, float):
        return docs.select("doc_id", F.lit(model).alias("score"))
    scored = model.transform(with_features(docs.select("doc_id", "text")))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))
