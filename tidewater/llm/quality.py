"""Quality scores without hand-made labels.

Simple rules vote on each document: good, poor or no opinion.  They overlap and
err, so expectation-maximisation estimates how reliable each one is from how
they agree, counted over all documents.  The resulting beliefs train a linear
scorer on hashed features, which then scores every document.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import texts_of

FEATURES = 1 << 15
SAMPLE = 20_000  # documents, about, that the scorer learns from
KEEP = 0.5
_SPACE = r"[\x20\x09-\x0D]+"


def _measures() -> dict[str, Column]:
    """What the rules look at, each as a share or mean."""
    words, length = F.greatest(F.size("words"), F.lit(1)), F.greatest(F.length("text"), F.lit(1))
    return {
        "symbols": F.length(F.regexp_replace("text", r"[^#&*|<>{}=~_@\\^%$+/]+", "")) / length,
        "capitals": F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")) / length,
        "variety": F.size(F.array_distinct("words")) / words,
        "stops": F.regexp_count("text", F.lit(r"[.!?](\s|$)")) / words,
        "length": F.size("words").cast("double"),
    }


#: For each measure: the range that speaks for good text, and the range outside which it speaks for poor text.
RULES = {
    "symbols": ((0.0, 0.005), (0.0, 0.03)),
    "capitals": ((0.002, 0.08), (0.0, 0.2)),
    "variety": ((0.55, 1.0), (0.35, 1.0)),
    "stops": ((0.03, 0.2), (0.01, 0.3)),
    "length": ((50.0, float("inf")), (5.0, float("inf"))),
}


def _votes() -> list[Column]:
    """1 for good, 0 for poor, -1 for no opinion."""
    return [F.when(F.col(name).between(*good), 1).when(~F.col(name).between(*fair), 0).otherwise(-1).cast("int").alias(f"vote_{name}")
            for name, (good, fair) in RULES.items()]


def _beliefs(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that documents with each vote pattern are good.

    Rules are taken to err independently; a rule's chances of each vote given
    good and given poor text are estimated in turn with the beliefs.
    """
    said = votes[:, :, None] == np.array([1, 0])
    spoken = said.any(axis=2)
    belief = np.where(spoken.any(axis=1), (said[:, :, 0].sum(axis=1) + 0.5) / (spoken.sum(axis=1) + 1), 0.5)
    for _ in range(rounds):
        odds = np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1)) * np.ones(len(votes))
        for rule in range(votes.shape[1]):
            good, poor = ((said[:, rule] * (counts * side)[:, None]).sum(axis=0) + [1, 1] for side in (belief, 1 - belief))
            ratio = np.log(good / good.sum()) - np.log(poor / poor.sum())
            odds += said[:, rule] @ ratio
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def _described(docs: DataFrame) -> DataFrame:
    words = F.filter(F.split("text", _SPACE, -1), lambda w: w != "")
    with_words = texts_of(docs).withColumn("text", F.coalesce("text", F.lit(""))).withColumn("words", words)
    measured = with_words.withColumns(_measures())
    grades = [F.concat(F.lit(f"{name}="), F.floor(F.log2(F.col(name) + 1e-3) * 2).cast("string")) for name in RULES]
    tails = F.array_distinct(F.transform("words", lambda w: F.right(w, F.lit(3))))
    return measured.select("doc_id", *_votes(), F.concat(F.array(*grades), tails).alias("tokens"))


def score_quality(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score every document from 0 (poor) to 1 (good): doc_id, quality, keep.

    The rules' reliability is estimated over all documents; the scorer learns
    from about ``sample`` of them, picked by a hash of their ids.  NULL and
    empty texts are scored like any text without words.  Where all documents
    look alike to the rules, all get the same score.  Rows that share an id are
    scored one by one.
    """
    spark, described = docs.sparkSession, _described(docs)
    names = [f"vote_{name}" for name in RULES]
    patterns = described.groupBy(*names).agg(F.count("*").alias("n")).collect()  # at most three votes per rule
    if not patterns:
        return texts_of(docs).select("doc_id", F.lit(0.0).alias("quality"), F.lit(False).alias("keep"))
    counts = np.array([p["n"] for p in patterns], float)
    beliefs = _beliefs(np.array([p[:-1] for p in patterns]), counts)
    table = F.broadcast(spark.createDataFrame(
        [(*p[:-1], float(b)) for p, b in zip(patterns, beliefs)], ", ".join(f"{n} int" for n in names) + ", belief double"))
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, sample / counts.sum())) + 1
    training = (hashing.transform(described.where(chosen).join(table, names))
                .select("features", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("weight")),
                                                      F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("weight"))))
                        .alias("side")).select("features", "side.*").where("weight > 0"))
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30).fit(training)
    return _scored(hashing.transform(described.select("doc_id", "tokens")), model)


def _scored(features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    quality = vector_to_array("probability")[1]
    return model.transform(features).select("doc_id", quality.alias("quality"), (quality >= KEEP).alias("keep"))
