"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

A lexicon of words that mark toxic documents is learned from the labelled
texts. The trees see how dense these words are, how close they stand to second
persons, how often they are disguised by digits or signs, and how much of the
text is capitals and exclamation marks. Isotonic regression on labelled texts
that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import workspace
from tundra.llm import labelled

TOKEN = re.compile(r"[\w@$*!|+]*\w")

#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus vosotros usted".split())

#: Signs and digits that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "l", "+": "t", "*": None, "_": None})

NEAR = 3


def learn_lexicon(sample: DataFrame, least: int = 5, ratio: float = 6.0, size: int = 300) -> frozenset[str]:
    """Up to ``size`` words that occur in at least ``least`` toxic texts and ``ratio`` times as often there as elsewhere."""
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("fine"))
    totals = sample.agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("fine")).first()
    bad, fine = (totals["bad"] or 0) + 1, (totals["fine"] or 0) + 1
    odds = ((F.col("bad") + 0.1) / bad) / ((F.col("fine") + 0.5) / fine)
    found = counts.where((F.col("bad") >= least) & (odds >= ratio) & (F.length("word") > 2))
    return frozenset(r["word"] for r in found.orderBy(F.desc("bad"), "word").limit(size).collect())


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The dense features of one text; null counts as empty."""
    text = text or ""
    words = text.split()
    tokens = TOKEN.findall(text.lower())
    n = len(tokens) + 1
    hits = [i for i, t in enumerate(tokens) if t in lexicon]
    disguised = [i for i, t in enumerate(tokens) if not t.isalpha() and t.translate(DISGUISES) in lexicon]
    found = hits + disguised
    addressed = sum(not SECOND_PERSON.isdisjoint(tokens[max(0, i - NEAR) : i + NEAR + 1]) for i in found)
    return [
        float(len(found)),
        len(found) / n,
        float(len({tokens[i] for i in found})),
        float(addressed),
        len(disguised) / n,
        sum(map(str.isupper, words)) / n,
        text.count("!") / n,
        float(np.log(n)),
    ]


class ToxicityModel:
    """A fitted lexicon, the trees over its features and their calibration."""

    def __init__(self, lexicon, trees=None, calibration=None, constant: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    def score(self, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """``docs`` plus the probability (0 to 1) that ``text`` is toxic; null and empty texts get one too."""
        if self.trees is None:
            return docs.withColumn(score, F.lit(float(self.constant)))
        rated = self.trees.transform(docs.withColumn("_features", array_to_vector(dense(F.col(text), self.lexicon))))
        calibrated = self.calibration.transform(rated.withColumn("_raw", vector_to_array("_probability")[1]))
        return calibrated.select(*docs.columns, F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0)).alias(score))


def dense(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, lexicon) for t in texts], dtype=object)

    return run(text)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Fit on the documents labelled in ``labels.toxic``, about ``max_rows`` at most.

    A quarter of them, picked by a hash of the id, only calibrates. Without
    both classes in either part every text gets the share of toxic labels.
    """
    sample = labelled.sample(docs, labels, "toxic", max_rows)
    lexicon = learn_lexicon(sample)
    rows = sample.select(
        F.col("label").cast("double").alias("label"),
        (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0).alias("calibrate"),
        dense(F.col("text"), lexicon).alias("x"),
    )
    table = workspace.materialize(rows, "toxicity-features").coalesce(4).select("*", array_to_vector("x").alias("_features"))
    seen = table.groupBy("calibrate").agg(F.avg("label").alias("share")).collect()
    if len(seen) < 2 or any(r["share"] in (0.0, 1.0) for r in seen):
        return ToxicityModel(lexicon, constant=max([r["share"] for r in seen], default=0.0))
    trees = (
        GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_prediction", maxIter=20, maxDepth=3, seed=7)
        .setProbabilityCol("_probability")
        .setRawPredictionCol("_margin")
        .fit(table.where(~F.col("calibrate")))
    )
    unseen = trees.transform(table.where("calibrate")).select("label", vector_to_array("_probability")[1].alias("_raw"))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_score").fit(unseen)
    return ToxicityModel(lexicon, trees, calibration)


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) per document; the held-out fifth of the ids teaches nothing."""
    held_out = labelled.fold(F.col("doc_id"), 5) == 0
    model = fit(docs.where(~held_out), labels)
    scored = model.score(docs.select("doc_id", held_out.alias("held_out"), "text"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_toxicity(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )
