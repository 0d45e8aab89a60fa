"""Document quality by a regularised quadratic discriminant.

Each text is reduced to a dozen statistics, transformed to be roughly normal.
Each class gets a mean and a covariance that is shrunk towards its diagonal.
A text's score is the posterior probability of the good class, from the
difference of the two Gaussian log-densities. The Cholesky factor of each
covariance is inverted once per model, so scoring is one small matrix product
per batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.llm import labelled

SYMBOLS = "#*$%&|<>!"


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text; null counts as empty.

    Shares are smoothed by a few words' worth of the usual value, so that a
    short text is judged bad only on strong evidence.
    """
    text = text or ""
    words = text.split()
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = len(set(zip(words, words[1:])))
    share = lambda count, total, usual=0.0, weight=8: (count + usual * weight) / (total + weight)
    return [
        np.log1p(n),
        np.sqrt(share(sum(map(text.count, SYMBOLS)), n)),
        np.sqrt(share(text.count("|"), n)),
        np.sqrt(share(sum(map(str.isupper, words)), n)),
        np.sqrt(share(sum(map(eq, words, words[1:])), n, weight=20)),
        np.sqrt(share(max(0, n - 1 - pairs), n, weight=40)),
        np.sqrt(share(len(lines) - len(set(lines)), len(lines), weight=8)),
        np.log(share(len(text) - n + 1, n, usual=5.0)),
        np.sqrt(share(text.count(".") + text.count(","), n, usual=0.15)),
        np.log(share(n, len(lines), usual=40.0, weight=2)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussian classes: means, inverted Cholesky factors and log weights, index 1 being the good class."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1 for each row of ``x``."""
        density = [o - 0.5 * np.square((x - m) @ f.T).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def fit_classes(x: np.ndarray, y: np.ndarray, shrinkage: float) -> Discriminant:
    """Class means and covariances; each covariance keeps ``1 - shrinkage`` of its off-diagonal part.

    A class with no rows gets the statistics of all rows, so the score is then
    about the (smoothed) class share.
    """
    means, factors, offsets = [], [], []
    width = x.shape[1]
    for k in (0, 1):
        own = x[y == k]
        own = own if len(own) else x
        mean = own.mean(0) if len(own) else np.zeros(width)
        cov = np.cov(own.T, bias=True) if len(own) > 1 else np.eye(width)
        cov = (1 - shrinkage) * cov + np.diag(shrinkage * np.diag(cov) + 1e-3)
        factor = np.linalg.inv(np.linalg.cholesky(cov))
        means.append(mean)
        factors.append(factor)
        offsets.append(np.log(np.diag(factor)).sum() + np.log(((y == k).sum() + 1) / (len(y) + 2)))
    return Discriminant(np.array(means), np.array(factors), np.array(offsets))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, shrinkage: float = 0.1) -> Discriminant:
    """Fit on the labelled documents (``labels.quality``), about ``max_rows`` at most; only their statistics reach the driver."""
    measure = F.pandas_udf(lambda texts: texts.map(statistics), "array<double>")
    rows = labelled.sample(docs, labels, "quality", max_rows).select("label", measure("text").alias("x")).toPandas()
    width = len(statistics(""))
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, width)
    return fit_classes(x, rows["label"].to_numpy(dtype=int), shrinkage)


def score(text: Column, model: Discriminant) -> Column:
    """Probability (0 to 1) that a text is good; null and empty texts get one too."""

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array([statistics(t) for t in texts]))) if len(texts) else pd.Series(dtype=float)

    return probability(text)


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) per document; the held-out third of the ids teaches nothing."""
    held_out = labelled.fold(F.col("doc_id"), 3) == 1
    model = fit(docs.where(~held_out), labels)
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )
