"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, from the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def in_share(hashed: Column, share: float) -> Column:
    """Whether a 64-bit hash falls into the first ``share`` of all hashes, however small that share is."""
    return F.shiftrightunsigned(hashed, 1) <= F.lit(min(int(share * 2.0**63), 2**63 - 1))


def sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of about ``max_rows`` labelled documents at most, picked by a hash of the id.

    ``label`` is a 0/1 column of ``labels``. Null labels are ignored, and so
    are documents whose repeated label rows contradict each other. The same
    tables always give the same sample.
    """
    votes = (
        labels.where(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .where(F.col("label") == F.col("most"))
        .select("doc_id", "label")
    )
    labelled = docs.select("doc_id").join(votes, "doc_id")
    picked = labelled.where(in_share(F.xxhash64("doc_id"), max_rows / max(1, labelled.count()))).distinct()
    # Ids are sampled before any text is read; the bounded sample is broadcast, so no text is shuffled.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
