"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read again as the next stage's documents. All but the last return
the columns of ``documents``; the last adds packed token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import workspace
from tundra.llm import bpe, jaccard, mixing, quality, repeats


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labelled ones among them, does not reject."""
    model = quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality.score(F.col("text"), model) >= 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles along links."""
    return jaccard.drop_similar(docs, width=5, threshold=0.8)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the long byte strings that occur more than once."""
    return repeats.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target sizes."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.encode(docs, bpe.read_rank_file(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality", keep_good),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
