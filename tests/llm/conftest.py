import os

import pytest
from pyspark.sql import Row


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").cache()


@pytest.fixture(scope="session")
def labels(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").cache()


@pytest.fixture(scope="session")
def rank_file():
    from tundra.llm import bpe

    return bpe.read_rank_file(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made up for the tests: nulls, empty and long texts, repeats, and extra columns named like inner ones."""
    passage = "A passage of plain words that several of these texts share from its first letter to its last one, " * 3
    texts = [None, "", " \n\t ", "one", "two words", passage, passage, passage + "end", "Start " + passage, "to " * 3000, "ünï " * 400]
    rows = [Row(doc_id=i, text=t, lang="en" if i % 2 else None, source=[None, "a", "b"][i % 3], n_chars=0, key=i, n=1, score=2.0) for i, t in enumerate(texts)]
    rows += [rows[5], Row(doc_id=None, text="no id here", lang=None, source=None, n_chars=0, key=0, n=0, score=0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key long, n long, score double")
