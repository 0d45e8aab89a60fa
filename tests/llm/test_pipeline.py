"""The corpus pipeline from end to end: on given, odd and no documents."""

import pytest

import corpus_pipeline
from tundra.llm import bpe


@pytest.fixture
def folder(tmp_path, labels):
    def written(docs):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return written


def decoded(result, rank_file):
    return [(r["doc_id"], r["text"], bytes(r["decoded"]).decode()) for r in bpe.decode(result, rank_file).collect()]


def test_good_documents_pass_and_copies_do_not(spark, documents, labels, folder, rank_file):
    good = documents.join(labels.where("quality = 1"), "doc_id", "left_semi").where("length(text) > 500").orderBy("doc_id").limit(40)
    bad = documents.join(labels.where("quality = 0"), "doc_id", "left_semi").orderBy("doc_id").limit(40)
    copies = good.selectExpr("doc_id + 1000000 as doc_id", *[c for c in good.columns if c != "doc_id"]).select(documents.columns)
    result = corpus_pipeline.run(spark, folder(good.select(documents.columns).union(copies).union(bad.select(documents.columns))))
    assert result.columns[: len(documents.columns)] == documents.columns
    rows = decoded(result, rank_file)
    assert rows and all(text == back for _, text, back in rows)
    found, rejected = {i for i, _, _ in rows}, {r["doc_id"] for r in bad.collect()}
    assert max(found) < 1_000_000 and len(found & rejected) <= 4


def test_odd_documents_pass_through_all_stages(spark, odd_documents, folder, rank_file):
    result = corpus_pipeline.run(spark, folder(odd_documents))
    assert result.columns[: len(odd_documents.columns)] == odd_documents.columns
    assert all((text or "") == back for _, text, back in decoded(result, rank_file))


def test_no_documents_give_no_rows(spark, odd_documents, folder):
    assert corpus_pipeline.run(spark, folder(odd_documents.limit(0))).count() == 0
