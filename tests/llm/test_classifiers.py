"""The learned scores: held-out accuracy, and defined results on odd rows and without labels."""

import numpy as np
import pandas as pd
import pytest

from tundra.llm import language, quality, rules, toxicity


def held_out_hits(result, labels, label):
    rows = result.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def test_quality_on_held_out_documents(documents, labels):
    predicted, truth = held_out_hits(quality.document_quality(documents, labels), labels, "quality")
    assert (predicted == truth).mean() > 0.95


def test_toxicity_on_held_out_documents(documents, labels):
    predicted, truth = held_out_hits(toxicity.document_toxicity(documents, labels), labels, "toxic")
    assert (predicted == truth).mean() > 0.9


def test_language_on_held_out_documents(documents):
    rows = language.document_language(documents).where("held_out").join(documents, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95


def test_words_of_switched_text_get_their_own_language():
    english, german = "the and of with that this".split(), "und der die nicht das ist".split()
    model = language.train([(english, "en"), (german, "de")] * 20)
    sums, counts = model.label([" ".join(english + german)])
    assert counts[0] == 12 and np.allclose(sums[0], [6, 6], atol=1)


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(3)
    scores, moves = rng.random((1, 4, 2)), rng.random((2, 2))
    marginals, pairs = language.forward_backward(scores, np.array([4]), moves)
    expected, total = np.zeros((4, 2)), 0.0
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.prod([scores[0, t, y] for t, y in enumerate(path)]) * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
        total += weight
        for t, y in enumerate(path):
            expected[t, y] += weight
    assert np.allclose(marginals[0], expected / total) and np.isclose(pairs.sum(), 3)


def test_scores_are_defined_on_odd_rows(odd_documents, labels):
    n = odd_documents.count()
    for result in (
        quality.document_quality(odd_documents, labels),
        toxicity.document_toxicity(odd_documents, labels),
        language.document_language(odd_documents),
    ):
        scores = [r["score"] for r in result.collect()]
        assert len(scores) == n and all(0 <= s <= 1 for s in scores)


def test_texts_without_letters_have_no_language(odd_documents):
    found = {r["doc_id"]: r["lang_pred"] for r in language.document_language(odd_documents).collect()}
    assert found[0] == found[1] == found[2] == "und" != found[3]


@pytest.mark.parametrize("job", [quality.document_quality, toxicity.document_toxicity])
def test_no_documents_give_no_scores(documents, labels, job):
    assert job(documents.limit(0), labels).count() == 0


def test_rules_keep_good_and_drop_bad(documents, labels):
    rows = rules.rule_verdicts(documents).where("not base_failed").join(labels, "doc_id").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.5


def test_rule_counts_match_a_plain_count(odd_documents):
    for r in rules.rule_verdicts(odd_documents).join(odd_documents, "doc_id").collect():
        words = (r["text"] or "").split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 500 else None
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words))
        assert covered is None or r["n_repeat_words"] == len(covered)


def test_repeated_words_are_found_beside_windows_with_a_similar_hash(spark):
    # Made-up words: the hashes of "w83414 b c" and "w203035 b c" agree in their upper 36 bits.
    docs = spark.createDataFrame([(1, "w83414 b c x w203035 b c y w83414 b c")], "doc_id long, text string")
    assert rules.text_counts(docs).first()["n_repeat_words"] == 6


def test_language_labels_few_texts_at_once(spark, monkeypatch):
    model = language.train([(["the", "cat", "sat"], "en"), (["der", "hund", "lief"], "de")] * 20)
    sizes, label = [], language.LanguageField.label
    monkeypatch.setattr(language.LanguageField, "label", lambda self, texts: sizes.append(len(texts)) or label(self, texts))
    texts = pd.Series(["the cat", "der hund", None] * 500)
    found = language.labelled_texts(texts, model)
    assert max(sizes) <= language.TEXTS and list(found["lang_pred"]) == ["en", "de", "und"] * 500
