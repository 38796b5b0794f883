"""Learned operators: accuracy on rows that were held out, and odd input."""

from __future__ import annotations

import numpy as np
import pytest

from churnlab.llm import language, quality, toxicity


def area(scores, labels):
    """Chance that a row of class 1 scores above one of class 0."""
    order = np.argsort(np.argsort(scores)) + 1
    ones = labels.sum()
    return (order[labels == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(labels) - ones))


@pytest.fixture(scope="module")
def corpus_dir():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_languages_of_held_out_documents(spark, corpus_dir):
    truth = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, corpus_dir).filter("held_out").join(truth, "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.99
    assert rows.score.between(0, 1).all()


@pytest.mark.parametrize("job,label,least", [(quality.document_quality, "quality", 0.98), (toxicity.document_toxicity, "toxic", 0.9)])
def test_scores_of_held_out_documents(spark, corpus_dir, job, label, least):
    truth = spark.read.parquet(f"{corpus_dir}/labels.parquet").filter(f"{label} IS NOT NULL")
    rows = job(spark, corpus_dir).filter("held_out").join(truth, "doc_id").toPandas()
    assert area(rows.score.to_numpy(), rows[label].to_numpy()) > least
    assert (rows.predicted == (rows.score >= 0.3)).all()


def test_a_fixed_phrase_of_common_words_is_learned(spark):
    # Made-up texts: both classes use the same words, but only toxic ones say "w1 w2".
    pick, rows = np.random.default_rng(4), []
    for i in range(240):
        words = [f"w{k}" for k in pick.integers(3, 40, 30)]
        words[10:10] = ["w1", "w2"] if i % 2 else ["w1", "w3", "w2"]
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs, docs.filter("doc_id < 180").select("doc_id", "toxic"))
    scores = toxicity.score_toxicity(docs, model).filter("doc_id >= 180").orderBy("doc_id").toPandas()
    assert area(scores.score.to_numpy(), scores.doc_id.to_numpy() % 2) > 0.9


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "123 !?", "en"), (4, "the cat and the dog", "en"),
                                  (5, "der Hund und die Katze", "de"), (5, "der Hund und die Katze", "de")], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    got = [(r["doc_id"], r["lang_pred"]) for r in language.identify_languages(docs, model).orderBy("doc_id").collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    assert [r["doc_id"] for r in language.keep_identified(docs, model).orderBy("doc_id").collect()] == [4, 5, 5]
    assert language.fit_language_model(docs.filter("lang IS NULL")) is None
    labels = spark.createDataFrame([(1, None, None), (4, 1, 0), (5, 0, 1), (9, 1, 1)], "doc_id long, toxic int, quality int")
    for fit, score in ((toxicity.fit_toxicity_model, toxicity.score_toxicity), (quality.fit_quality_model, quality.score_quality)):
        assert fit(docs, labels.filter("doc_id = 1")) is None
        for model in (None, fit(docs, labels)):
            rows = score(docs, model).collect()
            assert len(rows) == 6 and all(0 <= r["score"] <= 1 for r in rows)
