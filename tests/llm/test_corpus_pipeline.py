"""Every stage of the corpus pipeline on small and odd documents that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from churnlab.llm.packing import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, key string, size long"
ENGLISH = "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were"
GERMAN = "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach"


def prose(words, seed, n=80):
    pick = random.Random(seed)
    return " ".join(pick.choice(words.split()) + pick.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents with every kind of flaw, and a benchmark that one of them quotes."""
    quoted = prose(ENGLISH, 99, 30)
    texts = {i: prose(ENGLISH if i % 2 else GERMAN, i) for i in range(1, 41)}
    rows = [(i, t, "en" if i % 2 else "de", "web", len(t), 1, "k", 2) for i, t in texts.items()]
    # The credential is made up for this test.
    secret = texts[3] + " password = hunter2hunter2"
    extra = {50: texts[1], 51: texts[1] + " more", 52: quoted, 53: None, 54: "", 55: " 12 !? ", 56: secret + prose(ENGLISH, 56, 90), 57: prose(GERMAN, 57, 60_000)}
    rows += [(i, t, None, None, None, None, None, None) for i, t in extra.items()]
    rows.append(rows[4])
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, quoted), (2, None), (None, "x"), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_out_what_they_should(spark, corpus):
    docs, kept = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        kept[name] = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
    everything = sorted([*range(1, 41), 5, 50, 51, 52, 56, 57])
    assert kept["language"] == everything
    assert kept["near duplicates"] == sorted({*everything} - {50, 51})
    assert kept["decontamination"] == kept["secrets"] == sorted({*everything} - {50, 51, 52})
    hidden = docs.filter("doc_id = 56").first()
    assert "hunter2" not in hidden["text"] and "[secret]" in hidden["text"]


def test_copies_that_share_four_fifths_are_dropped(spark, corpus):
    words = prose(ENGLISH, 7, 200).split()
    # Four changed words take 20 of 196 shingles: 176 of 216 are common, or 81 percent.
    changed = [f"new{i}" if i in (30, 70, 110, 150) else w for i, w in enumerate(words)]
    rows = [(i, " ".join(text), "en", "web", 1, 1, "k", 1) for i, text in enumerate((words, changed))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), corpus)
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_run_packs_what_is_left(spark, corpus):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    tokens = {}
    for r in sorted(corpus_pipeline.run(spark, corpus).collect(), key=lambda r: r["start"]):
        tokens[r["doc_id"]] = tokens.get(r["doc_id"], b"") + bytes(r["ids"])
    assert set(tokens) == {*range(1, 41), 56, 57}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id in {*tokens} - {56}:  # its secret is hidden
        want = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1]
        assert np.frombuffer(tokens[doc_id], "<u4").tolist() == want


def test_stages_take_empty_tables(spark, corpus):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs_out = stage(spark, docs, corpus)
        assert docs_out.isEmpty()
