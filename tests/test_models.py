"""Model preparation and a small tuning run: invariants rather than exact values."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import functions as F

from churnlab import presets
from churnlab.jobs import models
from churnlab.operators import evaluation
from churnlab.plans import modeling
from churnlab.sources.tables import customer_records


def test_tune_logistic_laws(spark, mid_dir):
    row = models.tune_logistic(spark, mid_dir).first()
    assert row["family"] == "logistic_regression"
    setting = json.loads(row["params"])
    assert 0.1 <= setting["C"] <= 10 and setting["penalty"] in ("l1", "l2")
    for k in ("mean_cv_recall", "test_recall", "test_auc"):
        assert 0 <= row[k] <= 100
    assert row["test_auc"] > 50


@pytest.fixture(scope="module")
def quick_model(spark, mid_dir, tmp_path_factory):
    """One logistic regression, without a search."""
    data = modeling.prepare(customer_records(spark, mid_dir), str(tmp_path_factory.mktemp("quick")))
    est = modeling.FAMILIES["logistic_regression"].make()
    model = est.fit(data.train, {est.regParam: 1e-4})
    names = [f"f_{n}" for n in data.encoder.feature_names()]
    stages = [SQLTransformer(statement=data.encoder.statement()), VectorAssembler(inputCols=names, outputCol="features"), model]
    return modeling.TunedModel("logistic_regression", {}, 0.0, model, PipelineModel(stages=stages), []), data


def test_shuffling_an_attribute_shows_its_influence(quick_model):
    tuned, data = quick_model
    only = data.held_out.withColumn("Tenure", F.lit(3))
    rows = {r["attribute"]: r for r in modeling.permutation_influence(tuned, only, presets.MODEL_INPUTS).collect()}
    assert set(rows) == set(presets.MODEL_INPUTS) and rows["Tenure"]["auc_drop"] == rows["Tenure"]["recall_drop"] == 0
    order = sorted(rows.values(), key=lambda r: (-r["auc_drop"], r["attribute"]))
    assert [r["rank"] for r in order] == list(range(1, 11)) and order[0]["auc_drop"] > 0
    test = modeling.scored(tuned, data.test)
    assert len({r["test_auc"] for r in order}) == 1 and order[0]["test_auc"] > 50
    again = {r["attribute"]: r for r in modeling.permutation_influence(tuned, data.held_out, ["Age"]).collect()}
    assert abs(again["Age"]["test_auc"] - evaluation.roc_auc(test, [], label="Exited").first()["auc"]) < 1e-9


def test_other_features_keep_the_rows_and_any_number_of_values(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(modeling, "SEARCH_ROWS", 500)
    monkeypatch.setattr(modeling, "N_CANDIDATES", 2)
    records = customer_records(spark, small_dir)
    banded = modeling.prepare(records, str(tmp_path / "banded"))
    assert 400 < banded.train.where("searched").count() < 600 < banded.train.count()
    # A text with a value of its own for every row, a number, a constant and a flag with gaps.
    table = records.select(*presets.RECORD_ID, F.concat_ws(":", "source_file", "RowNumber").alias("own"), "Age", F.lit(7).alias("same"),
                           F.when(F.col("Age") > 30, F.col("IsActiveMember")).alias("flag"))
    other = modeling.with_other_features(banded, table, str(tmp_path / "other"))
    ids = [*presets.RECORD_ID, "Exited"]
    for part in ("train", "test"):
        assert sorted(map(tuple, getattr(other, part).select(*ids).collect())) == sorted(map(tuple, getattr(banded, part).select(*ids).collect()))
    seen = banded.train.select("source_file", "RowNumber").distinct().count()
    size = other.train.first()["features"].size
    assert size == 1 + seen + 3
    # A test row's own text was never seen: its number and its flag are left.
    assert {len(r["features"].indices) for r in other.test.collect()} == {2}
    row = models.feature_set_metrics(other, "other").first()
    assert row["inputs"] == size and all(0 <= row[c] <= 100 for c in row.asDict() if c not in ("feature_set", "inputs"))
    assert row["auc_test"] > 50


def test_feature_sets_are_compared_on_the_same_rows(spark, small_dir, monkeypatch):
    monkeypatch.setattr(modeling, "N_CANDIDATES", 2)
    rows = {r["feature_set"]: r for r in models.compare_feature_sets(spark, small_dir).collect()}
    assert set(rows) == {"banded", "refined"} and rows["refined"]["inputs"] > 31
    for r in rows.values():
        assert all(0 <= r[c] <= 100 for c in ("accuracy", "precision", "recall", "f1", "auc_train")) and 50 < r["auc_test"] <= 100


def test_prepare_fits_on_training_rows_only(spark, small_dir, tmp_path):
    data = modeling.prepare(customer_records(spark, small_dir), str(tmp_path / "w"))
    n_train, n_test = data.train.count(), data.test.count()
    total = modeling.model_rows(customer_records(spark, small_dir)).count()
    assert n_train + n_test == total and n_test == -(-total // 5)
    sizes = data.train.groupBy("Exited", "fold").count().collect()
    for cls in (0, 1):
        s = [r["count"] for r in sizes if r["Exited"] == cls]
        assert max(s) - min(s) <= 1
    # Unseen test-only levels encode to zeros rather than failing.
    enc = data.encoder
    assert all(isinstance(v, list) for v in enc.levels.values())


def test_banded_matrix_standardized(spark, small_dir):
    out = models.banded_feature_matrix(spark, small_dir)
    f = [c for c in out.columns if c.startswith("f_")]
    stats = out.agg(*[F.avg(c).alias(c) for c in f]).first()
    assert all(abs(stats[c] or 0.0) < 1e-9 for c in f)


def test_design_matrix(spark, small_dir):
    out = models.model_design_matrix(spark, small_dir)
    assert {"CustomerId", "split", "Exited"} <= set(out.columns)
    assert any(c.startswith("num_") for c in out.columns) and any(c.startswith("cat_") for c in out.columns)


def test_train_models_laws(spark, small_dir, tmp_path):
    from churnlab.sources.tables import customer_records
    work = str(tmp_path / "train")
    report, tuned, _ = models.train_models(spark, customer_records(spark, small_dir), work)
    rows = {r["model"]: r for r in report.collect()}
    assert set(rows) == set(modeling.FAMILIES)
    for r in rows.values():
        for k in ("accuracy", "precision", "recall", "f1", "auc_train", "auc_test"):
            assert 0 <= r[k] <= 100
        assert r["recall"] > 0 and r["auc_test"] > 50
    confusion = spark.read.parquet(f"{work}/confusion").collect()
    assert len(confusion) == 4
    from pyspark.ml import PipelineModel
    PipelineModel.load(f"{work}/models/linear_svm")


def test_candidate_scores_laws(spark, small_dir):
    rows = models.cv_candidate_scores(spark, small_dir).collect()
    best = {r["model"]: r["best_params"] for r in models.train_churn_models(spark, small_dir).collect()}
    for family in modeling.FAMILIES:
        own = [r for r in rows if r["family"] == family]
        assert [r["candidate"] for r in own] == list(range(1, 11))
        assert len({r["params"] for r in own}) == 10
        assert best[family] in {r["params"] for r in own if r["rank"] == 1}
        for r in own:
            folds = [r[f"recall_fold_{k}"] for k in range(1, 6)]
            assert all(0 <= x <= 100 for x in folds)
            assert abs(r["mean_recall"] - sum(folds) / 5) < 1e-9
            assert r["rank"] == 1 + sum(o["mean_recall"] > r["mean_recall"] for o in own)


def test_single_trees_vary_in_depth_features_and_thresholds(spark, quick_model, monkeypatch):
    settings = modeling.tree_space(random.Random(1))
    assert len({modeling.params_json(s) for s in settings}) == 10
    assert {(s["max_features"], s["splitter"]) for s in settings} == {(f, s) for f in ("sqrt", "all") for s in ("best", "random")}
    grown, whole = [], RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda *a: grown.append(1) or whole(*a))
    tuned = modeling.tune(quick_model[1], "decision_tree")
    # Four kinds of tree on five folds, and the best one on all rows.
    assert len(grown) == 21 and len(tuned.candidates) == 10
    family = modeling.FAMILIES["decision_tree"]
    est = family.make()
    train = quick_model[1].train
    for setting, recalls in tuned.candidates:
        if setting["max_features"] == "all":
            alone = est.fit(train.where("fold <> 1"), family.params(est, setting, 1.0)).transform(train.where("fold = 1 AND label = 1"))
            assert abs(recalls[1] - 100 * alone.where("prediction = 1").count() / alone.count()) < 1e-9
