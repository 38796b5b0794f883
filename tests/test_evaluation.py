"""Model evaluation reports and the ROC operators."""

from __future__ import annotations

import math

import pytest

from churnlab.jobs import evaluation as jobs
from churnlab.operators import evaluation
from duck_checks import assert_same_rows, duck_query

CASES = [
    (jobs.confusion_matrix, jobs.CONFUSION_MATRIX_SQL),
    (jobs.classification_metrics, jobs.CLASSIFICATION_METRICS_SQL),
    (jobs.roc_curve, jobs.ROC_CURVE_SQL),
    (jobs.roc_auc, jobs.ROC_AUC_SQL),
    (jobs.compare_models, jobs.COMPARE_MODELS_SQL),
    (jobs.rule_score_evaluation, jobs.RULE_SCORE_EVALUATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_query(data_dir, sql), rel=1e-8, abs_tol=1e-8)


def test_boundary_auc_and_metrics(spark):
    df = spark.createDataFrame([(0, 1.0, 0), (0, 2.0, 1), (1, 2.0, 1), (1, 3.0, 1)],
                               "label int, score double, predicted int")
    auc = evaluation.roc_auc(df, []).first()["auc"]
    assert math.isclose(auc, 87.5)
    m = evaluation.classification_metrics(df, []).first()
    assert (m["accuracy"], m["precision"], m["recall"], m["f1"]) == (75.0, 66.667, 100.0, 80.0)


def test_auc_matches_spark_evaluator(spark, mid_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    from churnlab.sources.tables import model_scores
    s = model_scores(spark, mid_dir).where((F.col("model_name") == "forest_gini_70")
                                          & (F.col("split") == "test") & F.col("score").isNotNull())
    ours = evaluation.roc_auc(s, []).first()["auc"]
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    theirs = ev.evaluate(s.withColumn("label", F.col("label").cast("double")))
    assert math.isclose(ours, 100 * theirs, rel_tol=1e-9)


def test_running_sums_many_ranges(spark):
    from churnlab.operators.ranking import running_sums
    import random
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 500)), 1) for g in ("a", "b") for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, x double, v int").groupBy("g", "x").agg({"v": "sum"}) \
        .withColumnRenamed("sum(v)", "v")
    got = {(r["g"], r["x"]): r["cum_v"] for r in running_sums(df, ["g"], "x", ["v"]).collect()}
    for g in ("a", "b"):
        xs = sorted(x for gg, x, _ in rows if gg == g)
        for x in set(xs):
            assert got[(g, x)] == sum(1 for y in xs if y <= x)
