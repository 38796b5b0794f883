"""Churn model training, tuning, comparison and scoring jobs."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import presets
from churnlab.jobs.current import current_customers
from churnlab.jobs.ingest import ingest_customer_csv
from churnlab.jobs.tables import DEFAULT_RUN_DATE, refined_frame
from churnlab.operators import evaluation, preparation, ranking
from churnlab.plans import abt as abt_plan
from churnlab.plans import backtest, modeling, retention
from churnlab.session import new_work_dir, stored
from churnlab.sources import files
from churnlab.sources import storage
from churnlab.sources.tables import customer_records, table_path


def _test_report(tuned: modeling.TunedModel, data: modeling.PreparedData) -> DataFrame:
    """Scores of the held-out rows under a tuned model."""
    return modeling.scored(tuned, data.test).select("Exited", "score", "predicted")


def _tune_job(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    known = _TRAINED.get(_training_key(spark, data_dir))
    if known is not None:
        # The same split, seed and search space were already run for all families.
        _, tuned_all, data = known
        tuned = tuned_all[family]
    else:
        work = new_work_dir(spark, f"tune_{family}")
        data = modeling.prepare(customer_records(spark, data_dir), work)
        tuned = modeling.tune(data, family)
        tuned.pipeline.write().overwrite().save(f"{work}/model")
    test = _test_report(tuned, data)
    rec = evaluation.classification_metrics(test, [], label="Exited", places=None).select("recall")
    auc = evaluation.roc_auc(test, [], label="Exited").select("auc")
    return rec.crossJoin(auc).select(
        F.lit(family).alias("family"), F.lit(modeling.params_json(tuned.setting)).alias("params"),
        F.lit(tuned.mean_cv_recall).alias("mean_cv_recall"),
        F.col("recall").alias("test_recall"), F.col("auc").alias("test_auc"))


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced logistic regression tuned by cross-validated recall; the model is stored."""
    return _tune_job(spark, data_dir, "logistic_regression")


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced entropy decision tree tuned by cross-validated recall; the model is stored."""
    return _tune_job(spark, data_dir, "decision_tree")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced Gini random forest tuned by cross-validated recall; the model is stored."""
    return _tune_job(spark, data_dir, "random_forest")


def tune_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced linear SVM tuned by cross-validated recall; the model is stored."""
    return _tune_job(spark, data_dir, "linear_svm")


def train_models(spark: SparkSession, records: DataFrame, work: str) -> tuple[DataFrame, dict, modeling.PreparedData]:
    """Tune all four families on one split; returns the comparison and the tuned models.

    Fitted pipelines are stored under ``work/models/<family>`` and the
    confusion matrices under ``work/confusion``.
    """
    data = modeling.prepare(records, work)

    def reported(family: str) -> tuple[tuple, tuple]:
        """Store a tuned model; its row of the comparison and its confusion counts."""
        tuned = tuned_all[family]
        tuned.pipeline.write().overwrite().save(f"{work}/models/{family}")
        test = _test_report(tuned, data)
        mets = evaluation.metrics_from_counts(evaluation.confusion_counts(test, [], label="Exited"), places=None).first()
        auc_train, auc_test = (evaluation.roc_auc(scores.select("Exited", "score"), [], label="Exited").first()["auc"]
                               for scores in (modeling.scored(tuned, data.train), test))
        return ((family, modeling.params_json(tuned.setting), mets["accuracy"], mets["precision"],
                 mets["recall"], mets["f1"], auc_train, auc_test), (family, mets["tn"], mets["fp"], mets["fn"], mets["tp"]))

    # The four searches run side by side, and so do their reports; each submits its own Spark jobs.
    data.train.cache()
    try:
        with ThreadPoolExecutor(max_workers=len(modeling.FAMILIES)) as pool:
            futures = {f: pool.submit(modeling.tune, data, f, cache=False) for f in modeling.FAMILIES}
            tuned_all = {f: fut.result() for f, fut in futures.items()}
            rows, confusions = zip(*pool.map(reported, modeling.FAMILIES))
    finally:
        data.train.unpersist()
    spark.createDataFrame(confusions, "model string, tn bigint, fp bigint, fn bigint, tp bigint") \
        .write.mode("overwrite").parquet(f"{work}/confusion")
    schema = ("model string, best_params string, accuracy double, precision double, recall double, "
              "f1 double, auc_train double, auc_test double")
    return spark.createDataFrame(rows, schema), tuned_all, data


# Trained families per (application, input signature): scoring right after
# training in the same application reuses the stored models.
_TRAINED: dict[tuple, tuple[DataFrame, dict, modeling.PreparedData]] = {}


def _training_key(spark: SparkSession, data_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, data_dir,
            storage.signature(spark, table_path(data_dir, "customer_records")))


def trained_families(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """Comparison and tuned models of the four families over the records in ``data_dir``.

    Training runs once per Spark application and unchanged input files; the
    models and confusion matrices are stored under the shared folder.
    """
    key = _training_key(spark, data_dir)
    if key not in _TRAINED:
        report, tuned, data = train_models(spark, customer_records(spark, data_dir), new_work_dir(spark, "train"))
        _TRAINED[key] = (spark.createDataFrame(report.collect(), report.schema), tuned, data)
    report, tuned, _ = _TRAINED[key]
    return report, tuned


def train_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune four class-balanced families by cross-validated recall and compare them on held-out rows."""
    return trained_families(spark, data_dir)[0]


def trained_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of each trained family on the held-out rows."""
    trained_families(spark, data_dir)
    _, tuned_all, data = _TRAINED[_training_key(spark, data_dir)]
    tests = [_test_report(tuned, data).withColumn("model", F.lit(family)) for family, tuned in tuned_all.items()]
    return evaluation.confusion_counts(reduce(DataFrame.unionByName, tests), ["model"], label="Exited")


def cv_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated recall of every setting tried in the model search, per fold and on average.

    One row per family and setting; ``rank`` 1 marks the highest mean recall
    of a family, and equal means share a rank.
    """
    rows = []
    for family, tuned in trained_families(spark, data_dir)[1].items():
        means = [fmean(recalls) for _, recalls in tuned.candidates]
        for i, (setting, recalls) in enumerate(tuned.candidates):
            rows.append((family, i + 1, modeling.params_json(setting), *recalls, means[i], pstdev(recalls),
                         1 + sum(m > means[i] for m in means)))
    folds = ", ".join(f"recall_fold_{k + 1} double" for k in range(modeling.FOLDS))
    return spark.createDataFrame(rows, f"family string, candidate int, params string, {folds}, "
                                       "mean_recall double, std_recall double, rank int")


def best_model(spark: SparkSession, data_dir: str) -> modeling.TunedModel:
    """The trained family with the highest recall on held-out rows."""
    report, tuned_all = trained_families(spark, data_dir)
    return tuned_all[max(report.collect(), key=lambda r: (r["recall"], r["model"]))["model"]]


def _write_dated(rows: DataFrame, path: str, run_date: dt.date) -> DataFrame:
    """Write rows as the partition of a run date, keeping other dates; returns them read back."""
    dated = rows.withColumn("scored_date", F.lit(run_date))
    files.write_snapshot(dated, path, "scored_date", replace="partition")
    return files.read_snapshot(rows.sparkSession, path, dated.schema, "scored_date", run_date).select(*rows.columns)


def score_current_customers(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                            path: str | None = None) -> DataFrame:
    """Score every current customer with the family of highest test recall.

    The scores are written to the table at ``path`` (by default a new one) as
    those of ``run_date``.
    """
    current = modeling.model_rows(current_customers(customer_records(spark, data_dir)))
    scores = modeling.score_rows(best_model(spark, data_dir), current).select("CustomerId", "score", "predicted")
    return _write_dated(scores, path or f"{new_work_dir(spark, 'scoring')}/scores", run_date)


def score_uploads(tuned: modeling.TunedModel, rows: DataFrame, path: str, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Score uploaded customers; set those aside that lack a model input.

    Returns the scored rows and the rejected ones with the names of their
    ``missing_inputs``. Both are written as those of ``run_date``, to
    ``<path>/scores`` and ``<path>/rejected``. Whether an uploaded customer left
    is not looked at, and a country unseen in training belongs to no level.
    """
    marked = stored(rows.withColumn("missing_inputs", modeling.missing_inputs()), "uploads")
    complete = marked.where(F.size("missing_inputs") == 0)
    scores = modeling.score_rows(tuned, complete).select(*presets.RECORD_ID, "score", "predicted")
    return (_write_dated(scores, f"{path}/scores", run_date),
            _write_dated(marked.where(F.size("missing_inputs") > 0), f"{path}/rejected", run_date))


def score_uploaded_customers(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                             path: str | None = None) -> DataFrame:
    """Score customers of uploaded CSV files with the model trained on recorded customers.

    See ``score_uploads`` for the tables written under ``path`` (by default a new folder).
    """
    rows = ingest_customer_csv(spark, data_dir)
    return score_uploads(best_model(spark, data_dir), rows, path or new_work_dir(spark, "uploads"), run_date)[0]


def retention_call_list(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                        path: str | None = None) -> DataFrame:
    """List current customers likely to leave, riskiest first, with up to three reasons each.

    The list is written to the table at ``path`` (by default a new one) as that of ``run_date``.
    """
    current = modeling.model_rows(current_customers(customer_records(spark, data_dir)))
    calls = retention.call_list(best_model(spark, data_dir), current)
    return _write_dated(calls, path or f"{new_work_dir(spark, 'retention')}/calls", run_date)


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a model trained only on what was known before each quarter does on the quarter's records."""
    return backtest.backtest_by_quarter(customer_records(spark, data_dir))


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the customer attributes by how much shuffling each one harms the best model on held-out rows."""
    tuned = best_model(spark, data_dir)
    _, _, data = _TRAINED[_training_key(spark, data_dir)]
    return modeling.permutation_influence(tuned, data.held_out, presets.MODEL_INPUTS)


FEATURE_SET_FAMILY = "logistic_regression"


def feature_set_metrics(data: modeling.PreparedData, name: str) -> DataFrame:
    """One row: how well the model family does with a prepared feature set."""
    tuned = modeling.tune(data, FEATURE_SET_FAMILY)
    test = _test_report(tuned, data)
    metrics = evaluation.classification_metrics(test, [], label="Exited", places=None)
    areas = [evaluation.roc_auc(rows.select("Exited", "score"), [], label="Exited").select(F.col("auc").alias(column))
             for rows, column in ((modeling.scored(tuned, data.train), "auc_train"), (test, "auc_test"))]
    return metrics.crossJoin(areas[0]).crossJoin(areas[1]).select(
        F.lit(name).alias("feature_set"), F.lit(tuned.model.numFeatures).alias("inputs"),
        "accuracy", "precision", "recall", "f1", "auc_train", "auc_test")


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the refined table or the banded features predict churn better, on the same held-out customers.

    Logistic regression is tuned and fitted for each set in the same way.
    """
    records, work = customer_records(spark, data_dir), new_work_dir(spark, "feature_sets")
    banded = modeling.prepare(records, f"{work}/banded")
    abt = abt_plan.build_abt(records, DEFAULT_RUN_DATE, ids=presets.RECORD_ID)
    refined = abt_plan.build_refined(abt, DEFAULT_RUN_DATE).drop("processing_date", "refined_date", "Exited")
    other = modeling.with_other_features(banded, refined, f"{work}/refined")
    return feature_set_metrics(banded, "banded").unionByName(feature_set_metrics(other, "refined"))


def banded_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banded, encoded and standardized model input of every record.

    Credit and age bands, a positive-balance flag, product bands and country
    become indicators, gender a sorted code; every feature is standardized
    with population statistics of the whole table, as in the exploratory
    analysis (``plans.modeling.prepare`` learns them on training rows only).
    """
    records = customer_records(spark, data_dir)
    enc = modeling.fit_banded_encoder(records)
    out = modeling.banded_feature_frame(records, enc)
    feats = [f"f_{n}" for n in enc.feature_names()]
    return out.select(*presets.RECORD_ID, "Exited", *feats)


def model_design_matrix(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split the refined table and build its design matrix fitted on the training rows.

    Numeric inputs are imputed with 0, dropped when constant on the
    training rows and standardized; text and 0/1 inputs are imputed with
    'missing' and one-hot encoded with the training levels.
    """
    refined = refined_frame(spark, data_dir)
    work = new_work_dir(spark, "design")
    split = ranking.seeded_split(refined, 0.2, seed)
    split.write.mode("overwrite").parquet(work)
    split = spark.read.parquet(work)
    inputs = split.drop("CustomerId", "processing_date", "refined_date", "Exited", "split")
    roles = {r["column"]: r["role"] for r in preparation.column_roles(inputs).collect()}
    numeric = [c for c in inputs.columns if roles[c] == "numeric"]
    categorical = [c for c in inputs.columns if roles[c] != "numeric"]
    train = split.where(F.col("split") == "train")
    return preparation.design_matrix(split, train, numeric, categorical, keep=["CustomerId", "split", "Exited"])
