"""Evaluation of the scored churn models, and of a fixed rule-based score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab import presets
from churnlab.operators import calibration, evaluation, ranking
from churnlab.operators.current import latest_records
from churnlab.sources.tables import customer_records, model_scores

_BY = ["model_name", "split"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of each model on each split."""
    return evaluation.confusion_counts(model_scores(spark, data_dir), _BY)


CONFUSION_MATRIX_SQL = """
SELECT model_name, split,
       COUNT_IF(label = 0 AND predicted = 0)::BIGINT AS tn, COUNT_IF(label = 0 AND predicted = 1)::BIGINT AS fp,
       COUNT_IF(label = 1 AND predicted = 0)::BIGINT AS fn, COUNT_IF(label = 1 AND predicted = 1)::BIGINT AS tp
FROM model_scores GROUP BY model_name, split
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 per model and split, in percent."""
    return evaluation.classification_metrics(model_scores(spark, data_dir), _BY)


_METRICS_FROM_COUNTS = """
  ROUND(CASE WHEN tn + fp + fn + tp > 0 THEN 100.0 * (tp + tn) / (tn + fp + fn + tp) ELSE 0 END, 3) AS accuracy,
  ROUND(p, 3) AS precision, ROUND(r, 3) AS recall,
  ROUND(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END, 3) AS f1"""

_PR = """CASE WHEN tp + fp > 0 THEN 100.0 * tp / (tp + fp) ELSE 0 END AS p,
         CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) ELSE 0 END AS r"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL}), m AS (SELECT *, {_PR} FROM c)
SELECT model_name, split, {_METRICS_FROM_COUNTS} FROM m
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each model on each split, with the origin."""
    return evaluation.roc_curve(model_scores(spark, data_dir), _BY)


ROC_CURVE_SQL = """
WITH g AS (
  SELECT model_name, split, score, COUNT_IF(label = 1) AS pos, COUNT_IF(label = 0) AS neg
  FROM model_scores WHERE score IS NOT NULL GROUP BY ALL
), c AS (
  SELECT *, SUM(pos) OVER w AS cp, SUM(neg) OVER w AS cn,
         SUM(pos) OVER (PARTITION BY model_name, split) AS P, SUM(neg) OVER (PARTITION BY model_name, split) AS N
  FROM g WINDOW w AS (PARTITION BY model_name, split ORDER BY score DESC)
)
SELECT model_name, split, score AS threshold, CASE WHEN N > 0 THEN cn / N END AS fpr,
       CASE WHEN P > 0 THEN cp / P END AS tpr FROM c
UNION ALL
SELECT model_name, split, 'Infinity'::DOUBLE, CASE WHEN SUM(neg) > 0 THEN 0.0 END,
       CASE WHEN SUM(pos) > 0 THEN 0.0 END FROM g GROUP BY model_name, split
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area x100 of each model, training beside test."""
    auc = evaluation.roc_auc(model_scores(spark, data_dir), _BY)
    return (auc.groupBy("model_name")
            .agg(F.max(F.when(F.col("split") == "train", F.col("auc"))).alias("auc_train"),
                 F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("auc_test")))


_AUC_SQL = """
WITH g AS (
  SELECT {by} score, COUNT_IF(label = 1) AS pos, COUNT_IF(label = 0) AS neg
  FROM {src} WHERE score IS NOT NULL GROUP BY ALL
), c AS (
  SELECT *, SUM(neg) OVER (PARTITION BY {part} ORDER BY score DESC) AS cn FROM g
), a AS (
  SELECT {by} SUM(pos) AS P, SUM(neg) AS N, SUM(pos * (cn - neg * 0.5)) AS above FROM c GROUP BY ALL
)
SELECT {by} CASE WHEN P > 0 AND N > 0 THEN 100.0 * (1 - above / (P * N)) END AS auc FROM a
"""

ROC_AUC_SQL = f"""
WITH s AS ({_AUC_SQL.format(by='model_name, split,', src='model_scores', part='model_name, split')})
SELECT model_name, MAX(CASE WHEN split = 'train' THEN auc END) AS auc_train,
       MAX(CASE WHEN split = 'test' THEN auc END) AS auc_test
FROM s GROUP BY model_name
"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the four models side by side, one row per metric."""
    scores = model_scores(spark, data_dir).where(F.col("split") == "test")
    mets = evaluation.classification_metrics(scores, ["model_name"])
    auc = evaluation.roc_auc(scores, ["model_name"])
    both = mets.join(auc, "model_name", "full")
    metric_names = ["accuracy", "precision", "recall", "f1", "auc"]
    long = both.select("model_name", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metric_names])))
    return (long.groupBy("metric")
            .agg(*[F.max(F.when(F.col("model_name") == m, F.col("value"))).alias(m)
                   for m in presets.MODEL_NAMES]))


COMPARE_MODELS_SQL = f"""
WITH t AS (SELECT * FROM model_scores WHERE split = 'test'),
c AS (
  SELECT model_name,
         COUNT_IF(label = 0 AND predicted = 0) AS tn, COUNT_IF(label = 0 AND predicted = 1) AS fp,
         COUNT_IF(label = 1 AND predicted = 0) AS fn, COUNT_IF(label = 1 AND predicted = 1) AS tp
  FROM t GROUP BY model_name
), m AS (SELECT model_name, {_METRICS_FROM_COUNTS} FROM (SELECT *, {_PR} FROM c)),
a AS ({_AUC_SQL.format(by='model_name,', src='t', part='model_name')}),
long AS (
  SELECT model_name, 'accuracy' AS metric, accuracy AS value FROM m
  UNION ALL SELECT model_name, 'precision', precision FROM m
  UNION ALL SELECT model_name, 'recall', recall FROM m
  UNION ALL SELECT model_name, 'f1', f1 FROM m
  UNION ALL SELECT model_name, 'auc', auc FROM a
)
SELECT metric,
       MAX(CASE WHEN model_name = 'logit_balanced_l2' THEN value END) AS logit_balanced_l2,
       MAX(CASE WHEN model_name = 'tree_entropy_d7' THEN value END) AS tree_entropy_d7,
       MAX(CASE WHEN model_name = 'forest_gini_70' THEN value END) AS forest_gini_70,
       MAX(CASE WHEN model_name = 'linear_svm_c4' THEN value END) AS linear_svm_c4
FROM long GROUP BY metric
"""


def rule_scores(records: DataFrame) -> DataFrame:
    """The fixed rule: score = Age + 15 (1 - IsActiveMember) + 10 NumOfProducts; churn when >= 65."""
    rows = records.where(F.col("Age").isNotNull() & F.col("IsActiveMember").isNotNull()
                         & F.col("NumOfProducts").isNotNull())
    score = F.col("Age") + 15 * (1 - F.col("IsActiveMember")) + 10 * F.col("NumOfProducts")
    return rows.select(F.col("Exited").alias("label"), score.cast("double").alias("score"),
                       F.when(score >= 65, 1).otherwise(0).alias("predicted"))


def rule_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, metrics and ROC area of the fixed rule-based churn score."""
    s = rule_scores(customer_records(spark, data_dir))
    counts = evaluation.metrics_from_counts(evaluation.confusion_counts(s, []))
    auc = evaluation.roc_auc(s, [])
    return counts.crossJoin(auc).select("tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "auc")


RULE_SCORE_EVALUATION_SQL = f"""
WITH s AS (
  SELECT Exited AS label, (Age + 15 * (1 - IsActiveMember) + 10 * NumOfProducts)::DOUBLE AS score,
         CASE WHEN Age + 15 * (1 - IsActiveMember) + 10 * NumOfProducts >= 65 THEN 1 ELSE 0 END AS predicted
  FROM customer_records
  WHERE Age IS NOT NULL AND IsActiveMember IS NOT NULL AND NumOfProducts IS NOT NULL
), c AS (
  SELECT COUNT_IF(label = 0 AND predicted = 0)::BIGINT AS tn, COUNT_IF(label = 0 AND predicted = 1)::BIGINT AS fp,
         COUNT_IF(label = 1 AND predicted = 0)::BIGINT AS fn, COUNT_IF(label = 1 AND predicted = 1)::BIGINT AS tp
  FROM s
), m AS (SELECT tn, fp, fn, tp, {_METRICS_FROM_COUNTS} FROM (SELECT *, {_PR} FROM c)),
a AS ({_AUC_SQL.format(by='', src='s', part='1')})
SELECT m.*, a.auc FROM m, a
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of leaving behind each test score, by the curve that the model's training scores give."""
    scores = model_scores(spark, data_dir).where(calibration.is_finite("score"))
    curves = calibration.fit_curves(scores.where("split = 'train'"), "model_name")
    return calibration.with_probability(scores.where("split = 'test'").select("model_name", "CustomerId", "score", "label"),
                                        curves, "model_name")


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers and balance that a campaign reaches if it contacts customers from the highest score down.

    Customers are cut into tenths by score, equal scores by id; the first tenth is the riskiest.
    """
    scores = model_scores(spark, data_dir).where(F.col("score").isNotNull())
    group = ["model_name", "split"]
    ranked = ranking.row_numbers(scores, group, [F.desc("score"), F.asc("CustomerId")], "r")
    sizes = scores.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    # Whole numbers only, so that tenths end exactly where they should.
    tenth = F.expr("CAST((10 * r + n - 1) DIV n AS INT)")
    balances = latest_records(customer_records(spark, data_dir)).select("CustomerId", "Balance")
    tenths = (ranked.join(sizes, group).withColumn("tenth", tenth).join(balances, "CustomerId", "left")
              .groupBy(*group, "tenth").agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("label") == 1).alias("leavers"),
                                            F.sum("Balance").alias("balance")))
    whole = Window.partitionBy(*group)
    leavers, customers = F.sum("leavers").over(whole), F.sum("customers").over(whole)
    return tenths.select(
        *group, "tenth", "customers", "leavers",
        F.try_divide(F.col("leavers") / F.col("customers"), leavers / customers).alias("lift"),
        F.try_divide(100.0 * F.sum("leavers").over(whole.orderBy("tenth")), leavers).alias("reached_pct"), "balance")


CAMPAIGN_REACH_SQL = """
WITH cur AS (
  SELECT CustomerId, Balance FROM customer_records WHERE CustomerId IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY CustomerId ORDER BY extracted_at DESC, loaded_at DESC, source_file DESC, RowNumber DESC) = 1
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, split ORDER BY score DESC, CustomerId) AS r,
         COUNT(*) OVER (PARTITION BY model_name, split) AS n
  FROM model_scores WHERE score IS NOT NULL
), t AS (
  SELECT model_name, split, ((10 * r + n - 1) // n)::INTEGER AS tenth, COUNT(*)::BIGINT AS customers,
         COUNT_IF(label = 1)::BIGINT AS leavers, SUM(Balance) AS balance
  FROM ranked LEFT JOIN cur USING (CustomerId) GROUP BY ALL
)
SELECT model_name, split, tenth, customers, leavers,
       (leavers / customers) / NULLIF(SUM(leavers) OVER g / SUM(customers) OVER g, 0) AS lift,
       100.0 * SUM(leavers) OVER (PARTITION BY model_name, split ORDER BY tenth) / NULLIF(SUM(leavers) OVER g, 0) AS reached_pct, balance
FROM t WINDOW g AS (PARTITION BY model_name, split)
"""
