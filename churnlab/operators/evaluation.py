"""Evaluation of labels against predictions and scores.

Counts come from one grouped aggregate. ROC points and areas first collapse
rows to one row per distinct score (map-side combined), then take running
sums in descending score order with ``ranking.running_sums``, which splits
each model's score range over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.operators.ranking import running_sums


def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "label",
                     pred: str = "predicted") -> DataFrame:
    """tn, fp, fn, tp per group."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def _pct(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num * 100.0, den), F.lit(0.0))


def metrics_from_counts(df: DataFrame, places: int | None = 3) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 as percentages; zero denominators give 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    acc = _pct(tp + tn, tn + fp + fn + tp)
    prec = _pct(tp, tp + fp)
    rec = _pct(tp, tp + fn)
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    r = (lambda c: F.round(c, places)) if places is not None else (lambda c: c)
    return df.withColumns({"accuracy": r(acc), "precision": r(prec), "recall": r(rec), "f1": r(f1)})


def classification_metrics(df: DataFrame, by: Sequence[str], label: str = "label",
                           pred: str = "predicted", places: int | None = 3) -> DataFrame:
    out = metrics_from_counts(confusion_counts(df, by, label, pred), places)
    return out.select(*by, "accuracy", "precision", "recall", "f1")


def score_groups(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per group and distinct non-NULL score."""
    return (df.where(F.col(score).isNotNull())
            .groupBy(*by, score)
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))


def _with_key(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn("__all", F.lit(0)), ["__all"]


def roc_curve(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """One point per distinct score t (rates of scores >= t) plus the origin at +Infinity."""
    df, keys = _with_key(df, by)
    g = score_groups(df, keys, label, score)
    cum = running_sums(g, keys, score, ["pos", "neg"], descending=True)
    totals = g.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = cum.join(totals, keys).select(
        *keys, F.col(score).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"))
    origin = totals.select(*keys, F.lit(float("inf")).alias("threshold"),
                           F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    out = pts.unionByName(origin)
    return out.drop("__all") if not by else out


def roc_auc(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """100 x the share of (positive, negative) pairs ranked correctly, ties counting one half.

    Equals the trapezoidal area under ``roc_curve``. NULL when a group lacks a class.
    """
    df, keys = _with_key(df, by)
    g = score_groups(df, keys, label, score)
    cum = running_sums(g, keys, score, ["neg"], descending=True)
    # Negatives strictly below this score = N - negatives at or above it.
    part = cum.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") * 0.5)).alias("__above"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 100.0 * (1.0 - F.col("__above") / (F.col("P").cast("double") * F.col("N"))))
    out = part.select(*keys, auc.alias("auc"))
    return out.drop("__all") if not by else out
