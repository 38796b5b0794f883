"""Turning scores into probabilities that agree with what was observed.

The curve of a model is the isotonic regression of labels on scores: of all
functions that never fall as the score rises, the one closest to the labels.
Labels are 0 or 1, so n rows give at most about n^(2/3) different steps, and
usually far fewer: a curve is small enough for every task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.session import stored

FITS_AT_ONCE = 4


def is_finite(c: str) -> Column:
    """Whether a number is neither NULL, NaN nor infinite."""
    return F.coalesce(F.abs(c) < float("inf"), F.lit(False))


def fit_curves(scores: DataFrame, by: str, label: str = "label", score: str = "score") -> dict[str, IsotonicRegressionModel]:
    """A probability curve for each value of ``by``, from rows with a finite score.

    Equal scores count as one point with the mean of their labels, so a score
    that very many rows share is one row of the fit.
    """
    points = stored(scores.where(is_finite(score)).groupBy(by, F.col(score).cast("double").alias("score"))
                    .agg(F.avg(label).alias("label"), F.count(F.lit(1)).cast("double").alias("weight")), "score_points")
    names = [r[by] for r in points.select(by).distinct().collect()]
    regression = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight")
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fitted = pool.map(lambda name: regression.fit(points.where(F.col(by) == F.lit(name))), names)
        return dict(zip(names, fitted))


def with_probability(scores: DataFrame, curves: dict[str, IsotonicRegressionModel], by: str, score: str = "score",
                     out: str = "probability") -> DataFrame:
    """Add ``out``: the value of the curve of the row's ``by`` at its score.

    Between two scores of the fit the curve is a straight line, and beyond them
    it keeps its first or last value. Without a curve or a finite score: NULL.
    """
    known = is_finite(score) & F.coalesce(F.col(by).isin(list(curves)), F.lit(False))
    parts = [scores.where(~known).withColumn(out, F.lit(None).cast("double"))]
    for name, curve in curves.items():
        own = scores.where(known & (F.col(by) == F.lit(name))).withColumn("__score", F.col(score).cast("double"))
        valued = curve.transform(own, {curve.featuresCol: "__score", curve.predictionCol: "__value"})
        # The line between two steps may end a rounding error above the second.
        parts.append(valued.withColumn(out, F.least(F.col("__value"), F.lit(1.0))).drop("__score", "__value"))
    return reduce(DataFrame.unionByName, parts)
