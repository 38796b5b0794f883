"""Model preparation reports over the customer records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import presets
from churnlab.operators import preparation
from churnlab.sources.tables import customer_records

# Records extracted before this instant are the fitting rows of the one-hot levels.
ONE_HOT_FIT_BEFORE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded split of every record: exactly ceil(0.2 n) 'test' rows, the rest 'train'."""
    out = preparation.train_test_split(customer_records(spark, data_dir), 0.2, seed)
    return out.select(*presets.RECORD_ID, "split")


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Five cross-validation folds with equal churn-class proportions."""
    out = preparation.stratified_folds(customer_records(spark, data_dir), "Exited", 5, seed)
    return out.select(*presets.RECORD_ID, "Exited", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced weight N / (K n) per churn class."""
    return preparation.balanced_weights(customer_records(spark, data_dir), "Exited")


CLASS_WEIGHTS_SQL = """
SELECT Exited, COUNT(*)::BIGINT AS n,
       SUM(COUNT(*)) OVER () / (COUNT(*) OVER () * COUNT(*)) AS weight
FROM customer_records GROUP BY Exited
"""

_NUMERIC = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "EstimatedSalary"]
_CATEGORICAL = ["Geography", "Gender", "HasCrCard", "IsActiveMember"]


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numbers become 0, missing categories 'missing'."""
    df = customer_records(spark, data_dir).select(*presets.RECORD_ID, *_NUMERIC, *_CATEGORICAL)
    return preparation.impute_constant(df, _NUMERIC, _CATEGORICAL)


IMPUTE_CONSTANT_SQL = "SELECT source_file, RowNumber, CustomerId, " + ", ".join(
    [f"COALESCE({c}::DOUBLE, 0.0) AS {c}" for c in _NUMERIC]
    + [f"COALESCE({c}::VARCHAR, 'missing') AS {c}" for c in _CATEGORICAL]) + " FROM customer_records"


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the numeric columns."""
    df = customer_records(spark, data_dir).select(*presets.RECORD_ID, *_NUMERIC)
    return preparation.standardize(df, _NUMERIC).select(*presets.RECORD_ID, *[f"z_{c}" for c in _NUMERIC])


STANDARDIZE_SQL = ("WITH s AS (SELECT " + ", ".join(
    f"AVG({c}) AS m_{c}, STDDEV_POP({c}) AS s_{c}" for c in _NUMERIC) + " FROM customer_records)\n"
    "SELECT source_file, RowNumber, CustomerId, " + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}"
        for c in _NUMERIC) + " FROM customer_records, s")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and gender indicators with levels learned on records extracted before 2026."""
    df = customer_records(spark, data_dir)
    fit = df.where(F.col("extracted_at") < F.lit(ONE_HOT_FIT_BEFORE))
    names = {"Geography": "geography_onehot", "Gender": "gender_onehot"}
    return preparation.one_hot(df, fit, names).select(*presets.RECORD_ID, *names.values())


ONE_HOT_ENCODE_SQL = """
WITH lv AS (
  SELECT (SELECT list_sort(list(DISTINCT Geography)) FROM customer_records
          WHERE Geography IS NOT NULL AND extracted_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS geo,
         (SELECT list_sort(list(DISTINCT Gender)) FROM customer_records
          WHERE Gender IS NOT NULL AND extracted_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS gen
)
SELECT source_file, RowNumber, CustomerId,
       list_transform(geo, lambda l: CASE WHEN Geography = l THEN 1 ELSE 0 END)::INTEGER[] AS geography_onehot,
       list_transform(gen, lambda l: CASE WHEN Gender = l THEN 1 ELSE 0 END)::INTEGER[] AS gender_onehot
FROM customer_records, lv
"""


def label_encode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender as its zero-based position among the sorted levels."""
    df = customer_records(spark, data_dir)
    return preparation.label_codes(df, "Gender", "gender_code").select(*presets.RECORD_ID, "Gender", "gender_code")


LABEL_ENCODE_GENDER_SQL = """
WITH lv AS (SELECT list_sort(list(DISTINCT Gender)) AS l FROM customer_records WHERE Gender IS NOT NULL)
SELECT source_file, RowNumber, CustomerId, Gender,
       CASE WHEN Gender IS NOT NULL THEN list_position(l, Gender) - 1 END::INTEGER AS gender_code
FROM customer_records, lv
"""
