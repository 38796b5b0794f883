"""The whole exploratory report as one long table.

Every section is reshaped to ``(section, segment, metric, value)`` and the
sections are stacked. All churn segments, single and combined, come from one
grouped pass over the records; the other sections are computed by their own
operators. The result is small, so it is cheap to keep, diff and chart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import presets
from churnlab.functions import binning
from churnlab.functions.columns import col
from churnlab.jobs.segments import activity_label, balance_groups
from churnlab.operators import normality, profiling, quantiles, segments
from churnlab.sources.tables import customer_records

PROFILE = ["customers", "leavers", "churn_rate", "avg_balance", "total_balance"]


def to_long(df: DataFrame, section: str | Column, key: str | Column | None, metrics: Sequence[str]) -> DataFrame:
    """Reshape a report to (section, segment, metric, value)."""
    name = F.lit(section) if isinstance(section, str) else section
    seg = F.lit(None) if key is None else col(key)
    return df.select(name.alias("section"), seg.cast("string").alias("segment"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))


def joined(*keys: str | Column) -> Column:
    """Several keys as one segment name; NULL when any key is NULL."""
    parts = [col(k).cast("string") for k in keys]
    return reduce(lambda a, b: F.concat(a, F.lit(" / "), b), parts)


def segment_sections(df: DataFrame, sections: Mapping[str, Column]) -> DataFrame:
    """Churn and balance profile of every segment of every section, in one grouped pass."""
    keys = F.array(*[F.struct(F.lit(name).alias("section"), key.cast("string").alias("segment"))
                     for name, key in sections.items()])
    rows = df.select("Exited", "Balance", F.inline(keys)).where(F.col("segment").isNotNull())
    profile = rows.groupBy("section", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("Exited") == 1).alias("leavers"),
        F.avg("Balance").alias("avg_balance"), F.sum("Balance").alias("total_balance"))
    profile = profile.withColumn("churn_rate", F.col("leavers") / F.col("customers"))
    return to_long(profile, F.col("section"), "segment", PROFILE)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles, normality tests and churn segments of the raw customer records, stacked."""
    df = customer_records(spark, data_dir)
    binned = quantiles.quantile_bins(df, "Balance", 10, "balance_bin")
    binned = balance_groups(quantiles.quantile_bins(binned, "CreditScore", 5, "credit_bin"))
    age, activity = binning.age_group(), activity_label()
    churn = segment_sections(binned, {
        "churn_by_geography": F.col("Geography"),
        "churn_by_gender": F.col("Gender"),
        "churn_by_products": F.col("NumOfProducts"),
        "churn_by_activity": activity,
        "churn_by_age_group": age,
        "churn_by_tenure_group": binning.tenure_group(),
        "churn_by_balance_decile": F.col("balance_bin"),
        "churn_by_credit_quintile": binning.label_of(F.col("credit_bin"), presets.CREDIT_QUINTILE_LABELS),
        "churn_by_age_and_products": joined(age, "NumOfProducts"),
        "churn_by_balance_and_activity": joined("balance_group", activity),
        "strategic_segments": joined("NumOfProducts", activity),
        "risk_segments": joined("Geography", age, "NumOfProducts", activity),
    })
    parts = [
        to_long(profiling.column_metadata(df), "column_metadata", joined("column", "data_type"),
                ["distinct_values", "nulls", "null_pct"]),
        to_long(profiling.duplicate_count(df), "duplicate_rows", None,
                ["rows", "distinct_rows", "repeated_rows", "repeated_pct"]),
        to_long(profiling.describe_numeric(df, presets.NUMERIC_PROFILE_COLUMNS), "describe_numeric",
                "column", ["n", "mean", "std", "min", "q25", "median", "q75", "max"]),
        # The segment names the column and its most frequent value.
        to_long(profiling.describe_categorical(df, presets.TEXT_PROFILE_COLUMNS), "describe_categorical",
                joined("column", "top"), ["n", "distinct_values", "top_n"]),
        to_long(profiling.iqr_outliers(df, presets.NUMERIC_PROFILE_COLUMNS), "iqr_outliers",
                "column", ["q1", "q3", "lower", "upper", "below", "above", "pct"]),
        to_long(normality.dagostino_test(df, presets.CONTINUOUS_COLUMNS), "dagostino_normality",
                "column", ["n", "skewness", "kurtosis", "k2", "p_value"]),
        to_long(normality.shapiro_test(df, presets.CONTINUOUS_COLUMNS), "shapiro_wilk_normality",
                "column", ["n", "w", "p_value"]),
        to_long(segments.churn_rate(df), "churn_rate", None, ["customers", "leavers", "churn_rate"]),
        to_long(segments.class_distribution(df), "class_distribution", "Exited", ["n", "pct"]),
        to_long(segments.financial_impact(df), "financial_impact", None,
                ["total_balance", "leavers_balance", "stayers_balance", "leavers_share_pct",
                 "stayers_share_pct", "leavers_avg_balance", "stayers_avg_balance"]),
        to_long(segments.value_stats_by_class(df), "balance_by_class", "Exited",
                ["mean_balance", "max_balance", "min_balance", "n"]),
        churn,
    ]
    return reduce(DataFrame.unionByName, parts)
