"""Churn segment reports over all customer records.

Copies and repeated customers count as rows in every report here; keys
compare exactly, so text variants such as ``france`` form their own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import presets
from churnlab.functions import binning
from churnlab.functions.columns import map_labels, utc_month
from churnlab.operators import quantiles, segments
from churnlab.sources.tables import customer_records


def _profile_sql(key_expr: str, key_name: str, share: bool = True, where: str = "TRUE",
                 source: str = "customer_records") -> str:
    share_col = (",\n       100.0 * total_balance / SUM(total_balance) OVER () AS balance_share_pct"
                 if share else "")
    return f"""
WITH keyed AS (
  SELECT {key_expr} AS {key_name}, Exited, Balance FROM {source} WHERE {where}
), g AS (
  SELECT {key_name}, COUNT(*)::BIGINT AS customers, COUNT_IF(Exited = 1)::BIGINT AS leavers,
         AVG(Balance) AS avg_balance, SUM(Balance) AS total_balance
  FROM keyed WHERE {key_name} IS NOT NULL GROUP BY {key_name}
)
SELECT {key_name}, customers, leavers, leavers::DOUBLE / customers AS churn_rate,
       avg_balance, total_balance{share_col}
FROM g
"""


AGE_GROUP_SQL_EXPR = """CASE WHEN Age > 18 AND Age <= 30 THEN '18-30'
            WHEN Age > 30 AND Age <= 40 THEN '31-40'
            WHEN Age > 40 AND Age <= 50 THEN '41-50'
            WHEN Age > 50 AND Age <= 60 THEN '51-60'
            WHEN Age > 60 AND Age <= 100 THEN '61+' END"""

TENURE_GROUP_SQL_EXPR = """CASE WHEN Tenure >= 0 AND Tenure < 2 THEN '0-1'
            WHEN Tenure >= 2 AND Tenure < 4 THEN '2-3'
            WHEN Tenure >= 4 AND Tenure < 6 THEN '4-5'
            WHEN Tenure >= 6 AND Tenure < 8 THEN '6-7'
            WHEN Tenure >= 8 AND Tenure < 10 THEN '8-9'
            WHEN Tenure >= 10 THEN '10+' END"""


def churn_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and balance profile by country of residence."""
    return segments.segment_profile(customer_records(spark, data_dir), "Geography")


CHURN_BY_GEOGRAPHY_SQL = _profile_sql("Geography", "Geography")


def churn_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and balance profile by gender."""
    return segments.segment_profile(customer_records(spark, data_dir), "Gender")


CHURN_BY_GENDER_SQL = _profile_sql("Gender", "Gender")


def churn_by_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and balance profile by number of products held."""
    return segments.segment_profile(customer_records(spark, data_dir), "NumOfProducts")


CHURN_BY_PRODUCTS_SQL = _profile_sql("NumOfProducts", "NumOfProducts")


def activity_label() -> Column:
    """``active`` or ``inactive``; NULL for any other code."""
    return map_labels("IsActiveMember", {0: "inactive", 1: "active"})


def churn_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and balance profile of active against inactive members."""
    return segments.segment_profile(customer_records(spark, data_dir), activity_label(), "activity")


CHURN_BY_ACTIVITY_SQL = _profile_sql(
    "CASE WHEN IsActiveMember = 0 THEN 'inactive' WHEN IsActiveMember = 1 THEN 'active' END",
    "activity")


def churn_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and balance profile by age group; ages outside (18, 100] are left out."""
    return segments.segment_profile(customer_records(spark, data_dir), binning.age_group(),
                                    "age_group", share=False)


CHURN_BY_AGE_GROUP_SQL = _profile_sql(AGE_GROUP_SQL_EXPR, "age_group", share=False)


def churn_by_tenure_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and balance profile by tenure group."""
    return segments.segment_profile(customer_records(spark, data_dir), binning.tenure_group(),
                                    "tenure_group")


CHURN_BY_TENURE_GROUP_SQL = _profile_sql(TENURE_GROUP_SQL_EXPR, "tenure_group")


def _with_quantile_bin(df: DataFrame, col: str, q: int, name: str) -> DataFrame:
    return quantiles.quantile_bins(df, col, q, name)


def churn_by_balance_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and balance profile by equal-frequency balance decile (repeated edges merged)."""
    df = _with_quantile_bin(customer_records(spark, data_dir), "Balance", 10, "balance_bin")
    return segments.segment_profile(df, "balance_bin")


def _edges_sql(col: str, q: int) -> str:
    probs = ", ".join(str(k / q) for k in range(q + 1))
    return (f"SELECT list_distinct(list_sort(quantile_cont({col}, [{probs}]))) AS edges "
            f"FROM customer_records WHERE {col} IS NOT NULL")


def _bin_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL THEN GREATEST("
            f"len(list_filter(edges, lambda e: e < {col})) - 1, 0) END")


CHURN_BY_BALANCE_DECILE_SQL = f"""
WITH e AS ({_edges_sql('Balance', 10)}),
binned AS (
  SELECT {_bin_sql('Balance')}::INTEGER AS balance_bin, Exited, Balance
  FROM customer_records, e
)
""" + _profile_sql("balance_bin", "balance_bin", source="binned").replace("WITH keyed", ", keyed")


def churn_by_credit_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and balance profile by credit score quintile, labelled very low to excellent."""
    df = _with_quantile_bin(customer_records(spark, data_dir), "CreditScore", 5, "__bin")
    label = binning.label_of(F.col("__bin"), presets.CREDIT_QUINTILE_LABELS)
    return segments.segment_profile(df, label, "credit_quintile")


CHURN_BY_CREDIT_QUINTILE_SQL = f"""
WITH e AS ({_edges_sql('CreditScore', 5)}),
binned AS (
  SELECT ['very low', 'low', 'medium', 'good', 'excellent'][{_bin_sql('CreditScore')} + 1]
           AS credit_quintile, Exited, Balance
  FROM customer_records, e
)
""" + _profile_sql("credit_quintile", "credit_quintile", source="binned").replace("WITH keyed", ", keyed")


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall churn: customers, leavers and the share who left."""
    return segments.churn_rate(customer_records(spark, data_dir))


CHURN_RATE_SQL = """
SELECT COUNT(*)::BIGINT AS customers, COUNT_IF(Exited = 1)::BIGINT AS leavers,
       CASE WHEN COUNT(*) > 0 THEN COUNT_IF(Exited = 1)::DOUBLE / COUNT(*) END AS churn_rate
FROM customer_records
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage of rows in each churn class."""
    return segments.class_distribution(customer_records(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT Exited, COUNT(*)::BIGINT AS n, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM customer_records GROUP BY Exited
"""


def financial_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance held by leavers against stayers: totals, shares and means."""
    return segments.financial_impact(customer_records(spark, data_dir))


FINANCIAL_IMPACT_SQL = """
WITH t AS (
  SELECT SUM(Balance) AS total_balance,
         SUM(CASE WHEN Exited = 1 THEN Balance END) AS leavers_balance,
         SUM(CASE WHEN Exited = 0 THEN Balance END) AS stayers_balance,
         AVG(CASE WHEN Exited = 1 THEN Balance END) AS leavers_avg_balance,
         AVG(CASE WHEN Exited = 0 THEN Balance END) AS stayers_avg_balance
  FROM customer_records
)
SELECT total_balance, leavers_balance, stayers_balance,
       CASE WHEN total_balance <> 0 THEN 100.0 * leavers_balance / total_balance END AS leavers_share_pct,
       CASE WHEN total_balance <> 0 THEN 100.0 * stayers_balance / total_balance END AS stayers_share_pct,
       leavers_avg_balance, stayers_avg_balance
FROM t
"""


def balance_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum, minimum and count of balances for leavers and stayers."""
    return segments.value_stats_by_class(customer_records(spark, data_dir))


BALANCE_STATS_BY_CLASS_SQL = """
SELECT Exited, AVG(Balance) AS mean_balance, MAX(Balance) AS max_balance,
       MIN(Balance) AS min_balance, COUNT(Balance)::BIGINT AS n
FROM customer_records GROUP BY Exited
"""


def churn_pivot_age_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by age group against number of products (1 to 4), as a grid."""
    df = customer_records(spark, data_dir).where(F.col("NumOfProducts").between(1, 4))
    return segments.rate_pivot(df, binning.age_group(), "age_group", "NumOfProducts",
                               [1, 2, 3, 4], ["rate_1", "rate_2", "rate_3", "rate_4"])


CHURN_PIVOT_AGE_PRODUCTS_SQL = f"""
WITH k AS (
  SELECT {AGE_GROUP_SQL_EXPR} AS age_group, NumOfProducts, Exited FROM customer_records
  WHERE NumOfProducts BETWEEN 1 AND 4
)
SELECT age_group,
       AVG(CASE WHEN NumOfProducts = 1 THEN (Exited = 1)::INT END)::DOUBLE AS rate_1,
       AVG(CASE WHEN NumOfProducts = 2 THEN (Exited = 1)::INT END)::DOUBLE AS rate_2,
       AVG(CASE WHEN NumOfProducts = 3 THEN (Exited = 1)::INT END)::DOUBLE AS rate_3,
       AVG(CASE WHEN NumOfProducts = 4 THEN (Exited = 1)::INT END)::DOUBLE AS rate_4
FROM k WHERE age_group IS NOT NULL GROUP BY age_group
"""


def balance_groups(df: DataFrame) -> DataFrame:
    """Add ``balance_group`` (quartile groups, or equal widths when edges repeat) and ``edge_rule``."""
    return quantiles.quantile_or_equal_width_bins(df, "Balance", presets.BALANCE_GROUP_LABELS,
                                                  "balance_group", "edge_rule")


BALANCE_GROUPS_SQL_CTE = """
q AS (
  SELECT quantile_cont(Balance, [0.0, 0.25, 0.5, 0.75, 1.0]) AS qs FROM customer_records
), e AS (
  SELECT CASE WHEN len(list_distinct(qs)) = 5 THEN qs
              ELSE [qs[1], qs[1] + (qs[5] - qs[1]) * 0.25, qs[1] + (qs[5] - qs[1]) * 0.5,
                    qs[1] + (qs[5] - qs[1]) * 0.75, qs[1] + (qs[5] - qs[1]) * 1.0] END AS edges,
         CASE WHEN len(list_distinct(qs)) = 5 THEN 'quartile' ELSE 'equal_width' END AS edge_rule
  FROM q
), grouped AS (
  SELECT c.*, ['Low', 'Medium', 'High', 'Very High'][
           CASE WHEN Balance IS NOT NULL THEN GREATEST(len(list_filter(edges, lambda x: x < Balance)) - 1, 0) END + 1
         ] AS balance_group, edge_rule
  FROM customer_records c, e
)"""


def churn_pivot_balance_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by balance quartile group against member activity."""
    df = balance_groups(customer_records(spark, data_dir))
    return segments.rate_pivot(df, "balance_group", "balance_group", "IsActiveMember",
                               [0, 1], ["inactive_rate", "active_rate"])


CHURN_PIVOT_BALANCE_ACTIVITY_SQL = f"""
WITH {BALANCE_GROUPS_SQL_CTE}
SELECT balance_group,
       AVG(CASE WHEN IsActiveMember = 0 THEN (Exited = 1)::INT END)::DOUBLE AS inactive_rate,
       AVG(CASE WHEN IsActiveMember = 1 THEN (Exited = 1)::INT END)::DOUBLE AS active_rate
FROM grouped WHERE balance_group IS NOT NULL GROUP BY balance_group
"""


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and size of every observed country, age group, products and activity segment."""
    df = customer_records(spark, data_dir).withColumn("age_group", binning.age_group())
    return segments.risk_segments(df, ["Geography", "age_group", "NumOfProducts", "IsActiveMember"])


RISK_SEGMENTS_SQL = f"""
WITH k AS (SELECT Geography, {AGE_GROUP_SQL_EXPR} AS age_group, NumOfProducts, IsActiveMember, Exited
           FROM customer_records)
SELECT Geography, age_group, NumOfProducts, IsActiveMember,
       AVG((Exited = 1)::INT)::DOUBLE AS churn_rate, COUNT(*)::BIGINT AS customers
FROM k
WHERE Geography IS NOT NULL AND age_group IS NOT NULL AND NumOfProducts IS NOT NULL
  AND IsActiveMember IS NOT NULL
GROUP BY ALL
ORDER BY churn_rate DESC, Geography, age_group, NumOfProducts, IsActiveMember
"""


def risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each products and activity pair, churn rate of country against age group."""
    df = customer_records(spark, data_dir).withColumn("age_group", binning.age_group())
    df = df.where(F.col("NumOfProducts").isNotNull() & F.col("IsActiveMember").isNotNull()
                  & F.col("Geography").isNotNull() & F.col("age_group").isNotNull())
    exited = F.when(F.col("Exited") == 1, 1.0).otherwise(0.0)
    names = ["rate_18_30", "rate_31_40", "rate_41_50", "rate_51_60", "rate_61_plus"]
    cells = [F.avg(F.when(F.col("age_group") == label, exited)).alias(n)
             for (_, _, label), n in zip(presets.AGE_GROUPS, names)]
    return df.groupBy("NumOfProducts", "IsActiveMember", "Geography").agg(*cells)


RISK_GRID_SQL = f"""
WITH k AS (SELECT NumOfProducts, IsActiveMember, Geography, {AGE_GROUP_SQL_EXPR} AS age_group,
                  (Exited = 1)::INT AS e FROM customer_records)
SELECT NumOfProducts, IsActiveMember, Geography,
       AVG(CASE WHEN age_group = '18-30' THEN e END)::DOUBLE AS rate_18_30,
       AVG(CASE WHEN age_group = '31-40' THEN e END)::DOUBLE AS rate_31_40,
       AVG(CASE WHEN age_group = '41-50' THEN e END)::DOUBLE AS rate_41_50,
       AVG(CASE WHEN age_group = '51-60' THEN e END)::DOUBLE AS rate_51_60,
       AVG(CASE WHEN age_group = '61+' THEN e END)::DOUBLE AS rate_61_plus
FROM k
WHERE NumOfProducts IS NOT NULL AND IsActiveMember IS NOT NULL AND Geography IS NOT NULL
  AND age_group IS NOT NULL
GROUP BY ALL
"""


def strategic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and customer count by number of products and activity."""
    return segments.grouped_rates(customer_records(spark, data_dir),
                                  ["NumOfProducts", "IsActiveMember"], count_col="CustomerId")


STRATEGIC_SEGMENTS_SQL = """
SELECT NumOfProducts, IsActiveMember, AVG((Exited = 1)::INT)::DOUBLE AS churn_rate,
       COUNT(CustomerId)::BIGINT AS customers
FROM customer_records WHERE NumOfProducts IS NOT NULL AND IsActiveMember IS NOT NULL
GROUP BY ALL
"""


def products_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products against activity, holding both churn rate and customer count."""
    return segments.rate_and_count_grid(customer_records(spark, data_dir), "NumOfProducts",
                                        "IsActiveMember", [0, 1], ["inactive", "active"])


PRODUCTS_ACTIVITY_GRID_SQL = """
SELECT NumOfProducts,
       AVG(CASE WHEN IsActiveMember = 0 THEN (Exited = 1)::INT END)::DOUBLE AS inactive_rate,
       AVG(CASE WHEN IsActiveMember = 1 THEN (Exited = 1)::INT END)::DOUBLE AS active_rate,
       NULLIF(COUNT_IF(IsActiveMember = 0), 0)::BIGINT AS inactive_customers,
       NULLIF(COUNT_IF(IsActiveMember = 1), 0)::BIGINT AS active_customers
FROM customer_records WHERE NumOfProducts IS NOT NULL GROUP BY NumOfProducts
"""


def churn_by_extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and balance per UTC extract month and country."""
    return segments.churn_trend(customer_records(spark, data_dir), utc_month("extracted_at"), "Geography")


CHURN_BY_EXTRACT_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE) AS month, Geography,
       COUNT(*)::BIGINT AS customers, COUNT_IF(Exited = 1)::BIGINT AS leavers,
       COUNT_IF(Exited = 1)::DOUBLE / COUNT(*) AS churn_rate, SUM(Balance) AS total_balance
FROM customer_records WHERE Geography IS NOT NULL GROUP BY ALL
"""


def churn_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn for every combination of country, gender and activity, with all subtotals."""
    return segments.segment_cube(customer_records(spark, data_dir),
                                 ["Geography", "Gender", "IsActiveMember"])


CHURN_SEGMENT_CUBE_SQL = """
SELECT GROUPING(Geography) = 0 AS by_geography, GROUPING(Gender) = 0 AS by_gender,
       GROUPING(IsActiveMember) = 0 AS by_activity, Geography, Gender, IsActiveMember,
       COUNT(*)::BIGINT AS customers, COUNT_IF(Exited = 1)::BIGINT AS leavers,
       COUNT_IF(Exited = 1)::DOUBLE / COUNT(*) AS churn_rate
FROM customer_records
WHERE Geography IS NOT NULL AND Gender IS NOT NULL AND IsActiveMember IS NOT NULL
GROUP BY CUBE (Geography, Gender, IsActiveMember)
"""
