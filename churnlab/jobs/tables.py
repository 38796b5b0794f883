"""Analytical base table, wide and refined feature tables, their snapshots and screens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import presets
from churnlab.functions import formatting
from churnlab.operators import features, preparation, segments
from churnlab.plans import abt as abt_plan
from churnlab.session import new_work_dir, stored
from churnlab.sources import files
from churnlab.sources.tables import customer_records

# Run date used when a job is not given one, so reruns give identical snapshots.
DEFAULT_RUN_DATE = dt.date(2026, 7, 1)


def build_abt(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, path: str | None = None) -> DataFrame:
    """Quality-checked ABT written as a dated snapshot; returns the run's snapshot rows.

    The dataset at ``path`` is replaced; without a path, a new one is written.
    """
    run = abt_plan.run_abt_job(customer_records(spark, data_dir), run_date, path or new_work_dir(spark, "abt"))
    return run.table.where(F.col("processing_date") == F.lit(run_date))


ABT_SQL_CTE = """
abt_geo AS (
  SELECT Geography AS g, AVG(EstimatedSalary) AS avg_salary_by_geography,
         COUNT(*)::BIGINT AS customer_count_by_geography
  FROM customer_records GROUP BY Geography
), abt AS (
  SELECT CustomerId, CreditScore, Geography, Gender, Age, Tenure, Balance, NumOfProducts, HasCrCard,
         IsActiveMember, EstimatedSalary,
         CASE WHEN Age < 30 THEN 'Young' WHEN Age BETWEEN 30 AND 50 THEN 'Adult' ELSE 'Senior' END AS age_bucket,
         CASE WHEN Tenure <= 3 THEN 'New customer' WHEN Tenure BETWEEN 4 AND 7 THEN 'Mid tenure'
              ELSE 'Long term' END AS tenure_bucket,
         CASE WHEN EstimatedSalary > 0 THEN Balance / EstimatedSalary END AS balance_to_salary_ratio,
         CASE WHEN Tenure > 0 THEN NumOfProducts::DOUBLE / Tenure END AS products_per_tenure,
         CASE WHEN CreditScore >= 721 THEN 1 ELSE 0 END::INTEGER AS is_high_credit_score,
         CASE WHEN Age > 60 AND Tenure < 2 THEN 1 ELSE 0 END::INTEGER AS is_senior_new_customer,
         avg_salary_by_geography, customer_count_by_geography,
         CASE WHEN Balance = 0 THEN 1 ELSE 0 END::INTEGER AS is_zero_balance,
         CASE WHEN NumOfProducts > 1 THEN 1 ELSE 0 END::INTEGER AS is_multi_product_customer,
         CASE WHEN IsActiveMember = 1 AND HasCrCard = 1 THEN 1 ELSE 0 END::INTEGER AS is_active_with_card,
         Exited, DATE '2026-07-01' AS processing_date
  FROM customer_records LEFT JOIN abt_geo ON Geography IS NOT DISTINCT FROM g
)"""

BUILD_ABT_SQL = f"WITH {ABT_SQL_CTE}\nSELECT * FROM abt"


def abt_frame(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The ABT over all records, unwritten."""
    return abt_plan.build_abt(customer_records(spark, data_dir), run_date)


def refined_frame(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The refined table over all records, unwritten."""
    return abt_plan.build_refined(abt_frame(spark, data_dir, run_date), run_date)


def build_refined_features(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                           path: str | None = None) -> DataFrame:
    """Refined table written as a snapshot partitioned by refined_date; returns it read back.

    The dataset at ``path`` is replaced; without a path, a new one is written.
    """
    abt = abt_frame(spark, data_dir, run_date)
    run = abt_plan.run_refined_job(abt, run_date, path or new_work_dir(spark, "refined"))
    return run.table


REFINED_SQL_CTE = ABT_SQL_CTE + """, q AS (
  SELECT quantile_cont(Balance, 0.5) AS b50, quantile_cont(Balance, 0.75) AS b75,
         quantile_cont(EstimatedSalary, 0.75) AS s75, quantile_cont(Tenure, 0.75) AS t75 FROM abt
), refined AS (
  SELECT CustomerId, CreditScore, Geography, Gender, Age, Tenure, Balance, NumOfProducts, HasCrCard,
         IsActiveMember, EstimatedSalary, age_bucket, tenure_bucket, balance_to_salary_ratio,
         COALESCE(products_per_tenure, NumOfProducts::DOUBLE) AS products_per_tenure,
         is_high_credit_score, is_senior_new_customer, avg_salary_by_geography,
         customer_count_by_geography, is_zero_balance, is_multi_product_customer, is_active_with_card,
         Exited, processing_date,
         2.0::DOUBLE * NumOfProducts + 0.5::DOUBLE * Tenure + 3.0::DOUBLE * IsActiveMember AS relationship_strength,
         (2 * IsActiveMember + NumOfProducts + HasCrCard)::INTEGER AS engagement_index,
         CASE WHEN IsActiveMember = 0 AND Balance > 0 THEN 1 ELSE 0 END::INTEGER AS inactivity_risk_flag,
         CASE WHEN Balance > b75 THEN 1 ELSE 0 END::INTEGER AS high_value_customer,
         CASE WHEN Balance > b75 AND IsActiveMember = 0 THEN 1 ELSE 0 END::INTEGER AS high_balance_inactive,
         CASE WHEN Balance > b75 AND NumOfProducts = 1 THEN 1 ELSE 0 END::INTEGER AS high_value_low_products,
         CASE WHEN Age > 50 AND Balance > b50 THEN 1 ELSE 0 END::INTEGER AS senior_high_balance,
         CASE WHEN IsActiveMember = 0 AND EstimatedSalary > s75 THEN 1 ELSE 0 END::INTEGER AS inactive_high_salary,
         CASE WHEN IsActiveMember = 0 AND NumOfProducts > 1 THEN 1 ELSE 0 END::INTEGER AS inactive_multi_product,
         CASE WHEN IsActiveMember = 0 AND Tenure > t75 THEN 1 ELSE 0 END::INTEGER AS inactive_long_term_customer,
         DATE '2026-07-01' AS refined_date
  FROM abt, q
)"""

BUILD_REFINED_FEATURES_SQL = f"WITH {REFINED_SQL_CTE}\nSELECT * FROM refined"


def wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven exploratory features the refinement drops, per record."""
    return abt_plan.build_wide_features(customer_records(spark, data_dir))


WIDE_FEATURES_SQL = """
WITH g AS (
  SELECT Geography AS g, AVG(Balance) AS mb, STDDEV_SAMP(Balance) AS sb, AVG(EstimatedSalary) AS ms,
         STDDEV_SAMP(EstimatedSalary) AS ss, AVG(CreditScore) AS mc
  FROM customer_records WHERE Geography IS NOT NULL GROUP BY Geography
)
SELECT source_file, RowNumber, CustomerId,
       CASE WHEN sb <> 0 THEN (Balance - mb) / sb END AS balance_zscore_geo,
       CASE WHEN ss <> 0 THEN (EstimatedSalary - ms) / ss END AS salary_zscore_geo,
       CreditScore * Balance AS credit_balance_interaction,
       (CreditScore * NumOfProducts)::INTEGER AS credit_products_interaction,
       CASE WHEN Tenure + 1 <> 0 THEN NumOfProducts::DOUBLE / (Tenure + 1) END AS products_per_year,
       CASE WHEN NumOfProducts + 1 <> 0 THEN Balance / (NumOfProducts + 1) END AS balance_per_product,
       CASE WHEN NumOfProducts + 1 <> 0 THEN EstimatedSalary / (NumOfProducts + 1) END AS salary_per_product,
       CASE WHEN NumOfProducts = 1 THEN 1 ELSE 0 END::INTEGER AS low_relationship_customer,
       CASE WHEN mb + 1 <> 0 THEN Balance / (mb + 1) END AS balance_vs_geo_avg,
       CASE WHEN ms + 1 <> 0 THEN EstimatedSalary / (ms + 1) END AS salary_vs_geo_avg,
       CASE WHEN mc + 1 <> 0 THEN CreditScore / (mc + 1) END AS credit_score_vs_geo_avg
FROM customer_records LEFT JOIN g ON Geography = g
"""


def verify_snapshot(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Write the ABT snapshot, read it back and compare row and column counts."""
    abt = abt_frame(spark, data_dir, run_date)
    path = new_work_dir(spark, "abt_verify")
    files.write_snapshot(abt, path, "processing_date")
    back = files.read_snapshot(spark, path, abt_plan.ABT_SCHEMA)
    return files.verify_snapshot(abt, back)


VERIFY_SNAPSHOT_SQL = """
SELECT COUNT(*)::BIGINT AS input_rows, 24::INTEGER AS input_columns, COUNT(*)::BIGINT AS read_rows,
       24::INTEGER AS read_columns, TRUE AS matches
FROM customer_records
"""


def snapshot_history(spark: SparkSession, data_dir: str,
                     first: dt.date = dt.date(2026, 6, 30), second: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Runs for two dates then the first again, replacing only the rerun date's partition."""
    records = customer_records(spark, data_dir)
    path = new_work_dir(spark, "abt_history")
    for d in (first, second, first):
        abt_plan.run_abt_job(records, d, path, replace="partition")
    table = spark.read.schema(abt_plan.ABT_SCHEMA).parquet(path)
    return table.groupBy("processing_date").agg(F.count(F.lit(1)).alias("rows"))


SNAPSHOT_HISTORY_SQL = """
SELECT d AS processing_date, (SELECT COUNT(*) FROM customer_records)::BIGINT AS rows
FROM (VALUES (DATE '2026-06-30'), (DATE '2026-07-01')) AS t(d)
"""


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined-table columns with fewer than two distinct non-NULL values."""
    return preparation.constant_columns(refined_frame(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each refined-table model input: text, binary or numeric."""
    return preparation.column_roles(model_inputs(refined_frame(spark, data_dir)))


def model_inputs(refined: DataFrame) -> DataFrame:
    """The 31 model input columns of the refined table."""
    return refined.drop("CustomerId", "processing_date", "refined_date", "Exited")


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance after zero imputation of each numeric refined feature, and whether it is kept."""
    inputs = model_inputs(refined_frame(spark, data_dir))
    roles = preparation.column_roles(inputs).where(F.col("role") == "numeric").collect()
    numeric = [r["column"] for r in roles]
    ordered = [c for c in inputs.columns if c in numeric]
    return preparation.variance_filter(inputs, ordered)


CORRELATION_SCREEN_COLUMNS = [
    "CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember",
    "EstimatedSalary", "balance_to_salary_ratio", "products_per_tenure", "is_high_credit_score",
    "is_senior_new_customer", "avg_salary_by_geography", "customer_count_by_geography",
    "is_zero_balance", "is_multi_product_customer", "is_active_with_card",
    "balance_zscore_geo", "salary_zscore_geo", "relationship_strength", "credit_balance_interaction",
    "credit_products_interaction", "products_per_year", "balance_per_product", "salary_per_product",
    "engagement_index", "inactivity_risk_flag", "low_relationship_customer", "high_value_customer",
    "balance_vs_geo_avg", "salary_vs_geo_avg", "credit_score_vs_geo_avg", "high_balance_inactive",
    "high_value_low_products", "senior_high_balance", "inactive_high_salary",
    "inactive_multi_product", "inactive_long_term_customer",
]


def wide_table(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """ABT plus every exploratory and refined feature (45 columns before pruning)."""
    abt = abt_frame(spark, data_dir, run_date)
    wide = (abt.transform(features.group_zscores_and_ratios)
            .transform(features.interactions_and_ratios))
    return features.refinement_features(wide)


def pruned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table without the features that repeat others; what models are built from."""
    return features.prune_features(wide_table(spark, data_dir)).select(
        *abt_plan.ABT_COLUMNS, *abt_plan.REFINED_ADDED)


PRUNED_FEATURES_SQL = f"WITH {REFINED_SQL_CTE}\nSELECT * EXCLUDE (refined_date) FROM refined"


def prune_wide_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Remove the redundant features and show each one's strongest correlation before and after.

    The pruned table replaces the dataset at ``path`` (by default a new one).
    """
    wide = stored(wide_table(spark, data_dir), "wide_features")
    pruned = features.prune_features(wide)
    files.write_snapshot(pruned.select(*abt_plan.ABT_COLUMNS, *abt_plan.REFINED_ADDED), path or new_work_dir(spark, "pruned"),
                         "processing_date")
    removed = [c for c in CORRELATION_SCREEN_COLUMNS if c not in pruned.columns]
    return features.pruning_report(wide, CORRELATION_SCREEN_COLUMNS, removed)


def correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-table features strongly correlated (|r| > 0.85) with an earlier column."""
    return features.correlated_features(wide_table(spark, data_dir), CORRELATION_SCREEN_COLUMNS, 0.85)


def formatted_geography_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by country with thousands separators, percentages and money formatted."""
    prof = segments.segment_profile(customer_records(spark, data_dir), "Geography")
    return prof.select(
        "Geography",
        formatting.thousands("customers").alias("customers"),
        formatting.thousands("leavers").alias("leavers"),
        formatting.percent(F.col("churn_rate") * 100).alias("churn_pct"),
        formatting.money("total_balance").alias("total_balance"),
        formatting.percent(F.col("balance_share_pct")).alias("balance_share_pct"))


FORMATTED_GEOGRAPHY_REPORT_SQL = """
WITH g AS (
  SELECT Geography, COUNT(*) AS customers, COUNT_IF(Exited = 1) AS leavers, SUM(Balance) AS total_balance
  FROM customer_records WHERE Geography IS NOT NULL GROUP BY Geography
), s AS (
  SELECT *, leavers::DOUBLE / customers AS churn_rate,
         100.0 * total_balance / SUM(total_balance) OVER () AS share FROM g
)
SELECT Geography, format('{:,}', customers) AS customers, format('{:,}', leavers) AS leavers,
       format('{:,.2f}', ROUND(churn_rate * 100, 2)) || ' %' AS churn_pct,
       format('{:,.2f}', ROUND(total_balance, 2)) AS total_balance,
       format('{:,.2f}', ROUND(share, 2)) || ' %' AS balance_share_pct
FROM s
"""


def _screen_sql(report: str) -> str:
    """``report`` over ``pairs``: the correlation r of each column col_b with each earlier one col_a."""
    cols = CORRELATION_SCREEN_COLUMNS
    pairs = []
    for j, b in enumerate(cols):
        for i, a in enumerate(cols[:j]):
            pairs.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS ia, "
                f"CASE WHEN REGR_COUNT({b}, {a}) >= 2 AND REGR_SXX({b}, {a}) > 0 AND REGR_SYY({b}, {a}) > 0 "
                f"THEN REGR_SXY({b}, {a}) / SQRT(REGR_SXX({b}, {a}) * REGR_SYY({b}, {a})) END AS r FROM wide")
    return f"""WITH {REFINED_SQL_CTE}, geo AS (
  SELECT Geography AS gg, AVG(Balance) AS mb, STDDEV_SAMP(Balance) AS sb, AVG(EstimatedSalary) AS ms,
         STDDEV_SAMP(EstimatedSalary) AS ss, AVG(CreditScore) AS mc
  FROM abt WHERE Geography IS NOT NULL GROUP BY Geography
), wide AS MATERIALIZED (
  SELECT r.*,
         CASE WHEN sb <> 0 THEN (Balance - mb) / sb END AS balance_zscore_geo,
         CASE WHEN ss <> 0 THEN (EstimatedSalary - ms) / ss END AS salary_zscore_geo,
         CreditScore * Balance AS credit_balance_interaction,
         (CreditScore * NumOfProducts)::INTEGER AS credit_products_interaction,
         CASE WHEN Tenure + 1 <> 0 THEN NumOfProducts::DOUBLE / (Tenure + 1) END AS products_per_year,
         CASE WHEN NumOfProducts + 1 <> 0 THEN Balance / (NumOfProducts + 1) END AS balance_per_product,
         CASE WHEN NumOfProducts + 1 <> 0 THEN EstimatedSalary / (NumOfProducts + 1) END AS salary_per_product,
         CASE WHEN NumOfProducts = 1 THEN 1 ELSE 0 END AS low_relationship_customer,
         CASE WHEN mb + 1 <> 0 THEN Balance / (mb + 1) END AS balance_vs_geo_avg,
         CASE WHEN ms + 1 <> 0 THEN EstimatedSalary / (ms + 1) END AS salary_vs_geo_avg,
         CASE WHEN mc + 1 <> 0 THEN CreditScore / (mc + 1) END AS credit_score_vs_geo_avg
  FROM refined r LEFT JOIN geo ON r.Geography = gg
), pairs AS (
{chr(10).join(('UNION ALL ' if k else '') + p for k, p in enumerate(pairs))}
)
{report}
"""


CORRELATED_FEATURES_SQL = _screen_sql("""SELECT col_b AS feature, arg_min(col_a, (-ABS(r), ia)) AS partner, MAX(ABS(r)) AS max_abs_r
FROM pairs WHERE r IS NOT NULL GROUP BY col_b HAVING MAX(ABS(r)) > 0.85""")

_REMOVED = ", ".join(f"'{c}'" for c in presets.REFINE_DROPS)
PRUNE_WIDE_FEATURES_SQL = _screen_sql(f"""SELECT feature, position::INTEGER AS position, feature IN ({_REMOVED}) AS removed, MAX(ABS(r)) AS max_abs_r,
       MAX(ABS(r)) FILTER (WHERE feature NOT IN ({_REMOVED}) AND col_a NOT IN ({_REMOVED})) AS kept_max_abs_r
FROM (SELECT unnest({CORRELATION_SCREEN_COLUMNS}) AS feature, generate_subscripts({CORRELATION_SCREEN_COLUMNS}, 1) AS position)
LEFT JOIN pairs ON feature = col_b GROUP BY feature, position""")


def _refined_fields():
    return [(f.name, f.dataType.simpleString()) for f in abt_plan.REFINED_SCHEMA.fields]


CONSTANT_COLUMNS_SQL = f"WITH {REFINED_SQL_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", COUNT(DISTINCT "{c}")::BIGINT AS distinct_values FROM refined
HAVING COUNT(DISTINCT "{c}") < 2""" for c, _ in _refined_fields())

_INPUT_FIELDS = [(c, t) for c, t in _refined_fields()
                 if c not in ("CustomerId", "processing_date", "refined_date", "Exited")]


def _role_sql(c: str, t: str) -> str:
    if t == "string":
        return f"""SELECT '{c}' AS "column", 'text' AS role, TRUE AS categorical"""
    binary = f"""MIN("{c}") = 0 AND MAX("{c}") = 1 AND COUNT_IF("{c}" NOT IN (0, 1)) = 0"""
    return (f"""SELECT '{c}' AS "column", CASE WHEN {binary} THEN 'binary' ELSE 'numeric' END AS role,
       COALESCE({binary}, FALSE) AS categorical FROM refined""")


_ROLES_UNION = "\nUNION ALL\n".join(_role_sql(c, t) for c, t in _INPUT_FIELDS)

COLUMN_ROLES_SQL = f"WITH {REFINED_SQL_CTE}\n{_ROLES_UNION}"

VARIANCE_FILTER_SQL = f"WITH {REFINED_SQL_CTE}, roles AS ({_ROLES_UNION}),\nv AS (\n" + \
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", VAR_POP(COALESCE("{c}"::DOUBLE, 0.0)) AS variance FROM refined"""
        for c, t in _INPUT_FIELDS if t != "string") + \
    """\n)\nSELECT v."column", v.variance, v.variance > 0 AS kept
FROM v JOIN roles r ON r."column" = v."column" WHERE r.role = 'numeric'"""
