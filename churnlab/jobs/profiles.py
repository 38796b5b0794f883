"""Profiles, distributions, bands, samples and approximate summaries of the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import presets
from churnlab.functions import binning
from churnlab.jobs.segments import AGE_GROUP_SQL_EXPR, BALANCE_GROUPS_SQL_CTE, TENURE_GROUP_SQL_EXPR, balance_groups
from churnlab.operators import drift, profiling, quantiles, sampling
from churnlab.sources.tables import customer_records
from churnlab.functions.columns import utc_month


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, distinct values, NULL count and NULL share of every record column."""
    return profiling.column_metadata(customer_records(spark, data_dir))


_TYPES = {"RowNumber": "bigint", "CustomerId": "bigint", "Surname": "string", "CreditScore": "int",
          "Geography": "string", "Gender": "string", "Age": "int", "Tenure": "int",
          "Balance": "double", "NumOfProducts": "int", "HasCrCard": "int", "IsActiveMember": "int",
          "EstimatedSalary": "double", "Exited": "int", "source_file": "string",
          "extracted_at": "timestamp", "loaded_at": "timestamp"}

COLUMN_METADATA_SQL = _union([
    f"""SELECT '{c}' AS "column", '{t}' AS data_type, COUNT(DISTINCT "{c}")::BIGINT AS distinct_values,
       COUNT_IF("{c}" IS NULL)::BIGINT AS nulls,
       CASE WHEN COUNT(*) > 0 THEN ROUND(100.0 * COUNT_IF("{c}" IS NULL) / COUNT(*), 2) END AS null_pct
FROM customer_records""" for c, t in _TYPES.items()])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of the categorical and small-integer columns."""
    return profiling.value_counts(customer_records(spark, data_dir), presets.VALUE_COUNT_COLUMNS)


VALUE_COUNTS_SQL = _union([
    f"""SELECT '{c}' AS "column", CAST("{c}" AS VARCHAR) AS value, COUNT(*)::BIGINT AS n
FROM customer_records WHERE "{c}" IS NOT NULL GROUP BY 2""" for c in presets.VALUE_COUNT_COLUMNS])


def count_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category value and churn class."""
    return profiling.value_counts(customer_records(spark, data_dir), presets.CATEGORY_COLUMNS,
                                  by=["Exited"])


COUNT_BY_CLASS_SQL = _union([
    f"""SELECT '{c}' AS "column", CAST("{c}" AS VARCHAR) AS value, Exited, COUNT(*)::BIGINT AS n
FROM customer_records WHERE "{c}" IS NOT NULL GROUP BY 2, 3""" for c in presets.CATEGORY_COLUMNS])


BAND_COLUMNS = ["credit_band", "age_band", "has_balance", "product_band"]


def band_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers and stayers in each credit, age, balance and product band of the models."""
    records = customer_records(spark, data_dir)
    banded = records.select("Exited", *[getattr(binning, c)().alias(c) for c in BAND_COLUMNS])
    return (profiling.value_counts(banded, BAND_COLUMNS, by=["Exited"])
            .select("column", F.col("value").alias("band"), "Exited", "n"))


BAND_COUNTS_BY_CLASS_SQL = """
WITH banded AS (
  SELECT Exited,
         CASE WHEN CreditScore <= 0 THEN NULL WHEN CreditScore <= 301 THEN 'very_low' WHEN CreditScore <= 501 THEN 'low'
              WHEN CreditScore <= 701 THEN 'good' WHEN CreditScore > 701 THEN 'excellent' END AS credit_band,
         CASE WHEN Age <= 17 THEN NULL WHEN Age <= 25 THEN '18_24' WHEN Age <= 35 THEN '25_34' WHEN Age <= 45 THEN '35_44'
              WHEN Age <= 55 THEN '45_54' WHEN Age <= 65 THEN '55_64' WHEN Age > 65 THEN '65_More' END AS age_band,
         CASE WHEN Balance > 0 THEN '1' ELSE '0' END AS has_balance,
         CASE WHEN NumOfProducts = 1 THEN '1_Product' WHEN NumOfProducts = 2 THEN '2_Products'
              WHEN NumOfProducts >= 3 THEN '3_MoreProducts' END AS product_band
  FROM customer_records)
SELECT "column", band, Exited, COUNT(*)::BIGINT AS n
FROM (UNPIVOT banded ON credit_band, age_band, has_balance, product_band INTO NAME "column" VALUE band)
GROUP BY ALL
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample std, min, quartiles and max of each numeric column."""
    return profiling.describe_numeric(customer_records(spark, data_dir), presets.NUMERIC_PROFILE_COLUMNS)


DESCRIBE_NUMERIC_SQL = _union([
    f"""SELECT '{c}' AS "column", COUNT("{c}")::BIGINT AS n, AVG("{c}")::DOUBLE AS mean,
       STDDEV_SAMP("{c}") AS std, MIN("{c}")::DOUBLE AS min,
       quantile_cont("{c}"::DOUBLE, 0.25) AS q25, quantile_cont("{c}"::DOUBLE, 0.5) AS median,
       quantile_cont("{c}"::DOUBLE, 0.75) AS q75, MAX("{c}")::DOUBLE AS max
FROM customer_records""" for c in presets.NUMERIC_PROFILE_COLUMNS])


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values and most frequent value of each text column."""
    return profiling.describe_categorical(customer_records(spark, data_dir), presets.TEXT_PROFILE_COLUMNS)


DESCRIBE_CATEGORICAL_SQL = _union([
    f"""SELECT '{c}' AS "column", SUM(n)::BIGINT AS n, COUNT(*)::BIGINT AS distinct_values,
       arg_min(v, (-n, v)) AS top, MAX(n)::BIGINT AS top_n
FROM (SELECT "{c}" AS v, COUNT(*) AS n FROM customer_records WHERE "{c}" IS NOT NULL GROUP BY 1)"""
    for c in presets.TEXT_PROFILE_COLUMNS])


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the 1.5 x IQR fences, per numeric column."""
    return profiling.iqr_outliers(customer_records(spark, data_dir), presets.NUMERIC_PROFILE_COLUMNS)


IQR_OUTLIERS_SQL = _union([
    f"""SELECT '{c}' AS "column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper, below, above, below + above AS total,
       ROUND(100.0 * (below + above) / rows, 3) AS pct
FROM (SELECT q1, q3,
             (SELECT COUNT_IF("{c}" < q1 - 1.5 * (q3 - q1)) FROM customer_records)::BIGINT AS below,
             (SELECT COUNT_IF("{c}" > q3 + 1.5 * (q3 - q1)) FROM customer_records)::BIGINT AS above,
             (SELECT COUNT(*) FROM customer_records) AS rows
      FROM (SELECT quantile_cont("{c}"::DOUBLE, 0.25) AS q1, quantile_cont("{c}"::DOUBLE, 0.75) AS q3
            FROM customer_records))""" for c in presets.NUMERIC_PROFILE_COLUMNS])


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values beyond the fixed outlier limits."""
    return profiling.outlier_values(customer_records(spark, data_dir), presets.OUTLIER_LIMITS)


OUTLIER_VALUES_SQL = _union([
    f"""SELECT DISTINCT '{c}' AS "column", "{c}"::DOUBLE AS value FROM customer_records
WHERE "{c}" {side} {limit}""" for c, side, limit in presets.OUTLIER_LIMITS])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and notch of each numeric column."""
    return profiling.box_stats(customer_records(spark, data_dir), presets.NUMERIC_PROFILE_COLUMNS)


BOX_STATS_SQL = _union([
    f"""SELECT '{c}' AS "column", q1, median, q3,
       (SELECT MIN("{c}") FROM customer_records WHERE "{c}" >= q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_whisker,
       (SELECT MAX("{c}") FROM customer_records WHERE "{c}" <= q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_whisker,
       median - 1.57 * (q3 - q1) / SQRT(n) AS notch_low, median + 1.57 * (q3 - q1) / SQRT(n) AS notch_high
FROM (SELECT quantile_cont("{c}"::DOUBLE, 0.25) AS q1, quantile_cont("{c}"::DOUBLE, 0.5) AS median,
             quantile_cont("{c}"::DOUBLE, 0.75) AS q3, COUNT("{c}") AS n FROM customer_records)"""
    for c in presets.NUMERIC_PROFILE_COLUMNS])

HISTOGRAM_COLUMNS = ["CreditScore", "Age", "Balance", "EstimatedSalary"]
HISTOGRAM_BY_CLASS_COLUMNS = ["Balance", "CreditScore", "Age"]


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin equal-width histogram of each numeric column."""
    return profiling.histogram(customer_records(spark, data_dir), HISTOGRAM_COLUMNS, 30)


def _histogram_sql(c: str, by_class: bool) -> str:
    cls_grid = ", (VALUES (0), (1)) AS cls(Exited)" if by_class else ""
    cls_col = ", Exited" if by_class else ""
    cls_join = " AND h.Exited = g.Exited" if by_class else ""
    cls_sel = ", g.Exited" if by_class else ""
    return f"""SELECT '{c}' AS "column", g.bin::INTEGER AS bin, g.lower, g.upper{cls_sel},
       COALESCE(h.n, 0)::BIGINT AS n
FROM (SELECT lo + (b.bin - 1) * ((hi - lo) / 30) AS lower, lo + b.bin * ((hi - lo) / 30) AS upper, b.bin{cls_col} FROM
        (SELECT MIN("{c}")::DOUBLE AS lo, MAX("{c}")::DOUBLE AS hi FROM customer_records) r,
        range(1, 31) AS b(bin){cls_grid} WHERE lo IS NOT NULL) g
LEFT JOIN (
  SELECT (CASE WHEN hi = lo THEN 1 ELSE LEAST(len(list_filter(range(0, 30), lambda k: x >= lo + k * ((hi - lo) / 30))), 30) END) AS bin{cls_col},
         COUNT(*) AS n
  FROM (SELECT "{c}"::DOUBLE AS x{cls_col} FROM customer_records WHERE "{c}" IS NOT NULL),
       (SELECT MIN("{c}")::DOUBLE AS lo, MAX("{c}")::DOUBLE AS hi FROM customer_records)
  GROUP BY ALL
) h ON h.bin = g.bin{cls_join}"""


HISTOGRAM_SQL = _union([_histogram_sql(c, False) for c in HISTOGRAM_COLUMNS])


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms split by churn class on shared edges."""
    return profiling.histogram(customer_records(spark, data_dir), HISTOGRAM_BY_CLASS_COLUMNS, 30,
                               by="Exited", by_values=[0, 1])


HISTOGRAM_BY_CLASS_SQL = _union([_histogram_sql(c, True) for c in HISTOGRAM_BY_CLASS_COLUMNS])


def auto_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the continuous columns by churn class, with the number of bins chosen from the data."""
    return profiling.auto_histogram(customer_records(spark, data_dir), presets.CONTINUOUS_COLUMNS, "Exited", [0, 1],
                                    whole=["Age", "CreditScore"])


def _auto_histogram_sql(c: str) -> str:
    # Values have at most two decimals, so hundredths are whole and edges exact.
    limited = "LEAST(k, hi - lo)" if c in ("Age", "CreditScore") else "k"
    return f"""SELECT '{c}' AS "column", bin, lo + (bin - 1) * (hi - lo) / bins AS lower, lo + bin * (hi - lo) / bins AS upper,
       cls AS Exited, COUNT(v)::BIGINT AS n
FROM (SELECT lo, hi, (CASE WHEN hi = lo THEN 1 ELSE {limited} END)::INTEGER AS bins
      FROM (SELECT *, CEIL(GREATEST(CASE WHEN iqr > 0 THEN LEAST((hi - lo) * CBRT(m) / (2 * iqr), 2 * SQRT(m)) ELSE 2 * SQRT(m) END,
                                    LOG2(m) + 1) - 1e-9) AS k
            FROM (SELECT MIN("{c}")::DOUBLE AS lo, MAX("{c}")::DOUBLE AS hi, COUNT("{c}")::DOUBLE AS m,
                         quantile_cont("{c}"::DOUBLE, 0.75) - quantile_cont("{c}"::DOUBLE, 0.25) AS iqr FROM customer_records)
            WHERE m > 0)) g
CROSS JOIN (VALUES (0), (1)) AS c(cls)
CROSS JOIN LATERAL (SELECT unnest(range(1, bins + 1))::INTEGER AS bin) b
LEFT JOIN (SELECT ROUND("{c}" * 100)::HUGEINT AS v, Exited AS e FROM customer_records WHERE "{c}" IS NOT NULL) r
  ON e = cls AND (v - ROUND(lo * 100)::HUGEINT) * bins >= (bin - 1) * ROUND((hi - lo) * 100)::HUGEINT
  AND ((v - ROUND(lo * 100)::HUGEINT) * bins < bin * ROUND((hi - lo) * 100)::HUGEINT OR bin = bins)
GROUP BY ALL"""


AUTO_HISTOGRAM_BY_CLASS_SQL = _union([_auto_histogram_sql(c) for c in presets.CONTINUOUS_COLUMNS])


DRIFT_NUMBERS = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary"]
DRIFT_TEXTS = ["Geography", "Gender"]


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input in a month's records has drifted from all earlier records."""
    return drift.monthly_drift(customer_records(spark, data_dir), utc_month("extracted_at"), DRIFT_NUMBERS, DRIFT_TEXTS)


def _drift_sql(c: str) -> str:
    number = c in DRIFT_NUMBERS
    gap = "MAX(ABS(a_to / a_all - b_to / b_all))" if number else "SUM(ABS(a / a_all - b / b_all)) / 2"
    return f"""SELECT month, '{c}' AS "column", {gap} AS drift, ANY_VALUE(null_change) AS null_change
FROM (
  SELECT *, SUM(a) OVER w AS a_to, SUM(b) OVER w AS b_to, NULLIF(SUM(a) OVER g, 0)::DOUBLE AS a_all, NULLIF(SUM(b) OVER g, 0)::DOUBLE AS b_all
  FROM (SELECT month, "{c}" AS x, COUNT("{c}") FILTER (m = month) AS a, COUNT("{c}") FILTER (m < month) AS b
        FROM months JOIN r ON m <= month GROUP BY ALL)
  WINDOW w AS (PARTITION BY month ORDER BY x NULLS FIRST), g AS (PARTITION BY month)
) JOIN (
  SELECT month, AVG(CASE WHEN "{c}" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (m = month)
              - AVG(CASE WHEN "{c}" IS NULL THEN 1.0 ELSE 0.0 END) FILTER (m < month) AS null_change
  FROM months JOIN r ON m <= month GROUP BY month
) USING (month) WHERE month > (SELECT MIN(m) FROM r) GROUP BY month"""


FEATURE_DRIFT_BY_MONTH_SQL = ("""WITH r AS (SELECT *, CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE) AS m FROM customer_records),
months AS (SELECT DISTINCT m AS month FROM r)
""" + _union([_drift_sql(c) for c in [*DRIFT_NUMBERS, *DRIFT_TEXTS]]))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each numeric column on a 200-point grid."""
    return profiling.density_curve(customer_records(spark, data_dir), HISTOGRAM_COLUMNS, 200, 30)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, long form."""
    return profiling.correlation_matrix(customer_records(spark, data_dir), presets.CORRELATION_COLUMNS)


CORRELATION_MATRIX_SQL = _union([
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, REGR_COUNT("{b}", "{a}")::BIGINT AS n,
       CASE WHEN REGR_COUNT("{b}", "{a}") >= 2 AND REGR_SXX("{b}", "{a}") > 0 AND REGR_SYY("{b}", "{a}") > 0
            THEN REGR_SXY("{b}", "{a}") / SQRT(REGR_SXX("{b}", "{a}") * REGR_SYY("{b}", "{a}")) END AS r
FROM customer_records""" for a in presets.CORRELATION_COLUMNS for b in presets.CORRELATION_COLUMNS])

APPROX_QUANTILE_PROBS = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the numeric columns within a 0.1% rank error, in one pass."""
    df = customer_records(spark, data_dir)
    cols = presets.NUMERIC_PROFILE_COLUMNS
    # Accuracy 10,000 bounds the rank error by n / 10,000, well inside 0.1%.
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), APPROX_QUANTILE_PROBS, 10_000).alias(c)
                   for c in cols])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_QUANTILE_PROBS]).alias("p"),
                              F.col(c).alias("value")).alias("pv"))
        for c in cols]))).select("column", F.inline("pv"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per extract month and country (HyperLogLog, 1% rsd)."""
    df = customer_records(spark, data_dir).where(F.col("CustomerId").isNotNull() & F.col("Geography").isNotNull())
    return (df.groupBy(utc_month("extracted_at").alias("month"), "Geography")
            .agg(F.approx_count_distinct("CustomerId", 0.01).alias("customers")))


def top_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred records with the highest balances, ranked."""
    order = [F.desc("Balance"), F.asc_nulls_last("CustomerId"), F.asc("source_file"), F.asc("RowNumber")]
    return sampling.ordered_head(customer_records(spark, data_dir).where(F.col("Balance").isNotNull())
                                 .select("source_file", "RowNumber", "CustomerId", "Balance"),
                                 order, 100, rank_col="rank")


TOP_BALANCES_SQL = """
SELECT source_file, RowNumber, CustomerId, Balance,
       ROW_NUMBER() OVER (ORDER BY Balance DESC, CustomerId ASC NULLS LAST, source_file, RowNumber)::INTEGER AS rank
FROM customer_records WHERE Balance IS NOT NULL
ORDER BY rank LIMIT 100
"""


def sample_customers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exactly 1,000 records drawn without replacement, fixed by the seed."""
    return sampling.sample_rows(customer_records(spark, data_dir), 1000, seed)


def example_per_value(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One seeded example record per value of each categorical column."""
    return sampling.sample_per_group(customer_records(spark, data_dir), presets.CATEGORY_COLUMNS,
                                     presets.RECORD_ID, seed)


def customer_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with all of the project's age, tenure, credit, balance and product bands."""
    df = customer_records(spark, data_dir)
    return df.select(*presets.RECORD_ID,
                     binning.age_bucket().alias("age_bucket"),
                     binning.tenure_bucket().alias("tenure_bucket"),
                     binning.age_group().alias("age_group"),
                     binning.tenure_group().alias("tenure_group"),
                     binning.credit_band().alias("credit_band"),
                     binning.age_band().alias("age_band"),
                     binning.has_balance().alias("has_balance"),
                     binning.product_band().alias("product_band"))


CUSTOMER_BANDS_SQL = f"""
SELECT source_file, RowNumber, CustomerId,
       CASE WHEN Age < 30 THEN 'Young' WHEN Age BETWEEN 30 AND 50 THEN 'Adult' ELSE 'Senior' END AS age_bucket,
       CASE WHEN Tenure <= 3 THEN 'New customer' WHEN Tenure BETWEEN 4 AND 7 THEN 'Mid tenure'
            ELSE 'Long term' END AS tenure_bucket,
       {AGE_GROUP_SQL_EXPR} AS age_group,
       {TENURE_GROUP_SQL_EXPR} AS tenure_group,
       CASE WHEN CreditScore > 0 AND CreditScore <= 301 THEN 'very_low'
            WHEN CreditScore > 301 AND CreditScore <= 501 THEN 'low'
            WHEN CreditScore > 501 AND CreditScore <= 701 THEN 'good'
            WHEN CreditScore > 701 THEN 'excellent' END AS credit_band,
       CASE WHEN Age > 17 AND Age <= 25 THEN '18_24' WHEN Age > 25 AND Age <= 35 THEN '25_34'
            WHEN Age > 35 AND Age <= 45 THEN '35_44' WHEN Age > 45 AND Age <= 55 THEN '45_54'
            WHEN Age > 55 AND Age <= 65 THEN '55_64' WHEN Age > 65 THEN '65_More' END AS age_band,
       CASE WHEN Balance > 0 THEN 1 ELSE 0 END::INTEGER AS has_balance,
       CASE WHEN NumOfProducts = 1 THEN '1_Product' WHEN NumOfProducts = 2 THEN '2_Products'
            WHEN NumOfProducts >= 3 THEN '3_MoreProducts' END AS product_band
FROM customer_records
"""


def balance_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based equal-frequency balance decile of every record, repeated edges merged."""
    df = customer_records(spark, data_dir).select(*presets.RECORD_ID, "Balance")
    edges = quantiles.quantile_edges(df, "Balance", 10)
    return (df.crossJoin(F.broadcast(edges))
            .select(*presets.RECORD_ID, "Balance",
                    binning.edge_bin(F.col("Balance"), F.col("edges")).alias("balance_bin")))


BALANCE_DECILES_SQL = """
WITH e AS (SELECT quantile_cont(Balance, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS edges
           FROM customer_records)
SELECT source_file, RowNumber, CustomerId, Balance,
       CASE WHEN Balance IS NOT NULL THEN GREATEST(len(list_filter(list_distinct(edges), lambda x: x < Balance)) - 1, 0)
       END::INTEGER AS balance_bin
FROM customer_records, e
"""


def balance_quartile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance group of every record from quartiles, or equal widths when edges repeat."""
    df = customer_records(spark, data_dir).select(*presets.RECORD_ID, "Balance")
    return balance_groups(df).select(*presets.RECORD_ID, "Balance", "balance_group", "edge_rule")


BALANCE_QUARTILE_GROUPS_SQL = f"""
WITH {BALANCE_GROUPS_SQL_CTE}
SELECT source_file, RowNumber, CustomerId, Balance, balance_group, edge_rule FROM grouped
"""
