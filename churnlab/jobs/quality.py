"""Quality checks on the raw customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab import presets
from churnlab.operators import cleaning, profiling, quality
from churnlab.sources.tables import customer_records
from churnlab.session import new_work_dir


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full quality gate on raw records: every check, its violations and pass flag."""
    return quality.quality_gate(customer_records(spark, data_dir), "customer_records",
                                presets.NOT_NULL_COLUMNS, presets.NUMERIC_RULES, presets.DATE_RULES)


QUALITY_REPORT_SQL = """
WITH a AS (
  SELECT COUNT(*)::BIGINT AS n,
         COUNT_IF(RowNumber IS NULL)::BIGINT AS nn_rownumber,
         COUNT_IF(CustomerId IS NULL)::BIGINT AS nn_customerid,
         COUNT_IF(Surname IS NULL)::BIGINT AS nn_surname,
         COUNT_IF(CreditScore <= 0)::BIGINT AS r1, COUNT_IF(Age <= 0)::BIGINT AS r2,
         COUNT_IF(Tenure < 0)::BIGINT AS r3, COUNT_IF(Balance < 0)::BIGINT AS r4,
         COUNT_IF(NumOfProducts < 0)::BIGINT AS r5, COUNT_IF(EstimatedSalary <= 0)::BIGINT AS r6,
         COUNT_IF(loaded_at < extracted_at)::BIGINT AS d1
  FROM customer_records
)
SELECT 'customer_records' AS dataset, c.* FROM a, LATERAL (VALUES
  ('volumetry', 'rows', 'count', n, n > 0),
  ('volumetry', 'columns', 'count', 17::BIGINT, TRUE),
  ('not_null', 'RowNumber', 'not null', nn_rownumber, nn_rownumber = 0),
  ('not_null', 'CustomerId', 'not null', nn_customerid, nn_customerid = 0),
  ('not_null', 'Surname', 'not null', nn_surname, nn_surname = 0),
  ('numeric', 'CreditScore', '<= 0', r1, r1 = 0),
  ('numeric', 'Age', '<= 0', r2, r2 = 0),
  ('numeric', 'Tenure', '< 0', r3, r3 = 0),
  ('numeric', 'Balance', '< 0', r4, r4 = 0),
  ('numeric', 'NumOfProducts', '< 0', r5, r5 = 0),
  ('numeric', 'EstimatedSalary', '<= 0', r6, r6 = 0),
  ('date', 'loaded_at', 'loaded_at < extracted_at', d1, d1 = 0)
) AS c("check", "column", rule, violations, passed)
"""


def volumetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw customer records."""
    return quality.volumetry(customer_records(spark, data_dir))


VOLUMETRY_SQL = "SELECT COUNT(*)::BIGINT AS rows, 17::INTEGER AS columns FROM customer_records"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in each required column of the raw records."""
    return quality.check_not_null(customer_records(spark, data_dir), presets.NOT_NULL_COLUMNS)


NULL_COUNTS_SQL = """
SELECT c.* FROM (SELECT COUNT_IF(RowNumber IS NULL)::BIGINT AS a, COUNT_IF(CustomerId IS NULL)::BIGINT AS b,
                        COUNT_IF(Surname IS NULL)::BIGINT AS c FROM customer_records) t,
LATERAL (VALUES ('RowNumber', a, a = 0), ('CustomerId', b, b = 0), ('Surname', c, c = 0))
  AS c("column", nulls, passed)
"""


def numeric_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each numeric validity rule."""
    return quality.check_numeric_rules(customer_records(spark, data_dir), presets.NUMERIC_RULES)


NUMERIC_RULE_VIOLATIONS_SQL = """
SELECT c.* FROM (
  SELECT COUNT_IF(CreditScore <= 0)::BIGINT AS r1, COUNT_IF(Age <= 0)::BIGINT AS r2,
         COUNT_IF(Tenure < 0)::BIGINT AS r3, COUNT_IF(Balance < 0)::BIGINT AS r4,
         COUNT_IF(NumOfProducts < 0)::BIGINT AS r5, COUNT_IF(EstimatedSalary <= 0)::BIGINT AS r6
  FROM customer_records) t,
LATERAL (VALUES ('CreditScore', '<= 0', r1, r1 = 0), ('Age', '<= 0', r2, r2 = 0),
                ('Tenure', '< 0', r3, r3 = 0), ('Balance', '< 0', r4, r4 = 0),
                ('NumOfProducts', '< 0', r5, r5 = 0), ('EstimatedSalary', '<= 0', r6, r6 = 0))
  AS c("column", rule, violations, passed)
"""


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose load time precedes their extract time."""
    return quality.check_date_order(customer_records(spark, data_dir), presets.DATE_RULES)


DATE_ORDER_VIOLATIONS_SQL = """
SELECT 'loaded_at' AS end_column, 'extracted_at' AS start_column,
       COUNT_IF(loaded_at < extracted_at)::BIGINT AS violations,
       COUNT_IF(loaded_at < extracted_at) = 0 AS passed
FROM customer_records
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repetition in the records, nothing removed."""
    return profiling.duplicate_count(customer_records(spark, data_dir))


DUPLICATE_ROWS_SQL = """
WITH g AS (SELECT COUNT(*) AS n FROM customer_records GROUP BY ALL),
t AS (SELECT COALESCE(SUM(n), 0)::BIGINT AS rows, COUNT(*)::BIGINT AS distinct_rows FROM g)
SELECT rows, distinct_rows, rows - distinct_rows AS repeated_rows,
       CASE WHEN rows > 0 THEN 100.0 * (rows - distinct_rows) / rows END AS repeated_pct
FROM t
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(presets.RECORD_COLUMNS))


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts per delivered file."""
    return quality.quality_by_file(customer_records(spark, data_dir))


QUALITY_BY_FILE_SQL = """
WITH g AS (
  SELECT source_file, loaded_at, COUNT(*) AS n, CustomerId IS NULL AS null_id,
         Surname IS NULL AS null_surname,
         COALESCE(CreditScore <= 0, FALSE) OR COALESCE(Age <= 0, FALSE) OR COALESCE(Tenure < 0, FALSE)
           OR COALESCE(Balance < 0, FALSE) OR COALESCE(NumOfProducts < 0, FALSE)
           OR COALESCE(EstimatedSalary <= 0, FALSE) AS bad
  FROM customer_records GROUP BY ALL_COLUMNS
)
SELECT source_file, SUM(n)::BIGINT AS rows,
       SUM(CASE WHEN null_id THEN n ELSE 0 END)::BIGINT AS null_ids,
       SUM(CASE WHEN null_surname THEN n ELSE 0 END)::BIGINT AS null_surnames,
       SUM(CASE WHEN bad THEN n ELSE 0 END)::BIGINT AS value_violations,
       SUM(n - 1)::BIGINT AS repeated_rows, MAX(loaded_at) AS loaded_at
FROM g GROUP BY source_file
""".replace("ALL_COLUMNS", ", ".join(presets.RECORD_COLUMNS))


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into a clean table and a quarantine naming each failed rule.

    Both tables are written in one pass, partitioned by status, under the
    session's shared folder; the result is both tables read back.
    """
    path = new_work_dir(spark, "quarantine")
    return split_clean_and_quarantine(customer_records(spark, data_dir), path)


def split_clean_and_quarantine(records: DataFrame, path: str) -> DataFrame:
    """Write ``status=clean`` and ``status=quarantine`` tables and read both back."""
    flagged = records.withColumn("failed_rules", quality.failed_rules())
    (flagged.withColumn("status", F.when(F.size("failed_rules") == 0, "clean").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("status").parquet(path))
    spark = records.sparkSession
    schema = T.StructType(flagged.schema.fields + [T.StructField("status", T.StringType())])
    out = spark.read.schema(schema).parquet(path)
    return out.select(*flagged.columns)


QUARANTINE_INVALID_RECORDS_SQL = """
SELECT *, list_filter([
    CASE WHEN RowNumber IS NULL THEN 'RowNumber is null' END,
    CASE WHEN CustomerId IS NULL THEN 'CustomerId is null' END,
    CASE WHEN Surname IS NULL THEN 'Surname is null' END,
    CASE WHEN CreditScore <= 0 THEN 'CreditScore <= 0' END,
    CASE WHEN Age <= 0 THEN 'Age <= 0' END,
    CASE WHEN Tenure < 0 THEN 'Tenure < 0' END,
    CASE WHEN Balance < 0 THEN 'Balance < 0' END,
    CASE WHEN NumOfProducts < 0 THEN 'NumOfProducts < 0' END,
    CASE WHEN EstimatedSalary <= 0 THEN 'EstimatedSalary <= 0' END], lambda r: r IS NOT NULL)
  AS failed_rules
FROM customer_records
"""


def clean_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with one spelling per country and gender, no padding, no impossible values and no copies."""
    return cleaning.clean_records(customer_records(spark, data_dir), ["source_file", "RowNumber"], presets.SPELLINGS, presets.NUMERIC_RULES)


def _clean_sql() -> tuple[str, str]:
    """Select list of the cleaned columns, and the names of those that changed."""
    space = r"[\s\x0B\x{85}\p{Z}]+"
    clean = {}
    for c, spellings in presets.SPELLINGS.items():
        text = f"NULLIF(regexp_replace({c}, '^{space}|{space}$', '', 'g'), '')"
        cases = " ".join(f"WHEN strip_accents(lower({text})) IN ({str(v)[1:-1]}) THEN '{name}'" for name, v in spellings.items())
        clean[c] = f"CASE {cases} ELSE {text} END" if spellings else text
    clean |= {c: f"CASE WHEN {c} {bad} THEN NULL ELSE {c} END" for c, bad in presets.NUMERIC_RULES}
    fixes = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM ({clean[c]}) THEN '{c}' END" for c in presets.RECORD_COLUMNS if c in clean)
    return ", ".join(f"{clean.get(c, c)} AS {c}" for c in presets.RECORD_COLUMNS), fixes


CLEAN_CUSTOMER_RECORDS_SQL = """
SELECT {0}, list_filter([{1}], lambda x: x IS NOT NULL) AS fixes
FROM (SELECT DISTINCT * FROM customer_records)
""".format(*_clean_sql())
