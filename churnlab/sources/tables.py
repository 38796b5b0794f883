"""Fixed schemas and readers for the project's tables.

Tables are stored as ``<data_dir>/<name>.parquet``. Every reader applies a
declared schema instead of inferring one, so a changed file fails loudly
and the scan reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMER_RECORDS_SCHEMA = T.StructType([
    T.StructField("RowNumber", T.LongType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("Surname", T.StringType()),
    T.StructField("CreditScore", T.IntegerType()),
    T.StructField("Geography", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Tenure", T.IntegerType()),
    T.StructField("Balance", T.DoubleType()),
    T.StructField("NumOfProducts", T.IntegerType()),
    T.StructField("HasCrCard", T.IntegerType()),
    T.StructField("IsActiveMember", T.IntegerType()),
    T.StructField("EstimatedSalary", T.DoubleType()),
    T.StructField("Exited", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The fourteen raw customer columns as typed by the CSV reader.
RAW_CUSTOMER_SCHEMA = T.StructType(CUSTOMER_RECORDS_SCHEMA.fields[:14])

CUSTOMER_CSV_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("predicted", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows as delivered by the daily extract files."""
    return read_table(spark, data_dir, "customer_records", CUSTOMER_RECORDS_SCHEMA)


def customer_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of uploaded customer CSV files."""
    return read_table(spark, data_dir, "customer_csv_lines", CUSTOMER_CSV_LINES_SCHEMA)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores that trained classifiers gave to customers."""
    return read_table(spark, data_dir, "model_scores", MODEL_SCORES_SCHEMA)
