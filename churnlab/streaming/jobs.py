"""Structured Streaming jobs over customer extract files arriving in a landing folder.

Every job reads the landing folder with the fixed record schema, processes
files oldest first, and keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off. Outputs are written so that a batch
run again after a failure replaces its own earlier output instead of
adding to it:

- ``land_files``: a Parquet file sink, whose commit log hides partial output;
- ``churn_by_geography_stream``: a stateful aggregate; each batch's full result
  is stored under the batch id, and the latest batch is the result;
- ``quality_by_file_stream``: each batch's rows are landed under the batch id,
  with the quality counts of the files they belong to;
- ``current_customers_stream``: each batch's latest records stored under the
  batch id; the latest over all batches is the result;
- ``daily_extract_counts_stream``: event-time windows with a lateness
  allowance; each batch's updated days are stored under the batch id, and
  the latest batch's value per day is the result.

``trigger="availableNow"`` processes what has arrived and stops, the usual
way to run such a job on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.columns import utc_date
from churnlab.operators import quality
from churnlab.operators.current import merge_batches, merged_records
from churnlab.sources import storage
from churnlab.sources.tables import CUSTOMER_RECORDS_SCHEMA


def record_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer records from the Parquet files of a landing folder, oldest file first.

    Files count however long after newer ones they arrive; by default, the
    file source would pass over files a week older than the newest.
    Files may lie in folders that name their ``source_file``.
    """
    reader = (spark.readStream.schema(CUSTOMER_RECORDS_SCHEMA)
              .option("latestFirst", "false").option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).select(*CUSTOMER_RECORDS_SCHEMA.names)


def _run(writer, trigger: str) -> None:
    if trigger == "availableNow":
        q = writer.trigger(availableNow=True).start()
    else:
        q = writer.trigger(processingTime=trigger).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _store_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows under its id; a batch run again replaces its own rows."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _stored_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches with their ``batch_id``."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return spark.read.schema(schema + ", batch_id bigint").parquet(path)


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """For each key, its row from the latest batch that has one."""
    names = [c for c in rows.columns if c not in (key, "batch_id")]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*names), "batch_id").alias("latest"))
    return best.select(key, *[f"latest.{c}" for c in names])


def land_files(spark: SparkSession, landing: str, table: str, checkpoint: str,
               trigger: str = "availableNow", max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every new file of ``landing`` into the Parquet table ``table`` exactly once.

    The source checkpoint records which files were landed; the sink's commit
    log makes the output of a stopped batch invisible until it is redone.
    Late files are simply new files and are landed when they appear.
    """
    stream = record_stream(spark, landing, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    _run(writer, trigger)
    return spark.read.schema(CUSTOMER_RECORDS_SCHEMA).parquet(table)


GEOGRAPHY_SCHEMA = "Geography string, customers bigint, leavers bigint, churn_rate double, total_balance double"


def churn_by_geography_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                              trigger: str = "availableNow",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running churn counts and balances per country; state lives in the checkpoint."""
    stream = record_stream(spark, landing, max_files_per_trigger).where(F.col("Geography").isNotNull())
    agg = (stream.groupBy("Geography")
           .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("Exited") == 1).alias("leavers"),
                F.sum("Balance").alias("total_balance"))
           .select("Geography", "customers", "leavers",
                   (F.col("leavers") / F.col("customers")).alias("churn_rate"), "total_balance"))
    writer = (agg.writeStream.outputMode("complete").foreachBatch(lambda df, batch_id: _store_batch(df, out, batch_id))
              .option("checkpointLocation", checkpoint))
    _run(writer, trigger)
    # Every batch holds all countries so far.
    return _latest(_stored_batches(spark, out, GEOGRAPHY_SCHEMA), "Geography")


def current_customers_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             trigger: str = "availableNow",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each micro-batch of records into the current-state table keyed by CustomerId.

    The merge keeps the greatest (extracted_at, loaded_at, source_file,
    RowNumber) per customer, so re-applying a batch after a restart changes
    nothing and late records never replace newer ones.
    """

    def merge_batch(df: DataFrame, batch_id: int) -> None:
        merge_batches(df, out, F.lit(batch_id))

    stream = record_stream(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    _run(writer, trigger)
    return merged_records(spark, out, CUSTOMER_RECORDS_SCHEMA)


DAILY_SCHEMA = "extract_day date, records bigint, leavers bigint, late_records bigint"


def daily_extract_counts_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                lateness: str = "45 days", trigger: str = "availableNow",
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Records, leavers and late records per UTC extract day, accepting records up to ``lateness`` late.

    Windows are event-time tumbling days on ``extracted_at`` with a
    watermark; updated days are emitted each batch and stored under the
    batch id, and the result keeps each day's value from its latest batch.
    """
    stream = record_stream(spark, landing, max_files_per_trigger)
    late = F.col("loaded_at") > F.col("extracted_at") + F.expr("INTERVAL 1 DAY")
    counts = (stream.withWatermark("extracted_at", lateness)
              .groupBy(F.window("extracted_at", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("Exited") == 1).alias("leavers"),
                   F.count_if(late).alias("late_records"))
              .select(utc_date(F.col("w.start")).alias("extract_day"), "records", "leavers", "late_records"))
    updates = f"{out.rstrip('/')}/updates"

    writer = (counts.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: _store_batch(df, updates, batch_id))
              .option("checkpointLocation", checkpoint))
    _run(writer, trigger)
    return _latest(_stored_batches(spark, updates, DAILY_SCHEMA), "extract_day")


FILE_QUALITY_SCHEMA = ("source_file string, rows bigint, null_ids bigint, null_surnames bigint, value_violations bigint, "
                       "repeated_rows bigint, loaded_at timestamp")


def quality_by_file_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: str = "availableNow",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Land arriving records and publish the quality counts of their files with every batch.

    Rows are landed in ``<out>/rows`` and counts in ``<out>/counts``, both under
    the batch id, so a batch run again after a stop replaces its own. A file may
    arrive in several portions. To recognise rows that an earlier portion holds,
    only the batches that hold such portions are read again, usually none.
    """
    rows_path, counts_path = f"{out}/rows", f"{out}/counts"
    record = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMER_RECORDS_SCHEMA)

    def land(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        _store_batch(df, rows_path, batch_id)
        landed = _stored_batches(session, rows_path, record)
        files = landed.where(F.col("batch_id") == batch_id).select("source_file").distinct()
        earlier = _stored_batches(session, counts_path, FILE_QUALITY_SCHEMA).where(F.col("batch_id") < batch_id)
        # One number for each batch that has a portion of these files.
        portions = [r[0] for r in earlier.join(files, "source_file", "left_semi").select("batch_id").distinct().collect()]
        whole = landed.where(F.col("batch_id").isin(batch_id, *portions)).join(files, "source_file", "left_semi")
        _store_batch(quality.quality_by_file(whole.select(*CUSTOMER_RECORDS_SCHEMA.names)), counts_path, batch_id)

    writer = (record_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(land)
              .option("checkpointLocation", checkpoint))
    _run(writer, trigger)
    return _latest(_stored_batches(spark, counts_path, FILE_QUALITY_SCHEMA), "source_file")
