"""Reading corpus tables, and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 8 << 20
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_batches(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]) -> DataFrame:
    """Apply a function to all rows in batches; ``make`` prepares it once a task.

    Batches with long texts are cut into pieces of about 8 MB, so the function's
    own memory does not depend on how many rows Spark puts into one.
    """

    def run(batches):
        each = None
        for batch in batches:
            rows = max(1, batch.num_rows * PIECE_BYTES // max(batch.nbytes, PIECE_BYTES))
            for at in range(0, batch.num_rows, rows):
                each = each or make()
                yield each(batch.slice(at, rows))

    return df.mapInArrow(run, schema)


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id's decimal text modulo ``divisor``, for fixed data splits."""
    return F.crc32(F.col(column).cast("string")) % divisor
