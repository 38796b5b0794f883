"""Session helpers: the shared work folder and small-result size checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest number of rows a statistics frame may have before it is no longer
# broadcast to every task; above it, joins fall back to a shuffle join.
BROADCAST_ROW_LIMIT = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate or durable tables put them under this
    folder, which on a cluster is shared storage visible to every executor.
    Without that setting they use a folder under the session's warehouse
    directory (``spark.sql.warehouse.dir``), which is shared storage too on
    a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_churnlab_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    return f"{checkpoint_root(spark)}/churnlab/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Later steps start from the files, so a lost executor never makes them
    compute ``df`` again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> list | None:
    """Collect ``df`` if it has at most ``limit`` rows, else return None.

    Only ``limit + 1`` rows are ever fetched, so the driver never receives
    an unbounded result.
    """
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None
