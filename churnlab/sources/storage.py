"""Small file-system helpers over Hadoop's FileSystem API.

They work on any storage Spark can write to (local, HDFS, object stores),
and only look at folders; data always moves through Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def signature(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of every file under ``path``.

    Two equal signatures mean the input files were not changed in between.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ()
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))
