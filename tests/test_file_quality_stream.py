"""Quality counts of files that arrive in portions, with stops in between."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlab.operators.quality import quality_by_file
from churnlab.sources.tables import customer_records
from churnlab.streaming import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_portions_of_a_file_count_as_one(spark, odd_dir, tmp_path):
    records = customer_records(spark, odd_dir)
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    portion = F.pmod(F.xxhash64("RowNumber", "loaded_at", "source_file"), F.lit(3))
    for k in range(3):
        records.where(portion == k).write.mode("append").parquet(landing)
        got = jobs.quality_by_file_stream(spark, landing, out, checkpoint)
        assert rows(got) == rows(quality_by_file(records.where(portion <= k)).select(*got.columns))
    # All rows arrive once more, so every one of them is a copy.
    records.write.mode("append").parquet(landing)
    got = jobs.quality_by_file_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    assert rows(got) == rows(quality_by_file(records.union(records)).select(*got.columns))
    assert spark.read.parquet(f"{out}/rows").count() == 2 * records.count()
