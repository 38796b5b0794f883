"""Named reports and jobs, each a function of ``(spark, data_dir)``.

``data_dir`` holds the project's tables as ``<name>.parquet``. Every job
reads the tables it needs with a fixed schema and returns a DataFrame.
Jobs that write tables put them under the session's ``spark.checkpoint.dir``.
Where a report can also be stated in plain SQL, the SQL sits beside the job
as a module constant ending in ``_SQL``, over views named like the tables.
"""
