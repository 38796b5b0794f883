"""churnlab: bank-customer churn analytics on Spark.

The library turns daily customer extracts into quality reports, an analytical
base table, feature sets, churn segment reports, statistical profiles and
class-balanced churn classifiers. Every operator is a function from Spark
DataFrames to Spark DataFrames (or from Columns to Columns), so the work stays
inside Spark's optimizer and runs distributed at any data size.

Layout:

- ``sources``: fixed table schemas, CSV parsing, snapshot files.
- ``functions``: column expressions (bands, guarded arithmetic, formatting,
  statistical distributions).
- ``operators``: DataFrame operators (quality, profiling, quantiles, segments,
  features, sampling, ranking, preparation, evaluation, models, normality).
- ``plans``: end-to-end chains (analytical base table, refined table, model
  inputs, training and scoring).
- ``streaming``: Structured Streaming jobs over arriving extract files.
- ``jobs``: one function per named report, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
