"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator with a general interface over DataFrames, and
one ready-made job of ``(spark, data_dir)`` that applies it to a whole table.
"""
