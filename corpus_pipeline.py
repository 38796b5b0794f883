"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept. Its result is written as
Parquet to the shared work folder and read again, so a lost executor costs one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.decontamination import drop_contaminated
from churnlab.llm.language import fit_language_model, keep_identified
from churnlab.llm.near_duplicates import near_duplicate_groups
from churnlab.llm.packing import default_tokenizer, pack_documents
from churnlab.llm.secrets import default_ranks, redact_secrets
from churnlab.llm.tables import DOCUMENT_COLUMNS, id_remainder, read_table
from churnlab.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return keep_identified(docs, fit_language_model(docs.filter(id_remainder("doc_id", 3) != 1)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 percent of its shingles."""
    groups = near_duplicate_groups(docs, percent=80)
    first = groups.filter("doc_id = component_id").select("doc_id")
    return docs.select(DOCUMENT_COLUMNS).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    hidden = redact_secrets(docs.select(DOCUMENT_COLUMNS), default_ranks())
    return hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into training sequences with their token ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
