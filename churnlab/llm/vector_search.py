"""Exact top-k search by inner product, term at a time.

Vectors are treated as documents over their dimensions: a dimension's posting
list names the rows with a value other than 0 there, with that value. Each
query adds its weighted postings into one array of scores per block of rows,
picks the best of the block, and the blocks' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.tables import read_table
from churnlab.session import stored

SCALE = 1024
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 512


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors of whole numbers into blocks of up to ``rows`` vectors.

    Rows without an id, and vectors that are null or hold a null, NaN or
    infinite component, are left out. Shorter vectors count as 0 beyond
    their end.
    """

    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                kept = [(i, v) for i, v in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                        if i is not None and v is not None and None not in v]
                width = max((len(v) for _, v in kept), default=0)
                table = np.zeros((len(kept), width))
                for row, (_, v) in zip(table, kept):
                    row[:len(v)] = v
                good = np.isfinite(table).all(axis=1)
                ids = np.array([i for i, _ in kept], np.int64)[good]
                if len(ids):
                    weights = np.floor(SCALE * table[good]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids.tobytes()], pa.binary()), pa.array([weights.tobytes()], pa.binary())], ["ids", "weights"])

    return vectors.mapInArrow(pack, "ids binary, weights binary")


def _unpack(ids: pa.Scalar, weights: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_buffer(), np.int64)
    return ids, np.frombuffer(weights.as_buffer(), np.int64).reshape(len(ids), -1)


def best_in_block(query_ids, queries, ids, rows, k: int):
    """Row positions and scores of each query's ``k`` best rows of a block."""
    postings = []
    for column in np.ascontiguousarray(rows.T):
        at = np.flatnonzero(column)
        postings.append((slice(None), column) if len(at) == len(column) else (at, column[at]))
    for query, vector in zip(query_ids, queries):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(vector[:len(postings)]):
            at, weights = postings[term]
            scores[at] += vector[term] * weights
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            own = scores[others]
            others = others[own >= own[np.argpartition(own, len(own) - k)[len(own) - k]]]
        best = others[np.lexsort((ids[others], -scores[others]))][:k]
        yield query, ids[best], scores[best]


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Components are turned into whole numbers, ``floor(1024 * x)``, so scores
    are exact as long as they fit 64 bits. A query never matches rows with its
    own id; equal scores go to the smaller id. Returns ``query_id``, ``rank``
    (from 1), ``id_col`` and ``score``; fewer than ``k`` rows where there are
    no more. Queries and rows meet in blocks, so no task holds either table.
    """
    asked = stored(_blocks(queries.select(F.col(id_col).cast("long"), vector_col), QUERIES_PER_BLOCK), "queries")
    rows = _blocks(vectors.select(F.col(id_col).cast("long"), vector_col), ROWS_PER_BLOCK)
    both = rows.crossJoin(asked.toDF("query_ids", "query_weights"))

    def search(batches):
        for batch in batches:
            for block in zip(*batch.columns):
                ids, weights = _unpack(*block[:2])
                query_ids, query_weights = _unpack(*block[2:])
                found = list(best_in_block(query_ids, query_weights, ids, weights, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(x) for _, x, _ in found])),
                     pa.array(np.concatenate([x for _, x, _ in found])), pa.array(np.concatenate([x for _, _, x in found]))],
                    ["query_id", "id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (both.mapInArrow(search, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_matches(vectors.filter("vec_id % 100 = 0"), vectors)
