"""Top-k, seeded samples and one example per group.

Random choices come from a 64-bit hash of the seed and the row's values, so
they do not depend on partitioning, task order or reruns. Top-k uses
``orderBy().limit()``, which Spark runs as a per-task top-k followed by a
merge of the small per-task results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_hash(seed: int, cols: Sequence[str | Column]) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def ordered_head(df: DataFrame, order: Sequence[Column], n: int | None = None,
                 rank_col: str | None = None) -> DataFrame:
    """Rows sorted by ``order`` (include a unique tie-breaker), optionally the first n.

    ``rank_col`` adds the 1-based position; it is only offered together with
    a limit, so the numbering window runs over at most n rows.
    """
    out = df.orderBy(*order)
    if n is None:
        return out
    out = out.limit(n)
    if rank_col:
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows (all, if fewer) without replacement, fixed by the seed."""
    cols = df.columns
    key = row_hash(seed, cols).alias("__h")
    return (df.select(*cols, key).orderBy("__h", *cols).limit(n).drop("__h"))


def sample_per_group(df: DataFrame, cols: Sequence[str], ident: Sequence[str], seed: int) -> DataFrame:
    """For each column and non-NULL value (as text), one seeded example row's identity."""
    h = row_hash(seed, list(df.columns))
    wide = df.select(*ident, h.alias("__h"), *[F.col(c).cast("string").alias(c) for c in cols])
    long = (wide.unpivot([*ident, "__h"], list(cols), "column", "value")
            .where(F.col("value").isNotNull()))
    pick = F.min_by(F.struct(*[F.col(c) for c in ident]),
                    F.struct(F.col("__h"), *[F.col(c) for c in ident]))
    return (long.groupBy("column", "value").agg(pick.alias("__pick"))
            .select("column", "value", *[F.col(f"__pick.{c}").alias(c) for c in ident]))
