"""Model preparation: column screens, imputation, scaling, encodings, weights, splits.

Statistics that a transformation learns (means, deviations, levels) are
computed on the fitting rows with one aggregate and applied as column
expressions, so the same code runs on any number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators import ranking


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with fewer than two distinct non-NULL values, and how many they have."""
    cols = df.columns
    row = df.agg(*[F.struct(F.count(c).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi"))
                   .alias(f"s{i}") for i, c in enumerate(cols)])
    structs = []
    for i, c in enumerate(cols):
        s = F.col(f"s{i}")
        distinct = (F.when(s["n"] == 0, 0).when(s["lo"] == s["hi"], 1).otherwise(2)).cast("bigint")
        structs.append(F.struct(F.lit(c).alias("column"), distinct.alias("distinct_values")))
    return row.select(F.inline(F.array(*structs))).where(F.col("distinct_values") < 2)


def column_roles(df: DataFrame) -> DataFrame:
    """'text' for strings; 'binary' when the non-NULL values are exactly {0, 1}; else 'numeric'."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        if _is_numeric(f.dataType):
            c = F.col(f.name)
            aggs.append(F.struct(F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi"),
                                 F.count_if(~c.isin(0, 1)).alias("other")).alias(f"s{i}"))
    row = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    structs = []
    for i, f in enumerate(fields):
        if _is_numeric(f.dataType):
            s = F.col(f"s{i}")
            role = F.when((s["lo"] == 0) & (s["hi"] == 1) & (s["other"] == 0), "binary").otherwise("numeric")
        else:
            role = F.lit("text")
        structs.append(F.struct(F.lit(f.name).alias("column"), role.alias("role")))
    return (row.select(F.inline(F.array(*structs)))
            .withColumn("categorical", F.col("role").isin("text", "binary")))


def variance_filter(df: DataFrame, cols: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """Population variance of each column after NULL -> 0, and whether it exceeds ``threshold``."""
    row = df.agg(*[F.var_pop(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"v{i}")
                   for i, c in enumerate(cols)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"v{i}").alias("variance"),
                 (F.col(f"v{i}") > threshold).alias("kept")) for i, c in enumerate(cols)])))


def impute_constant(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Numbers become double with NULL -> 0; categories become text with NULL -> 'missing'."""
    return df.withColumns({
        **{c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric},
        **{c: F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in categorical},
    })


def standard_stats(fit: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the mean and population deviation of each column."""
    return fit.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(f"__z_{c}")
                     for c in cols])


def standardize(df: DataFrame, cols: Sequence[str], fit: DataFrame | None = None,
                prefix: str = "z_") -> DataFrame:
    """Add ``<prefix><c>`` = (x - mean) / population std, learned on ``fit`` (default ``df``).

    A column with zero deviation gives 0; NULL gives NULL.
    """
    stats = standard_stats(fit if fit is not None else df, cols)
    out = df.crossJoin(F.broadcast(stats))
    exprs = {}
    for c in cols:
        m, s = F.col(f"__z_{c}.m"), F.col(f"__z_{c}.s")
        x = F.col(c).cast("double")
        exprs[f"{prefix}{c}"] = F.when(x.isNull(), F.lit(None).cast("double")).when(s == 0, 0.0).otherwise((x - m) / s)
    return out.withColumns(exprs).drop(*[f"__z_{c}" for c in cols])


def one_hot(df: DataFrame, fit: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Add an array per column with a 1 at the value's level and 0 elsewhere.

    ``cols`` maps columns to the names of their arrays. Levels are the distinct
    non-NULL values in ``fit`` in binary string order; NULL or unseen values give
    all zeros.
    """
    levels = fit.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(f"__levels_{c}") for c in cols])

    def indicators(c: str) -> Column:
        return F.transform(f"__levels_{c}", lambda v: F.when(F.col(c).cast("string") == v, 1).otherwise(0))

    out = df.crossJoin(F.broadcast(levels)).withColumns({name: indicators(c) for c, name in cols.items()})
    return out.drop(*[f"__levels_{c}" for c in cols])


def label_codes(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the zero-based position of the value among the sorted levels; NULL for NULL."""
    levels = (df.select(F.col(col).cast("string").alias("__level")).where("__level IS NOT NULL").distinct()
              .withColumns({"__all": F.lit(0), "__one": F.lit(1)}))
    codes = ranking.running_sums(levels, ["__all"], "__level", ["__one"])
    codes = codes.select("__level", (F.col("cum___one") - 1).cast("int").alias(out))
    return df.join(codes, F.col(col).cast("string") == F.col("__level"), "left").drop("__level")


def balanced_weights(df: DataFrame, target: str) -> DataFrame:
    """Per class: rows and weight N / (K * n), where K is the number of classes present."""
    counts = df.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    return counts.withColumn("weight", F.sum("n").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n")))


def with_class_weights(df: DataFrame, target: str, weight_col: str = "weight") -> DataFrame:
    """Add the balanced class weight of each row's class."""
    w = balanced_weights(df, target).select(target, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), target, "left")


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: a seeded, unstratified test set of exactly ceil(test_size * n) rows."""
    return ranking.seeded_split(df, test_size, seed)


def stratified_folds(df: DataFrame, target: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold``: k folds with equal class proportions (sizes within one per class)."""
    return ranking.stratified_folds(df, target, k, seed)


def multi_levels(fit: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL text values of several columns, from one distinct pass.

    For encodings with a column per level, whose names the query plan has to list.
    """
    wide = fit.select(*[F.col(c).cast("string").alias(c) for c in cols])
    pairs = (wide.unpivot([], list(cols), "column", "value").where(F.col("value").isNotNull())
             .distinct())
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in pairs.collect():
        out[r["column"]].append(r["value"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in out.items()}


def design_matrix(df: DataFrame, fit: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Imputed, variance-filtered, standardized numbers and one-hot categories, learned on ``fit``.

    Numbers: NULL -> 0, columns constant on ``fit`` dropped, then
    (x - mean) / population std. Categories (text, or 0/1 flags as text):
    NULL -> 'missing', one indicator per level seen in ``fit``, none dropped;
    unseen levels give all zeros.
    """
    num = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric}
    cat = {c: F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in categorical}
    fit_i = fit.select(*[e.alias(c) for c, e in num.items()], *[e.alias(c) for c, e in cat.items()])
    stats = fit_i.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c)
                        for c in numeric]).first() if numeric else None
    kept = [c for c in numeric if stats[c]["s"] and stats[c]["s"] > 0]
    lv = multi_levels(fit_i, list(categorical)) if categorical else {}
    cols = [F.col(k) for k in keep]
    for c in kept:
        cols.append(((num[c] - F.lit(stats[c]["m"])) / F.lit(stats[c]["s"])).alias(f"num_{c}"))
    for c in categorical:
        # Named by level position, since levels may differ only in case.
        for i, v in enumerate(lv[c]):
            cols.append(F.when(cat[c] == F.lit(v), 1.0).otherwise(0.0).alias(f"cat_{c}_{i}"))
    return df.select(*cols)
