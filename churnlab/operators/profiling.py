"""Column profiles and distribution summaries.

Multi-column summaries scan the table once: either one wide aggregate, or
an ``unpivot`` into (column, value) pairs followed by a grouped aggregate
with map-side combining. Data-dependent statistics (quantiles, fences,
edges) come from one-row aggregates joined back with a broadcast, which is
safe because a global aggregate has exactly one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators.quantiles import exact_quantiles
from churnlab.session import stored

# Quotients this close to a whole number are taken as that number.
_ROUNDING = 1e-9


def long_values(df: DataFrame, cols: Sequence[str], as_text: bool = True,
                keep: Sequence[str] = ()) -> DataFrame:
    """(column, value) pairs for ``cols``, NULL values dropped."""
    cast = "string" if as_text else "double"
    wide = df.select(*keep, *[F.col(c).cast(cast).alias(c) for c in cols])
    return (wide.unpivot(list(keep), list(cols), "column", "value")
            .where(F.col("value").isNotNull()))


def _distinct_counts(df: DataFrame) -> DataFrame:
    """(column, distinct non-NULL values) for every column, compared exactly.

    Columns are unpivoted into (column, value) pairs per type family
    (integers as bigint, floating point as double, timestamps as
    microseconds, everything else as text), made distinct and counted.
    This shuffles only distinct pairs, unlike one ``count(DISTINCT)`` per
    column, which copies every row once per column.
    """
    families: dict[str, list] = {"bigint": [], "double": [], "string": []}
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, T.IntegralType):
            families["bigint"].append((f.name, F.col(f.name).cast("bigint")))
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            families["double"].append((f.name, F.col(f.name).cast("double")))
        elif isinstance(t, T.TimestampType):
            families["bigint"].append((f.name, F.unix_micros(F.col(f.name))))
        else:
            families["string"].append((f.name, F.col(f.name).cast("string")))
    parts = []
    for cols in families.values():
        if not cols:
            continue
        names = [n for n, _ in cols]
        wide = df.select(*[e.alias(n) for n, e in cols])
        parts.append(wide.unpivot([], names, "column", "value").where(F.col("value").isNotNull())
                     .distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_metadata(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Per column: SQL type, distinct non-NULL values, NULL count and NULL %."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    nulls = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("data_type"),
                 F.col(f"n{i}").cast("bigint").alias("nulls"),
                 F.round(F.try_divide(F.col(f"n{i}") * 100.0, F.col("__rows")), 2).alias("null_pct"))
        for i, c in enumerate(cols)])))
    if approximate:
        d = df.agg(*[F.approx_count_distinct(c).alias(f"d{i}") for i, c in enumerate(cols)])
        distinct = d.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"d{i}").alias("distinct_values"))
            for i, c in enumerate(cols)])))
    else:
        distinct = _distinct_counts(df)
    # One row per column on each side.
    out = nulls.join(F.broadcast(distinct), "column", "left")
    return out.select("column", "data_type",
                      F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
                      "nulls", "null_pct")


def duplicate_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows, distinct rows and repeats; NULLs count as equal. Nothing is removed."""
    cols = list(subset or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
            .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
            .withColumn("repeated_pct",
                        F.try_divide(F.col("repeated_rows") * 100.0, F.col("rows"))))


def value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per non-NULL value (as text) of each column, optionally per ``by``."""
    return (long_values(df, cols, keep=by)
            .groupBy("column", "value", *by).agg(F.count(F.lit(1)).alias("n")))


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, distinct count and most frequent value of text columns.

    Ties for the most frequent value go to the smallest value.
    """
    counts = value_counts(df, cols)
    return counts.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("top_n"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min, quartiles and max per column, one row each."""
    stats = df.agg(*[F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"),
                              F.stddev_samp(c).alias("std"),
                              F.min(c).cast("double").alias("min"),
                              F.max(c).cast("double").alias("max")).alias(c) for c in cols])
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    qs = qs.select(*[F.col(c).alias(f"__q_{c}") for c in cols])
    row = stats.crossJoin(F.broadcast(qs))
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}.n").cast("bigint").alias("n"),
                        F.col(f"{c}.mean").alias("mean"), F.col(f"{c}.std").alias("std"),
                        F.col(f"{c}.min").alias("min"),
                        F.col(f"__q_{c}")[0].alias("q25"), F.col(f"__q_{c}")[1].alias("median"),
                        F.col(f"__q_{c}")[2].alias("q75"), F.col(f"{c}.max").alias("max"))
               for c in cols]
    return row.select(F.inline(F.array(*structs)))


def _quartile_frame(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Long frame (column, q array) of quantiles, one row per column."""
    qs = exact_quantiles(df, cols, probs)
    return qs.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("q")) for c in cols])))


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, fences and counts strictly outside them, per column.

    ``pct`` is the share of all table rows, NULLs included, rounded to 3
    places.
    """
    qs = exact_quantiles(df, cols, [0.25, 0.75])
    fences = qs.select(*[F.struct(
        F.col(c)[0].alias("q1"), F.col(c)[1].alias("q3"),
        (F.col(c)[1] - F.col(c)[0]).alias("iqr"),
        (F.col(c)[0] - k * (F.col(c)[1] - F.col(c)[0])).alias("lower"),
        (F.col(c)[1] + k * (F.col(c)[1] - F.col(c)[0])).alias("upper")).alias(f"__f_{c}")
        for c in cols])
    joined = df.select(*cols).crossJoin(F.broadcast(fences))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.first(f"__f_{c}").alias(f"__f_{c}"),
                 F.count_if(x < F.col(f"__f_{c}.lower")).alias(f"__b_{c}"),
                 F.count_if(x > F.col(f"__f_{c}.upper")).alias(f"__a_{c}")]
    row = joined.agg(*aggs)
    structs = []
    for c in cols:
        f, b, a = F.col(f"__f_{c}"), F.col(f"__b_{c}").cast("bigint"), F.col(f"__a_{c}").cast("bigint")
        structs.append(F.struct(
            F.lit(c).alias("column"), f["q1"].alias("q1"), f["q3"].alias("q3"),
            f["iqr"].alias("iqr"), f["lower"].alias("lower"), f["upper"].alias("upper"),
            b.alias("below"), a.alias("above"), (b + a).alias("total"),
            F.round(F.try_divide((b + a) * 100.0, F.col("__rows")), 3).alias("pct")))
    return row.select(F.inline(F.array(*structs)))


def outlier_values(df: DataFrame, limits: Sequence[tuple[str, str, float]]) -> DataFrame:
    """Distinct values strictly beyond each fixed limit, one row per value."""
    parts = []
    for c, side, limit in limits:
        x = F.col(c).cast("double")
        cond = x < limit if side == "<" else x > limit
        parts.append(df.where(cond).select(F.lit(c).alias("column"), x.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the extreme values inside the fences, and notch."""
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    fences = qs.select(*[F.struct(
        F.col(c)[0].alias("q1"), F.col(c)[1].alias("median"), F.col(c)[2].alias("q3"),
        (F.col(c)[0] - 1.5 * (F.col(c)[2] - F.col(c)[0])).alias("lower"),
        (F.col(c)[2] + 1.5 * (F.col(c)[2] - F.col(c)[0])).alias("upper")).alias(f"__f_{c}")
        for c in cols])
    joined = df.select(*cols).crossJoin(F.broadcast(fences))
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        f = F.col(f"__f_{c}")
        aggs += [F.first(f).alias(f"__f_{c}"), F.count(x).alias(f"__n_{c}"),
                 F.min(F.when(x >= f["lower"], x)).alias(f"__lw_{c}"),
                 F.max(F.when(x <= f["upper"], x)).alias(f"__uw_{c}")]
    row = joined.agg(*aggs)
    structs = []
    for c in cols:
        f = F.col(f"__f_{c}")
        half = 1.57 * (f["q3"] - f["q1"]) / F.sqrt(F.col(f"__n_{c}").cast("double"))
        structs.append(F.struct(
            F.lit(c).alias("column"), f["q1"].alias("q1"), f["median"].alias("median"),
            f["q3"].alias("q3"), F.col(f"__lw_{c}").alias("lower_whisker"),
            F.col(f"__uw_{c}").alias("upper_whisker"),
            (f["median"] - half).alias("notch_low"), (f["median"] + half).alias("notch_high")))
    return row.select(F.inline(F.array(*structs)))


def _range_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long frame (column, lo, hi) of each column's non-NULL range."""
    row = df.agg(*[F.struct(F.min(F.col(c).cast("double")).alias("lo"),
                            F.max(F.col(c).cast("double")).alias("hi")).alias(c) for c in cols])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}.lo").alias("lo"), F.col(f"{c}.hi").alias("hi"))
        for c in cols])))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30,
              by: str | None = None, by_values: Sequence = ()) -> DataFrame:
    """Equal-width, left-closed bins from min to max; the last bin holds the max.

    Empty bins are kept. With ``by``, counts are split by that column's
    ``by_values`` on shared edges.
    """
    ranges = _range_frame(df, cols).where(F.col("lo").isNotNull())
    keep = [by] if by else []
    values = long_values(df, cols, as_text=False, keep=keep)
    width = (F.col("hi") - F.col("lo")) / bins
    # Division may round an edge value into the bin below; the published edges decide.
    near = F.floor((F.col("value") - F.col("lo")) / width)
    exact = (near + F.when(F.col("value") >= F.col("lo") + (near + 1) * width, 2)
             .when(F.col("value") < F.col("lo") + near * width, 0).otherwise(1))
    binned = (values.join(F.broadcast(ranges), "column")
              .select("column", *keep, F.when(F.col("hi") == F.col("lo"), 1).otherwise(F.least(exact, F.lit(bins)))
                      .cast("int").alias("bin")))
    counts = binned.groupBy("column", "bin", *keep).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("column", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    if by:
        by_type = df.schema[by].dataType
        grid = grid.crossJoin(F.broadcast(
            df.sparkSession.createDataFrame([(v,) for v in by_values], T.StructType([T.StructField(by, by_type)]))))
    out = grid.join(counts, ["column", "bin", *keep], "left").select(
        "column", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        *keep, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    return out


def auto_histogram(df: DataFrame, cols: Sequence[str], by: str, by_values: Sequence, whole: Sequence[str] = ()) -> DataFrame:
    """Equal-width histograms split by ``by``, with as many bins as the data call for.

    For N values with range R, the bin width of Freedman and Diaconis, 2 IQR /
    N^(1/3), gives R / width bins, but at most 2 sqrt(N), also if half of the
    values are equal (IQR = 0). Sturges' log2(N) + 1 is the least. Columns in
    ``whole`` hold whole numbers and get at most one bin for each. Equal values
    give one bin. Bins are closed on the left and the last one on both sides; a
    value on an edge is in the bin that starts there. Empty bins are kept.
    """
    values = long_values(df, cols, as_text=False, keep=[by])
    quartiles = exact_quantiles(df, cols, [0.25, 0.75])
    iqr = quartiles.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), (F.col(c)[1] - F.col(c)[0]).alias("iqr")) for c in cols])))
    n, width = F.col("n").cast("double"), F.col("hi") - F.col("lo")
    most = 2 * F.sqrt(n)
    wanted = F.greatest(F.when(F.col("iqr") > 0, F.least(width * F.cbrt(n) / (2 * F.col("iqr")), most)).otherwise(most), F.log2(n) + 1)
    # Roots and logarithms that should be whole may come out a little above.
    wanted = F.ceil(wanted - _ROUNDING)
    limited = F.when(width == 0, 1).when(F.col("column").isin(*whole), F.least(wanted, F.ceil(width))).otherwise(wanted)
    # One row per column.
    grids = (values.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n"))
             .join(iqr, "column").select("column", "lo", "hi", limited.cast("int").alias("bins")))
    grids = stored(grids, "grids")
    place = (F.col("value") - F.col("lo")) * F.col("bins") / (F.col("hi") - F.col("lo"))
    place = F.when(F.col("hi") == F.col("lo"), 0).otherwise(F.floor(place + _ROUNDING))
    counts = (values.join(F.broadcast(grids), "column")
              .groupBy("column", F.least(place + 1, F.col("bins")).cast("int").alias("bin"), by).agg(F.count(F.lit(1)).alias("n")))
    classes = F.array(*[F.lit(v).cast(df.schema[by].dataType) for v in by_values])
    grid = (grids.withColumn("bin", F.explode(F.sequence(F.lit(1), "bins"))).withColumn(by, F.explode(classes)))
    step = (F.col("hi") - F.col("lo")) / F.col("bins")
    return grid.join(counts, ["column", "bin", by], "left").select(
        "column", "bin", (F.col("lo") + (F.col("bin") - 1) * step).alias("lower"),
        F.when(F.col("bin") == F.col("bins"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * step).alias("upper"),
        by, F.coalesce("n", F.lit(0)).alias("n"))


def density_curve(df: DataFrame, cols: Sequence[str], points: int = 200, hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, s the sample standard
    deviation). ``scaled`` is the density times ``n * (hi - lo) / hist_bins``,
    the height of a histogram with ``hist_bins`` bins. Every value feeds every
    grid point: each task sums its own values' kernels with NumPy, and the
    tasks' sums are added up. Columns with fewer than two values or no spread
    give no rows.
    """
    import numpy as np
    import pandas as pd

    row = df.agg(*[F.struct(F.count(c).alias("n"), F.min(F.col(c).cast("double")).alias("lo"),
                            F.max(F.col(c).cast("double")).alias("hi"),
                            F.stddev_samp(F.col(c).cast("double")).alias("s")).alias(f"c{i}")
                   for i, c in enumerate(cols)]).first()
    stats = [(i, c, row[f"c{i}"]) for i, c in enumerate(cols)]
    stats = [(i, c, r.n, r.lo, r.hi, r.s * r.n ** -0.2) for i, c, r in stats if r.n >= 2 and r.s and r.s > 0]
    grids = {i: (np.linspace(lo, hi, points), h) for i, _, _, lo, hi, h in stats}

    def kernels(batches):
        sums = {i: np.zeros(points) for i in grids}
        for batch in batches:
            for i, (grid, h) in grids.items():
                values, weights = np.unique(batch.iloc[:, i].dropna().to_numpy(float), return_counts=True)
                for at in range(0, len(values), 1024):
                    away = (grid - values[at:at + 1024, None]) / h
                    sums[i] += weights[at:at + 1024] @ np.exp(-0.5 * away * away)
        for i, e in sums.items():
            yield pd.DataFrame({"i": i, "k": np.arange(points), "e": e})

    wide = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    sums = wide.mapInPandas(kernels, "i int, k int, e double").groupBy("i", "k").agg(F.sum("e").alias("e"))
    known = df.sparkSession.createDataFrame(stats, "i int, column string, n long, lo double, hi double, h double")
    density = F.col("e") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return (sums.join(F.broadcast(known), "i")
            .select("column", "k", (F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"),
                    density.alias("density"),
                    (density * F.col("n") * (F.col("hi") - F.col("lo")) / hist_bins).alias("scaled")))


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sums over rows where both columns are non-NULL, for every ordered pair.

    Returns (col_a, col_b, n, sx, sy, sxx, syy, sxy) with x = a - centre_a and
    y = b - centre_b. Centres are the columns' means over the whole table,
    which keeps the sums well conditioned. Each task
    reduces its rows to four d x d matrices with NumPy (mask'mask, x'mask,
    x^2'mask, x'x), and Spark adds the matrices of all tasks.
    """
    import numpy as np
    import pandas as pd

    d = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    centre = np.array([means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(d)])

    def gram(batches):
        acc = np.zeros((4, d, d))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            mask = ~np.isnan(x)
            m = mask.astype(float)
            x0 = np.where(mask, x - centre, 0.0)
            acc[0] += m.T @ m
            acc[1] += x0.T @ m
            acc[2] += (x0 * x0).T @ m
            acc[3] += x0.T @ x0
        yield pd.DataFrame({"k": np.arange(4 * d * d, dtype=np.int32), "v": acc.ravel()})

    wide = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    sums = wide.mapInPandas(gram, "k int, v double").groupBy("k").agg(F.sum("v").alias("v"))
    cell = sums.select((F.col("k") / (d * d)).cast("int").alias("m"),
                       ((F.col("k") % (d * d)) / d).cast("int").alias("a"),
                       (F.col("k") % d).alias("b"), "v")
    names = F.array(*[F.lit(c) for c in cols])
    g = cell.groupBy("a", "b").agg(*[F.max(F.when(F.col("m") == i, F.col("v"))).alias(f"g{i}") for i in range(4)])
    t = g.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("g1").alias("t1"), F.col("g2").alias("t2"))
    out = g.join(t, ["a", "b"])
    return out.select(F.element_at(names, F.col("a") + 1).alias("col_a"), F.element_at(names, F.col("b") + 1).alias("col_b"),
                      F.col("g0").cast("bigint").alias("n"), F.col("g1").alias("sx"), F.col("t1").alias("sy"),
                      F.col("g2").alias("sxx"), F.col("t2").alias("syy"), F.col("g3").alias("sxy"))


# Relative size below which a centred sum of squares counts as zero spread.
CONSTANT_TOLERANCE = 1e-12


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, on rows where both are non-NULL.

    ``r`` is NULL when fewer than two rows remain or either column is
    constant on them. All pairs come from one pass (``pairwise_moments``).
    """
    mom = pairwise_moments(df, cols)
    n = F.col("n").cast("double")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    out = mom.withColumns({"vx": vx, "vy": vy, "cov": cov})
    spread = ((F.col("vx") > CONSTANT_TOLERANCE * F.col("sxx")) & (F.col("vy") > CONSTANT_TOLERANCE * F.col("syy"))
              & (F.col("vx") > 0) & (F.col("vy") > 0))
    r = F.when((F.col("n") >= 2) & spread,
               F.least(F.greatest(F.col("cov") / F.sqrt(F.col("vx") * F.col("vy")), F.lit(-1.0)), F.lit(1.0)))
    return out.select("col_a", "col_b", "n", r.alias("r"))
