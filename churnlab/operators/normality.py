"""Normality tests on whole columns.

D'Agostino-Pearson needs only n and the population skewness and kurtosis,
one aggregate. Shapiro-Wilk (Royston 1995, AS R94) needs each value's rank.
Values are collapsed to (value, count) pairs, each pair's rank range comes
from distributed running counts, and the ranges are expanded back to one row
per rank in chunks of at most ``RANK_CHUNK`` ranks, spread over tasks, so a
value repeated by a third of the rows does not land in one task. The
expected normal scores m_i are evaluated per rank on the JVM; W follows from
a handful of sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.stats import norm_sf, with_dagostino_k2, with_norm_ppf
from churnlab.operators.profiling import long_values
from churnlab.operators.ranking import running_sums

RANK_CHUNK = 100_000


def dagostino_test(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, skewness, excess kurtosis (population forms), K^2 and p-value per column.

    K^2 and p are NULL for fewer than 8 values or no spread.
    """
    row = df.agg(*[F.struct(F.count(c).alias("n"), F.skewness(F.col(c).cast("double")).alias("g1"),
                            F.kurtosis(F.col(c).cast("double")).alias("g2"),
                            F.var_pop(F.col(c).cast("double")).alias("m2")).alias(c) for c in cols])
    long = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}.n").alias("n"), F.col(f"{c}.g1").alias("skewness"),
                 F.col(f"{c}.g2").alias("kurtosis"), F.col(f"{c}.m2").alias("m2")) for c in cols])))
    # The transforms need 8 values; shorter columns are computed as if they had them, and left NULL below.
    tested = with_dagostino_k2(long.withColumn("__long_n", F.greatest("n", F.lit(8))), "__long_n", "skewness", "kurtosis", "__k2", "__p")
    ok = (F.col("n") >= 8) & (F.col("m2") > 0)
    return tested.select("column", F.col("n").cast("bigint").alias("n"),
                         F.when(F.col("m2") > 0, F.col("skewness")).alias("skewness"),
                         F.when(F.col("m2") > 0, F.col("kurtosis")).alias("kurtosis"),
                         F.when(ok, F.col("__k2")).alias("k2"), F.when(ok, F.col("__p")).alias("p_value"))


def _poly(coef: Sequence[float], x):
    acc = F.lit(coef[-1])
    for c in reversed(coef[:-1]):
        acc = acc * x + F.lit(c)
    return acc


# Royston (1995) polynomial coefficients, AS R94, lowest power first.
C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
C6 = [-0.4803, -0.082676, 0.0030302]
G = [-2.273, 0.459]


def shapiro_test(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Shapiro-Wilk W and p-value per column over all non-NULL values, ties kept.

    ``p_reliable`` marks 3 <= n <= 5000, where the p-value approximation is
    calibrated. W and p are NULL for n < 3 or when all values are equal.
    """
    vals = long_values(df, cols, as_text=False)
    pairs = vals.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_sums(pairs, ["column"], "value", ["c"])
    moments = df.agg(*[F.struct(F.count(c).alias("n"), F.var_pop(F.col(c).cast("double")).alias("v"))
                       .alias(c) for c in cols])
    totals = moments.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}.n").alias("n"), F.col(f"{c}.v").alias("v"))
        for c in cols])))
    # Rank ranges [lo, hi] (1-based), cut into chunks and spread before expanding.
    rng = ranked.select("column", "value", (F.col("cum_c") - F.col("c") + 1).alias("lo"),
                        F.col("cum_c").alias("hi"))
    chunks = (rng.select("column", "value", "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.floor((F.col("hi") - F.col("lo")) / RANK_CHUNK)))
                         .alias("k"))
              .select("column", "value",
                      (F.col("lo") + F.col("k") * RANK_CHUNK).alias("a"),
                      F.least(F.col("hi"), F.col("lo") + (F.col("k") + 1) * RANK_CHUNK - 1).alias("b"))
              .repartition("column", "a"))
    ranks = (chunks.join(totals.select("column", "n"), "column")
             .select("column", "value", "n", F.explode(F.sequence("a", "b")).alias("i")))
    ranks = with_norm_ppf(ranks.withColumn("__p", (F.col("i") - 0.375) / (F.col("n").cast("double") + 0.25)),
                          "__p", "m")
    m = F.col("m")
    sums = ranks.groupBy("column").agg(
        F.sum(m * m).alias("smm"), F.sum(m * F.col("value")).alias("smx"),
        F.max(F.when(F.col("i") == 1, F.col("value"))).alias("x1"),
        F.max(F.when(F.col("i") == 2, F.col("value"))).alias("x2"),
        F.max(F.when(F.col("i") == F.col("n") - 1, F.col("value"))).alias("xn1"),
        F.max(F.when(F.col("i") == F.col("n"), F.col("value"))).alias("xn"))
    t = totals.join(sums, "column", "left").withColumn("nd", F.col("n").cast("double"))
    t = t.withColumn("__pn", (F.col("nd") - 0.375) / (F.col("nd") + 0.25))
    t = t.withColumn("__pn1", (F.col("nd") - 1.375) / (F.col("nd") + 0.25))
    t = with_norm_ppf(with_norm_ppf(t, "__pn", "mn"), "__pn1", "mn1")
    c = F.col
    big = c("n") > 5
    half = math.sqrt(0.5)
    steps = [
        ("u", F.try_divide(F.lit(1.0), F.sqrt(c("nd")))),
        ("an", _poly(C1, c("u")) + F.try_divide(c("mn"), F.sqrt(c("smm")))),
        ("an1b", _poly(C2, c("u")) + F.try_divide(c("mn1"), F.sqrt(c("smm")))),
        ("fac", F.when(big, F.sqrt(F.try_divide(
            c("smm") - 2 * c("mn") * c("mn") - 2 * c("mn1") * c("mn1"),
            1 - 2 * c("an") * c("an") - 2 * c("an1b") * c("an1b"))))
         .otherwise(F.sqrt(F.try_divide(c("smm") - 2 * c("mn") * c("mn"), 1 - 2 * c("an") * c("an"))))),
        ("an1", F.when(big, c("an1b")).otherwise(F.try_divide(c("mn1"), c("fac")))),
        # Sum of a_i x_(i): regular coefficients m_i / fac, with the two extreme pairs replaced.
        ("sax", F.try_divide(c("smx") - c("mn") * (c("xn") - c("x1")) - c("mn1") * (c("xn1") - c("x2")),
                             c("fac"))
         + c("an") * (c("xn") - c("x1")) + c("an1") * (c("xn1") - c("x2"))),
        ("ss", c("v") * c("nd")),
        ("w", F.when((c("n") < 3) | (c("v") <= 0), F.lit(None).cast("double"))
         .when(c("n") == 3, F.try_divide((half * (c("xn") - c("x1"))) ** 2, c("ss")))
         .otherwise(F.least(F.try_divide(c("sax") * c("sax"), c("ss")), F.lit(1.0)))),
        ("y", F.log(1.0 - c("w"))),
        ("gamma", _poly(G, c("nd"))),
        ("lx", F.log(c("nd"))),
        ("z", F.when(c("n") <= 11, (-F.log(c("gamma") - c("y")) - _poly(C3, c("nd"))) / F.exp(_poly(C4, c("nd"))))
         .otherwise((c("y") - _poly(C5, c("lx"))) / F.exp(_poly(C6, c("lx"))))),
        ("tiny", (c("n") <= 11) & (c("y") >= c("gamma"))),
        ("zz", F.when(c("w").isNotNull() & (c("w") < 1) & (c("n") > 3) & ~c("tiny"), c("z"))),
    ]
    for name, expr in steps:
        t = t.withColumn(name, expr)
    p3 = F.greatest(F.lit(6.0 / math.pi) * (F.asin(F.sqrt(c("w"))) - F.lit(math.asin(math.sqrt(0.75)))),
                    F.lit(0.0))
    p = (F.when(c("w").isNull(), F.lit(None).cast("double"))
         .when(c("n") == 3, p3)
         .when(c("w") >= 1, F.lit(1.0))
         .when(c("tiny"), F.lit(1e-99))
         .otherwise(norm_sf(c("zz"))))
    return t.select("column", c("n").cast("bigint").alias("n"), c("w"),
                    p.alias("p_value"), c("n").between(3, 5000).alias("p_reliable"))


def normality_report(df: DataFrame, cols: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Both tests per column; normal only when both p-values exceed alpha."""
    d = dagostino_test(df, cols).select("column", F.col("p_value").alias("dagostino_p"))
    s = shapiro_test(df, cols).select("column", F.col("p_value").alias("shapiro_p"))
    both = d.join(s, "column", "full")
    normal = F.coalesce((F.col("dagostino_p") > alpha) & (F.col("shapiro_p") > alpha), F.lit(False))
    return both.select("column", "dagostino_p", "shapiro_p", normal.alias("is_normal"))
