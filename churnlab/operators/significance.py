"""Whether the values of two classes differ by more than chance, and how strongly.

Rows are reduced to distinct values with the size of each class; all tests are
sums over these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.stats import chi_square_sf, norm_sf
from churnlab.operators.ranking import order_ranges, running_sums
from churnlab.session import stored


def _class_counts(df: DataFrame, cols: Sequence[str], target: str, kind: str) -> DataFrame:
    """(attribute, x, ones, zeros): rows of both classes with each value."""
    values = df.select(target, F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast(kind).alias("x")) for c in cols])))
    return values.where("x IS NOT NULL").groupBy("attribute", "x").agg(
        F.count_if(F.col(target) == 1).alias("ones"), F.count_if(F.col(target) == 0).alias("zeros"))


def _tested(cols: Sequence[str], found: DataFrame, test: str, valid: Column, statistic: Column, effect: Column, p_value) -> DataFrame:
    """One row per attribute; NULL results where the test says nothing."""
    names = found.sparkSession.createDataFrame([(c,) for c in cols], "attribute string")
    rows = names.join(found, "attribute", "left").withColumn("statistic", F.when(valid, statistic))
    rows = rows.withColumns({"effect": F.when(valid, effect), "p_value": p_value(F.col("statistic"))})
    return rows.select("attribute", F.lit(test).alias("test"), F.coalesce("n", F.lit(0)).alias("n"), "statistic", "effect", "p_value")


def rank_sum_tests(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Wilcoxon's rank-sum test of each number, with the normal approximation corrected for ties.

    ``effect`` is the chance that a value of class 1 is the larger one of a
    pair, minus the chance that it is the smaller one.
    """
    ranged = running_sums(order_ranges(_class_counts(df, cols, target, "double"), ["attribute"], ["x"]), ["attribute"], "x", ["zeros"])
    ones, zeros, size = F.col("ones").cast("double"), F.col("zeros"), (F.col("ones") + F.col("zeros")).cast("double")
    found = ranged.groupBy("attribute").agg(
        F.sum(F.col("ones") + F.col("zeros")).alias("n"), F.sum(ones).alias("a"), F.sum(zeros).cast("double").alias("b"),
        F.count(F.lit(1)).alias("distinct"), F.sum(size * size * size - size).alias("ties"),
        F.sum(ones * (F.col("cum_zeros") - zeros / 2)).alias("u"))
    a, b, n, u = (F.col(c) for c in "abnu")
    spread = F.sqrt(a * b / 12 * (n + 1 - F.try_divide(F.col("ties"), n.cast("double") * (n - 1))))
    return _tested(cols, found, "rank_sum", (a > 0) & (b > 0) & (F.col("distinct") > 1), F.try_divide(u - a * b / 2, spread),
                   F.try_divide(2 * u, a * b) - 1, lambda z: 2 * norm_sf(F.abs(z)))


def chi_square_tests(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Pearson's chi-square test of each category against the class; ``effect`` is Cramer's V."""
    counts = stored(_class_counts(df, cols, target, "string"), "class_counts")
    # One row per attribute.
    totals = counts.groupBy("attribute").agg(F.sum("ones").cast("double").alias("a"), F.sum("zeros").cast("double").alias("b"))
    a, b, size = F.col("a"), F.col("b"), F.col("ones") + F.col("zeros")

    def cell(held: str, whole: Column) -> Column:
        expected = size * whole / (a + b)
        return F.try_divide((F.col(held) - expected) * (F.col(held) - expected), expected)

    found = counts.join(F.broadcast(totals), "attribute").groupBy("attribute", "a", "b").agg(
        F.sum(size).alias("n"), F.count(F.lit(1)).alias("distinct"), F.sum(cell("ones", a) + cell("zeros", b)).alias("chi"))
    return _tested(cols, found, "chi_square", (a > 0) & (b > 0) & (F.col("distinct") > 1), F.col("chi"),
                   F.sqrt(F.try_divide("chi", "n")), lambda x: chi_square_sf(x, F.col("distinct") - 1))
