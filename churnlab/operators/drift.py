"""How far each month's values have drifted from all earlier ones.

Every column is reduced to its distinct values with one count per month, so
all months come from one scan. For numbers, running sums over the ordered
values give every month's distribution function; it is compared with that of
all months before.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.operators.ranking import order_ranges, running_sums
from churnlab.session import stored


def _value_counts(df: DataFrame, cols: Sequence[str], kind: str, months: int) -> DataFrame:
    """(column, x, n_0, n_1, ...): rows of each month with the value x, NULL included."""
    values = df.select("month", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(kind).alias("x")) for c in cols])))
    return values.groupBy("column", "x").agg(*[F.count_if(F.col("month") == k).alias(f"n_{k}") for k in range(months)])


def _gaps(counts: DataFrame, shares_of: str, months: int, combine, half: bool) -> DataFrame:
    """Per column: for each month but the first, its drift and the change of its share of NULLs.

    ``shares_of`` is the prefix of the columns whose shares are compared.
    """
    known = F.col("x").isNotNull()
    totals = counts.groupBy("column").agg(
        *[F.sum(f"n_{k}").alias(f"rows_{k}") for k in range(months)],
        *[F.sum(F.when(known, F.col(f"n_{k}")).otherwise(0)).alias(f"known_{k}") for k in range(months)])
    values = counts.where(known)
    if shares_of == "cum_n":
        values = running_sums(values, ["column"], "x", [f"n_{k}" for k in range(months)])

    def before(prefix: str, k: int) -> Column:
        return sum((F.col(f"{prefix}_{j}") for j in range(1, k)), F.col(f"{prefix}_0"))

    # One row per column.
    rows = values.join(F.broadcast(totals), "column").groupBy("column").agg(*[
        combine(F.abs(F.try_divide(F.col(f"{shares_of}_{k}"), F.col(f"known_{k}"))
                      - F.try_divide(before(shares_of, k), before("known", k)))).alias(f"gap_{k}") for k in range(1, months)])

    def nulls(known_rows: Column, all_rows: Column) -> Column:
        return (all_rows - known_rows) / all_rows

    return (totals.join(rows, "column", "left").select("column", F.inline(F.array(*[
        F.struct(F.lit(k).alias("month"), (F.col(f"gap_{k}") / (2 if half else 1)).alias("drift"),
                 (nulls(F.col(f"known_{k}"), F.col(f"rows_{k}")) - nulls(before("known", k), before("rows", k))).alias("null_change"))
        for k in range(1, months)]))))


def monthly_drift(df: DataFrame, month: Column, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Compare each month's rows with the rows of all earlier months, column by column.

    ``drift`` is the largest difference between the two distribution functions
    of a number, and half the summed differences of the shares of a text's
    values: 0 for equal distributions, 1 for disjoint ones, NULL if one side has
    no values. ``null_change`` is how much the share of NULLs grew. Returns
    ``month``, ``column``, ``drift`` and ``null_change``; the first month with
    rows has none before it and is left out. Later rows never change a month.
    """
    dated = df.withColumn("month", month).where("month IS NOT NULL")
    # One value per calendar month.
    months = sorted(r["month"] for r in dated.select("month").distinct().collect())
    if len(months) < 2:
        return df.sparkSession.createDataFrame([], "month date, column string, drift double, null_change double")
    names = F.array(*[F.lit(m) for m in months])
    placed = dated.withColumn("month", F.array_position(names, F.col("month")) - 1)
    parts = []
    if numbers:
        counts = order_ranges(_value_counts(placed, numbers, "double", len(months)), ["column"], ["x"])
        parts.append(_gaps(counts, "cum_n", len(months), F.max, half=False))
    if texts:
        counts = stored(_value_counts(placed, texts, "string", len(months)), "text_counts")
        parts.append(_gaps(counts, "n", len(months), F.sum, half=True))
    return reduce(DataFrame.unionByName, parts).select(F.element_at(names, F.col("month") + 1).alias("month"), "column", "drift", "null_change")
