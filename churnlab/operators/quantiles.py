"""Exact, linearly interpolated quantiles that scale.

The quantile at probability p of n sorted non-NULL values x_0..x_{n-1} is
x_lo + (h - lo)(x_{lo+1} - x_lo) with h = p(n - 1) and lo = floor(h), the
rule pandas and NumPy use by default.

A first scan sketches each column. Its error is bounded, so the sketch says between
which two values a wanted rank must lie. The second scan counts distinct values
only there, and puts all others into the gaps between. About a hundredth of a
column's values is thus shuffled for each quantile, and running sums of the counts
say which ranks each value holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.binning import edge_bin, equal_width_edges, label_of
from churnlab.operators.ranking import running_sums

# The sketch gives the values at so many even steps, each off by a tenth of a step at most.
STEPS = 500
# Values near the wanted ranks that a single task may sum up.
ROWS_PER_TASK = 1_000_000


def _near(n: int, steps: Sequence[float], prob: float) -> tuple[float | None, float | None]:
    """Two values, the quantile's neighbours between them; None where no bound is needed."""
    first = math.floor(prob * (n - 1))
    low, high = math.floor(first / n * STEPS) - 1, math.ceil((first + 2) / n * STEPS) + 1
    return steps[low] if low > 0 else None, steps[high] if high < STEPS else None


def _gaps_joined(x: Column, bounds: Sequence[tuple[float | None, float | None]]) -> Column:
    """Values within the bounds as they are, and those of a gap as the bound after it.

    The order of values stays, and so do the ranks within the bounds.
    """
    out = None
    for low, high in bounds:
        if low is not None:
            out = F.when(x < low, low) if out is None else out.when(x < low, low)
        if high is None:
            return x if out is None else out.otherwise(x)
        out = F.when(x <= high, x) if out is None else out.when(x <= high, x)
    return out.when(x.isNotNull(), float("nan"))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """One row; column ``c`` holds the quantiles of ``c`` at ``probs``, or NULL without values."""
    numbers = [F.col(c).cast("double") for c in cols]
    # As text, since a column object for each step would take longer than the scan.
    steps = F.expr(f"array({', '.join(f'{i / STEPS}D' for i in range(STEPS + 1))})")
    sketch = df.agg(*[F.struct(F.count(x), F.call_function("percentile_approx", x, steps, F.lit(10 * STEPS))).alias(f"c{i}")
                      for i, x in enumerate(numbers)]).first()
    bounds = [[_near(n, values, p) for p in sorted(probs)] if n else [(None, None)] for n, values in sketch]
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("c"), F.lit(sketch[i][0] - 1).alias("last"), _gaps_joined(x, bounds[i]).alias("x"))
        for i, x in enumerate(numbers)])))
    counts = values.where(F.col("x").isNotNull()).groupBy("c", "last", "x").agg(F.count(F.lit(1)).alias("n"))
    # About five steps of values lie near each quantile.
    if max(n for n, _ in sketch) * len(probs) * 5 / STEPS <= ROWS_PER_TASK:
        ranked = counts.withColumn("cum_n", F.sum("n").over(Window.partitionBy("c").orderBy("x")))
    else:
        ranked = running_sums(counts, ["c"], "x", ["n"])

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("cum_n")) & (rank >= F.col("cum_n") - F.col("n")), F.col("x")))

    places = [F.lit(float(p)) * F.col("last") for p in probs]
    found = ranked.groupBy("c", "last").agg(
        *[value_at(F.floor(h)).alias(f"low_{i}") for i, h in enumerate(places)],
        *[value_at(F.least(F.floor(h) + 1, F.col("last"))).alias(f"high_{i}") for i, h in enumerate(places)])
    between = []
    for i, h in enumerate(places):
        low, high = F.col(f"low_{i}"), F.col(f"high_{i}")
        between.append(F.when(low == high, low).otherwise(low + (h - F.floor(h)) * (high - low)))
    rows = found.select("c", F.array(*between).alias("q"))
    return rows.agg(*[F.max(F.when(F.col("c") == i, F.col("q"))).alias(c) for i, c in enumerate(cols)])


def quantile_edges(df: DataFrame, col: str, q: int) -> DataFrame:
    """One row with ``edges``: distinct quantiles at 0, 1/q, ..., 1 of ``col``."""
    probs = [k / q for k in range(q + 1)]
    qs = exact_quantiles(df, [col], probs)
    return qs.select(F.array_distinct(F.col(col)).alias("edges"))


def quantile_bins(df: DataFrame, col: str, q: int, out: str) -> DataFrame:
    """Add ``out``: zero-based equal-frequency bin of ``col``, repeated edges merged.

    The bin of x is the number of edges strictly below x, minus one, and at
    least 0; NULL stays NULL. Edges come from a one-row aggregate joined to
    every row by broadcast.
    """
    edges = quantile_edges(df, col, q)
    return (df.crossJoin(F.broadcast(edges))
            .withColumn(out, edge_bin(F.col(col), F.col("edges"))).drop("edges"))


def quantile_or_equal_width_bins(df: DataFrame, col: str, labels: Sequence[str], out: str,
                                 rule_col: str | None = None) -> DataFrame:
    """Add ``out``: labelled quantile bins, or equal-width bins when quantile edges repeat.

    With k labels the edges are the quantiles at 0, 1/k, ..., 1; if any two
    are equal, min + j (max - min) / k instead. Intervals are right-closed
    with the lowest edge included. ``rule_col`` names the rule used.
    """
    k = len(labels)
    qs = exact_quantiles(df, [col], [j / k for j in range(k + 1)])
    q = F.col(col)
    distinct = F.size(F.array_distinct(q)) == k + 1
    edges = qs.select(F.when(distinct, q).otherwise(equal_width_edges(q[0], q[k], k)).alias("__edges"),
                      F.when(distinct, F.lit("quartile" if k == 4 else "quantile"))
                      .otherwise(F.lit("equal_width")).alias("__rule"))
    res = df.crossJoin(F.broadcast(edges))
    res = res.withColumn(out, label_of(edge_bin(F.col(col), F.col("__edges")), labels))
    if rule_col:
        res = res.withColumnRenamed("__rule", rule_col)
    return res.drop("__edges", "__rule")
