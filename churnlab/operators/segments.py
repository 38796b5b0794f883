"""Churn and balance by customer segment.

Every report here is a grouped aggregate with map-side partial
aggregation, so the shuffle carries at most one row per group and task,
however skewed the keys are. Shares of a total are computed on the already
aggregated frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab import presets
from churnlab.functions.columns import col, safe_div


def _leavers(target: str) -> Column:
    return F.count_if(F.col(target) == 1)


def share_of_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = 100 * value / (sum of value over all rows of ``df``).

    Meant for aggregated frames of a few rows: the empty window moves the
    whole frame into one task.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, safe_div(F.col(value) * 100.0, total))


def segment_profile(df: DataFrame, by: str | Column, name: str | None = None,
                    target: str = presets.TARGET, value: str = presets.VALUE,
                    share: bool = True) -> DataFrame:
    """Customers, leavers, churn rate and balances per segment.

    Rows whose segment key is NULL are left out. Balances cover everyone in
    the segment, leavers and stayers alike.
    """
    key = col(by)
    name = name or (by if isinstance(by, str) else "segment")
    out = (df.select(key.alias(name), F.col(target), F.col(value))
           .where(F.col(name).isNotNull())
           .groupBy(name)
           .agg(F.count(F.lit(1)).alias("customers"),
                _leavers(target).alias("leavers"),
                F.avg(value).alias("avg_balance"),
                F.sum(value).alias("total_balance"))
           .withColumn("churn_rate", F.col("leavers") / F.col("customers")))
    cols = [name, "customers", "leavers", "churn_rate", "avg_balance", "total_balance"]
    out = out.select(*cols)
    if share:
        out = share_of_total(out, "total_balance", "balance_share_pct")
    return out


def churn_rate(df: DataFrame, target: str = presets.TARGET) -> DataFrame:
    """One row: customers, leavers and the share who left."""
    return (df.agg(F.count(F.lit(1)).alias("customers"), _leavers(target).alias("leavers"))
            .withColumn("churn_rate", safe_div(F.col("leavers").cast("double"), F.col("customers"))))


def class_distribution(df: DataFrame, target: str = presets.TARGET) -> DataFrame:
    """Rows and percentage of all rows per class value."""
    out = df.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(out, "n", "pct")


def financial_impact(df: DataFrame, target: str = presets.TARGET,
                     value: str = presets.VALUE) -> DataFrame:
    """Balance held by leavers against stayers: totals, shares and means."""
    t, v = F.col(target), F.col(value)
    out = df.agg(
        F.sum(v).alias("total_balance"),
        F.sum(F.when(t == 1, v)).alias("leavers_balance"),
        F.sum(F.when(t == 0, v)).alias("stayers_balance"),
        F.avg(F.when(t == 1, v)).alias("leavers_avg_balance"),
        F.avg(F.when(t == 0, v)).alias("stayers_avg_balance"),
    )
    return out.select(
        "total_balance", "leavers_balance", "stayers_balance",
        safe_div(F.col("leavers_balance") * 100.0, F.col("total_balance")).alias("leavers_share_pct"),
        safe_div(F.col("stayers_balance") * 100.0, F.col("total_balance")).alias("stayers_share_pct"),
        "leavers_avg_balance", "stayers_avg_balance",
    )


def value_stats_by_class(df: DataFrame, target: str = presets.TARGET,
                         value: str = presets.VALUE) -> DataFrame:
    """Mean, max, min and count of non-NULL values per class."""
    return df.groupBy(target).agg(
        F.avg(value).alias("mean_balance"), F.max(value).alias("max_balance"),
        F.min(value).alias("min_balance"), F.count(value).alias("n"))


def rate_pivot(df: DataFrame, rows: str | Column, rows_name: str, column: str,
               values: Sequence, names: Sequence[str],
               target: str = presets.TARGET) -> DataFrame:
    """Churn rate of each ``rows`` value against fixed values of ``column``.

    Each cell is the share of leavers among the rows holding both values;
    NULL when there are none. Written as conditional aggregates, so the
    whole grid comes from one grouped pass.
    """
    exited = F.when(F.col(target) == 1, 1.0).otherwise(0.0)
    cells = [F.avg(F.when(F.col(column) == v, exited)).alias(n) for v, n in zip(values, names)]
    return (df.select(col(rows).alias(rows_name), F.col(column), F.col(target))
            .where(F.col(rows_name).isNotNull())
            .groupBy(rows_name).agg(*cells))


def risk_segments(df: DataFrame, keys: Sequence[str], target: str = presets.TARGET) -> DataFrame:
    """Churn rate and size of every observed key combination, riskiest first."""
    exited = F.when(F.col(target) == 1, 1.0).otherwise(0.0)
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return (df.where(cond).groupBy(*keys)
            .agg(F.avg(exited).alias("churn_rate"), F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("churn_rate"), *[F.asc(k) for k in keys]))


def grouped_rates(df: DataFrame, keys: Sequence[str], target: str = presets.TARGET,
                  count_col: str | None = None) -> DataFrame:
    """Churn rate and customer count per observed key combination."""
    exited = F.when(F.col(target) == 1, 1.0).otherwise(0.0)
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    n = F.count(count_col) if count_col else F.count(F.lit(1))
    return (df.where(cond).groupBy(*keys)
            .agg(F.avg(exited).alias("churn_rate"), n.alias("customers")))


def rate_and_count_grid(df: DataFrame, rows: str, column: str, values: Sequence,
                        names: Sequence[str], target: str = presets.TARGET) -> DataFrame:
    """Rate and row count of each ``rows`` value against fixed ``column`` values.

    A cell with no rows is NULL, its count included.
    """
    exited = F.when(F.col(target) == 1, 1.0).otherwise(0.0)
    aggs = []
    for v, n in zip(values, names):
        aggs.append(F.avg(F.when(F.col(column) == v, exited)).alias(f"{n}_rate"))
    for v, n in zip(values, names):
        c = F.count_if(F.col(column) == v)
        aggs.append(F.when(c > 0, c).alias(f"{n}_customers"))
    return df.where(F.col(rows).isNotNull()).groupBy(rows).agg(*aggs)


def churn_trend(df: DataFrame, period: Column, by: str, target: str = presets.TARGET,
                value: str = presets.VALUE) -> DataFrame:
    """Customers, leavers, churn rate and total balance per period and key."""
    return (df.where(F.col(by).isNotNull())
            .groupBy(period.alias("month"), F.col(by))
            .agg(F.count(F.lit(1)).alias("customers"), _leavers(target).alias("leavers"),
                 F.sum(value).alias("total_balance"))
            .select("month", by, "customers", "leavers",
                    (F.col("leavers") / F.col("customers")).alias("churn_rate"),
                    "total_balance"))


def segment_cube(df: DataFrame, dims: Sequence[str], target: str = presets.TARGET) -> DataFrame:
    """Customers, leavers and churn rate for every subset of ``dims``.

    Rows with a NULL in any dimension are left out. The table is first
    aggregated by all dimensions together, so the cube's row expansion
    runs on the small aggregate rather than on the input rows.
    ``by_<dim>`` tells whether a dimension is grouped.
    """
    cond = None
    for d in dims:
        cond = F.col(d).isNotNull() if cond is None else cond & F.col(d).isNotNull()
    fine = (df.where(cond).groupBy(*dims)
            .agg(F.count(F.lit(1)).alias("n"), _leavers(target).alias("l")))
    cube = fine.cube(*dims).agg(
        *[(F.grouping(d) == 0).alias(f"__g_{d}") for d in dims],
        F.sum("n").alias("customers"), F.sum("l").alias("leavers"))
    return cube.select(
        *[F.col(f"__g_{d}").alias(name) for d, name in zip(dims, _cube_flag_names(dims))],
        *dims, "customers", "leavers",
        (F.col("leavers") / F.col("customers")).alias("churn_rate"))


def _cube_flag_names(dims: Sequence[str]) -> list[str]:
    names = {"Geography": "by_geography", "Gender": "by_gender", "IsActiveMember": "by_activity"}
    return [names.get(d, f"by_{d}") for d in dims]
