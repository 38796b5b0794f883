"""Exact quantiles, range ranks and exact splits against NumPy and plain counting."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import quantiles, ranking
from churnlab.sources.tables import customer_records

PROBS = [0.0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]


@pytest.fixture
def many_ranges(spark):
    """Small tables fill one range after Spark joins small partitions; keep them apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("rows_per_task", [0, quantiles.ROWS_PER_TASK])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_quantiles_equal_numpy(spark, request, which, rows_per_task, many_ranges, monkeypatch):
    monkeypatch.setattr(quantiles, "ROWS_PER_TASK", rows_per_task)
    df = customer_records(spark, request.getfixturevalue(which))
    cols = ["Balance", "EstimatedSalary", "CreditScore", "Tenure"]
    got = quantiles.exact_quantiles(df, cols, PROBS).first()
    table = df.select(*[F.col(c).cast("double") for c in cols]).toPandas()
    for c in cols:
        np.testing.assert_allclose(got[c], np.quantile(table[c].dropna(), PROBS), rtol=1e-12)


@pytest.mark.parametrize("n", [1, 2, 3, 7, 999, 1000, 1001, 200_003])
def test_quantiles_of_ties_and_far_values(spark, n):
    """Half of x is one value; y doubles its distances; z is spread evenly over many tasks."""
    df = spark.range(0, n, 1, 13).select(F.when(F.col("id") % 2 == 0, 5.0).otherwise(F.hash("id") % 1000).alias("x"),
                                         F.pow(F.lit(2.0), F.hash("id") % 900).alias("y"), F.hash("id").cast("double").alias("z"))
    got, table = quantiles.exact_quantiles(df, ["x", "y", "z"], PROBS).first(), df.toPandas()
    for c in table:
        np.testing.assert_allclose(got[c], np.quantile(table[c], PROBS), rtol=1e-9)


def test_quantiles_of_few_and_no_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 7.0), (3.0, None), (10.0, None)], "x double, y double")
    row = quantiles.exact_quantiles(df, ["x", "y"], [0.25, 0.75]).first()
    assert row["x"] == [1.75, 4.75] and row["y"] == [7.0, 7.0]
    assert quantiles.exact_quantiles(df.where("y > 7"), ["x"], [0.5]).first()["x"] is None


def test_running_sums_of_many_groups_and_a_large_one(spark, many_ranges):
    pick = random.Random(5)
    rows = [(None if g == 7 else g, pick.randrange(50), pick.randrange(9)) for g in range(1500) for _ in range(2)]
    rows += [(-1, x % 4000, 1) for x in range(8000)]
    df = spark.createDataFrame(rows, "g int, x int, v int")
    totals = {}
    for g, x, v in rows:
        totals.setdefault(g, []).append((x, v))
    for descending in (False, True):
        got = ranking.running_sums(df, ["g"], "x", ["v"], descending).collect()
        assert len(got) == len(rows)
        for r in got:
            if r["g"] != -1:
                assert r["cum_v"] == sum(v for x, v in totals[r["g"]] if (x >= r["x"] if descending else x <= r["x"]))
            else:
                assert r["cum_v"] == 2 * (4000 - r["x"] if descending else r["x"] + 1)


@pytest.mark.parametrize("copies", [1, 700])
def test_split_is_exact_among_copies(spark, copies, monkeypatch):
    monkeypatch.setattr(ranking, "COPIES_PER_TASK", 100)
    rows = [(i, None) for i in range(41)] + [(-1, "copy")] * copies
    df = spark.createDataFrame(rows, "a int, b string")
    for share in (0.0, 0.2, 0.5, 1.0):
        got = ranking.seeded_split(df, share, 3).collect()
        assert sorted((r["a"], r["b"] or "") for r in got) == sorted((a, b or "") for a, b in rows)
        assert sum(r["split"] == "test" for r in got) == int(np.ceil(share * len(rows)))


def test_folds_are_even_among_copies_and_missing_classes(spark, many_ranges):
    rows = [(i % 3 or None, i) for i in range(200)] + [(1, -1)] * 500
    got = ranking.stratified_folds(spark.createDataFrame(rows, "y int, a int"), "y", 5, 1).groupBy("y", "fold").count().collect()
    for y in (None, 1, 2):
        sizes = [r["count"] for r in got if r["y"] == y]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_row_numbers_take_more_ranges_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 50)
    df = spark.range(2000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("x"))
    ranged = ranking.order_ranges(df, ["g"], ["x"])
    assert ranged.groupBy(ranking.RANGE).count().agg(F.max("count")).first()[0] < 150
    numbered = ranking.row_numbers(df, ["g"], [F.desc("x")], "n")
    # Rows are not shuffled again after they were put in order.
    assert "BroadcastHashJoin" in numbered._jdf.queryExecution().executedPlan().toString()
    rows = numbered.collect()
    for g in range(3):
        own = sorted((r for r in rows if r["g"] == g), key=lambda r: -r["x"])
        assert [r["n"] for r in own] == list(range(1, len(own) + 1)) and len(own) > 600
