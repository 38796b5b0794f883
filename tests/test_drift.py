"""Monthly drift and automatic bins on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlab.operators.drift import monthly_drift
from churnlab.operators.profiling import auto_histogram

MONTHS = [dt.date(2025, m, 1) for m in (1, 2, 4, 5)]
# Month, number and text of each row; nothing is known of May's numbers.
ROWS = [(0, 1.0, "a"), (0, 2.0, "b"), (1, 1.0, "a"), (1, 2.0, "b"), (2, 3.0, "A"), (2, None, None), (3, None, "a")]


def drift(spark, rows):
    table = spark.createDataFrame([(MONTHS[m], x, t) for m, x, t in rows], "m date, x double, t string")
    return {(r["month"], r["column"]): (r["drift"], r["null_change"]) for r in monthly_drift(table, F.col("m"), ["x"], ["t"]).collect()}


def test_drift_of_equal_disjoint_and_missing_values(spark):
    got = drift(spark, ROWS)
    assert got == {(MONTHS[1], "x"): (0.0, 0.0), (MONTHS[1], "t"): (0.0, 0.0), (MONTHS[2], "x"): (1.0, 0.5), (MONTHS[2], "t"): (1.0, 0.5),
                   (MONTHS[3], "x"): (None, pytest.approx(5 / 6)), (MONTHS[3], "t"): (pytest.approx(0.6), pytest.approx(-1 / 6))}
    early = drift(spark, ROWS[:6])
    assert early == {k: v for k, v in got.items() if k[0] < MONTHS[3]}
    assert drift(spark, ROWS[:2]) == {} and drift(spark, []) == {}


def test_bins_follow_the_data(spark):
    rows = [(float(x), 5.0, None, i % 2) for i, x in enumerate(range(9))]
    got = auto_histogram(spark.createDataFrame(rows, "x double, same double, none double, c int"), ["x", "same", "none"], "c", [0, 1], ["x"])
    found = {(r["column"], r["bin"], r["c"]): (r["lower"], r["upper"], r["n"]) for r in got.collect()}
    # log2(9) + 1 = 4.2 bins, so five of width 1.6; one bin for equal values.
    assert {k: v for k, v in found.items() if k[0] == "same"} == {("same", 1, 0): (5.0, 5.0, 5), ("same", 1, 1): (5.0, 5.0, 4)}
    assert [found["x", b, 0][2] + found["x", b, 1][2] for b in range(1, 6)] == [2, 2, 1, 2, 2] and len(found) == 12


def test_values_on_an_edge_start_the_next_bin(spark):
    # 0.3 is the edge between the third and fourth of ten bins, though 3 * 0.1 is a little more.
    rows = [(0.0, 0), (0.3, 0), (1.0, 0)] + [(0.5, 0)] * 22
    got = auto_histogram(spark.createDataFrame(rows, "x double, c int"), ["x"], "c", [0]).where("n > 0").collect()
    assert sorted((r["bin"], r["n"]) for r in got) == [(1, 1), (4, 1), (6, 22), (10, 1)]
