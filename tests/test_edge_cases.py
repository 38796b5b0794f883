"""Hand-computed cases for edges, short columns, far values and large counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from duck_checks import assert_same_rows, duck_query

from churnlab.jobs import profiles
from churnlab.operators import evaluation, normality, profiling


def test_a_value_on_an_edge_belongs_to_the_bin_that_starts_there(spark):
    df = spark.createDataFrame([(350,), (800,), (850,)], "x int")
    got = {r["bin"]: (r["lower"], r["n"]) for r in profiling.histogram(df, ["x"]).collect()}
    assert sorted(b for b, (_, n) in got.items() if n) == [1, 28, 30]
    assert got[28][0] == pytest.approx(800)


def test_density_sums_every_value(spark):
    values = [float(x) for x in range(50)] + [1e6]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    x = np.array(values)
    h = x.std(ddof=1) * len(x) ** -0.2
    for r in profiling.density_curve(df, ["x"]).collect():
        want = np.exp(-0.5 * ((r["x"] - x) / h) ** 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want, rel=1e-9, abs=1e-300)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7])
def test_short_columns_have_no_normality_statistic(spark, n):
    df = spark.createDataFrame([(float(i * i),) for i in range(n)] + [(None,)], "x double")
    k2 = normality.dagostino_test(df, ["x"]).first()
    assert (k2["n"], k2["k2"], k2["p_value"]) == (n, None, None)
    shapiro = normality.shapiro_test(df, ["x"]).first()
    assert (shapiro["w"] is None if "w" in shapiro else shapiro["W"] is None) == (n < 3)


def test_correlation_centre_covers_columns_that_start_with_nulls(spark):
    rows = [(None, None)] * 10_001 + [(1e9 + i, 2e9 - i) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double").coalesce(1)
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert got["a", "b"] == pytest.approx(-1)


def test_area_of_groups_with_billions_of_rows(spark, monkeypatch):
    big = 4_000_000_000
    groups = spark.createDataFrame([(0, 0.9, big, 0), (0, 0.1, 0, big)], "g int, score double, pos long, neg long")
    monkeypatch.setattr(evaluation, "score_groups", lambda df, *args: df)
    assert evaluation.roc_auc(groups, ["g"]).first()["auc"] == pytest.approx(100)


@pytest.mark.parametrize("name", ["band_counts_by_class", "histogram", "histogram_by_class"])
@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_counts_match_sql(spark, request, name, table):
    data_dir = request.getfixturevalue(table)
    assert_same_rows(getattr(profiles, name)(spark, data_dir), duck_query(data_dir, getattr(profiles, name.upper() + "_SQL")))
