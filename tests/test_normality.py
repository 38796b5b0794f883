"""Normality tests against independent NumPy calculations."""

from __future__ import annotations

import math
import random
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.functions.stats import norm_ppf
from churnlab.jobs import normality as jobs
from churnlab.operators import normality
from duck_checks import assert_same_rows, duck_query


def test_norm_ppf_matches_python(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02, 0.07, 0.2, 0.5, 0.6, 0.9, 0.97, 0.999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(norm_ppf(F.col("p"))).collect()]
    for p, g in zip(ps, got):
        assert math.isclose(g, NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_dagostino_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(jobs.dagostino_normality(spark, data_dir),
                     duck_query(data_dir, jobs.DAGOSTINO_NORMALITY_SQL), rel=1e-7, abs_tol=1e-9)


def swilk_numpy(x):
    """Royston (1995) W and p-value, written directly with NumPy."""
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    nd = NormalDist()
    m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    summ2 = float((m ** 2).sum())
    u = 1 / math.sqrt(n)
    poly = lambda c, v: sum(ci * v ** k for k, ci in enumerate(c))
    a = np.zeros(n)
    an = poly(normality.C1, u) + m[-1] / math.sqrt(summ2)
    if n > 5:
        an1 = poly(normality.C2, u) + m[-2] / math.sqrt(summ2)
        fac = math.sqrt((summ2 - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2))
        a = m / fac
        a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    else:
        fac = math.sqrt((summ2 - 2 * m[-1] ** 2) / (1 - 2 * an ** 2))
        a = m / fac
        a[-1], a[0] = an, -an
    w = float((a * x).sum() ** 2 / ((x - x.mean()) ** 2).sum())
    y = math.log(1 - w)
    if n <= 11:
        g = poly(normality.G, n)
        z = (-math.log(g - y) - poly(normality.C3, n)) / math.exp(poly(normality.C4, n))
    else:
        lx = math.log(n)
        z = (y - poly(normality.C5, lx)) / math.exp(poly(normality.C6, lx))
    return w, 1 - nd.cdf(z)


@pytest.mark.parametrize("n,ties", [(7, False), (11, False), (40, True), (3000, True)])
def test_shapiro_matches_numpy(spark, n, ties):
    rnd = random.Random(n)
    xs = [float(rnd.randint(0, 20)) if ties else rnd.gauss(0, 1) ** 3 for _ in range(n)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    r = normality.shapiro_test(df, ["x"]).first()
    w, p = swilk_numpy(xs)
    assert r["n"] == n and r["p_reliable"]
    assert math.isclose(r["w"], w, rel_tol=1e-9)
    assert math.isclose(r["p_value"], p, rel_tol=1e-6, abs_tol=1e-12)


def test_shapiro_chunks_hot_value(spark, monkeypatch):
    monkeypatch.setattr(normality, "RANK_CHUNK", 50)
    rnd = random.Random(5)
    xs = [0.0] * 400 + [rnd.gauss(10, 2) for _ in range(300)]
    r = normality.shapiro_test(spark.createDataFrame([(x,) for x in xs], "x double"), ["x"]).first()
    w, _ = swilk_numpy(xs)
    assert math.isclose(r["w"], w, rel_tol=1e-9)


def test_shapiro_degenerate(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (None,)], "x double")
    r = normality.shapiro_test(df, ["x"]).first()
    assert r["n"] == 3 and r["w"] is None and r["p_value"] is None


def test_normality_report(spark, mid_dir):
    rows = {r["column"]: r for r in jobs.normality_report(spark, mid_dir).collect()}
    assert set(rows) == {"CreditScore", "Age", "Balance", "EstimatedSalary"}
    for r in rows.values():
        assert r["is_normal"] == (r["dagostino_p"] > 0.05 and r["shapiro_p"] > 0.05)
