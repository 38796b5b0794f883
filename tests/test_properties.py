"""Properties over generated small tables (Hypothesis)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnlab.operators import evaluation, quantiles, ranking, segments

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows_st = st.lists(st.tuples(st.sampled_from(["France", "Spain", "Germany", " germany"]),
                             st.integers(0, 1),
                             st.one_of(st.none(), st.floats(0, 1e6, allow_nan=False))),
                   min_size=1, max_size=60)


@SETTINGS
@given(rows_st)
def test_shares_sum_to_100(spark, rows):
    df = spark.createDataFrame(rows, "Geography string, Exited int, Balance double")
    out = segments.segment_profile(df, "Geography").collect()
    total = sum(r["total_balance"] or 0.0 for r in out)
    if total > 0:
        assert math.isclose(sum(r["balance_share_pct"] or 0.0 for r in out), 100.0, rel_tol=1e-9)
    assert sum(r["customers"] for r in out) == len(rows)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 30)), min_size=1, max_size=80), st.integers(2, 10))
def test_bins_cover_every_value(spark, values, q):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    out = quantiles.quantile_bins(df, "x", q, "b").collect()
    for r in out:
        assert (r["b"] is None) == (r["x"] is None)
        if r["b"] is not None:
            assert 0 <= r["b"] < q


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=80),
       st.integers(1, 9))
def test_split_exact_and_partition_free(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int")
    a = ranking.seeded_split(df, 0.2, 7).groupBy("a", "b", "split").count().collect()
    b = ranking.seeded_split(df.repartition(parts), 0.2, 7).groupBy("a", "b", "split").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sum(r["count"] for r in a if r["split"] == "test") == math.ceil(0.2 * len(rows))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 6)), min_size=2, max_size=60))
def test_auc_is_pairwise_statistic(spark, rows):
    df = spark.createDataFrame([(y, float(s)) for y, s in rows], "label int, score double")
    got = evaluation.roc_auc(df, []).first()["auc"]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        assert got is None
        return
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert math.isclose(got, 100.0 * wins / (len(pos) * len(neg)), rel_tol=1e-9, abs_tol=1e-9)


def test_roc_curve_ends_at_one(spark):
    df = spark.createDataFrame([(0, 0.1), (1, 0.4), (0, 0.35), (1, 0.8)], "label int, score double")
    pts = sorted((r["fpr"], r["tpr"]) for r in evaluation.roc_curve(df, []).collect())
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
