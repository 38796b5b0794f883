"""The stacked exploratory report holds the same values as the single reports."""

from __future__ import annotations

import pytest

from churnlab.jobs import profiles, quality, segments
from churnlab.jobs.report import exploratory_report


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def report(spark, request):
    data_dir = request.getfixturevalue(request.param)
    rows = exploratory_report(spark, data_dir).collect()
    values = {(r["section"], r["segment"], r["metric"]): r["value"] for r in rows}
    assert len(values) == len(rows)
    return data_dir, values


ACTIVITY = {0: "inactive", 1: "active"}


@pytest.mark.parametrize("section,job,name", [
    ("churn_by_geography", segments.churn_by_geography, lambda r: r["Geography"]),
    ("churn_by_activity", segments.churn_by_activity, lambda r: r["activity"]),
    ("churn_by_balance_decile", segments.churn_by_balance_decile, lambda r: str(r["balance_bin"])),
    ("churn_by_credit_quintile", segments.churn_by_credit_quintile, lambda r: r["credit_quintile"]),
    ("strategic_segments", segments.strategic_segments,
     lambda r: f"{r['NumOfProducts']} / {ACTIVITY[r['IsActiveMember']]}"),
    ("risk_segments", segments.risk_segments,
     lambda r: f"{r['Geography']} / {r['age_group']} / {r['NumOfProducts']} / {ACTIVITY[r['IsActiveMember']]}"),
])
def test_segments(spark, report, section, job, name):
    data_dir, values = report
    rates = {k[1]: v for k, v in values.items() if k[0] == section and k[2] == "churn_rate"}
    assert rates == pytest.approx({name(r): r["churn_rate"] for r in job(spark, data_dir).collect()})


def test_grids(spark, report):
    data_dir, values = report
    for r in segments.churn_pivot_age_products(spark, data_dir).collect():
        for n in (1, 2, 3, 4):
            key = ("churn_by_age_and_products", f"{r['age_group']} / {n}", "churn_rate")
            assert values.get(key) == pytest.approx(r[f"rate_{n}"])
    for r in segments.churn_pivot_balance_activity(spark, data_dir).collect():
        for label in ACTIVITY.values():
            key = ("churn_by_balance_and_activity", f"{r['balance_group']} / {label}", "churn_rate")
            assert values.get(key) == pytest.approx(r[f"{label}_rate"])


def test_profiles(spark, report):
    data_dir, values = report
    for r in profiles.column_metadata(spark, data_dir).collect():
        assert values["column_metadata", f"{r['column']} / {r['data_type']}", "nulls"] == r["nulls"]
    for r in profiles.describe_categorical(spark, data_dir).collect():
        assert values["describe_categorical", f"{r['column']} / {r['top']}", "top_n"] == r["top_n"]
    repeats = quality.duplicate_rows(spark, data_dir).first()
    assert values["duplicate_rows", None, "repeated_rows"] == repeats["repeated_rows"]
