"""Segment reports agree with their plain-SQL statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from churnlab.jobs import segments as jobs
from duck_checks import assert_same_rows, duck_query

CASES = [
    (jobs.churn_by_geography, jobs.CHURN_BY_GEOGRAPHY_SQL),
    (jobs.churn_by_gender, jobs.CHURN_BY_GENDER_SQL),
    (jobs.churn_by_products, jobs.CHURN_BY_PRODUCTS_SQL),
    (jobs.churn_by_activity, jobs.CHURN_BY_ACTIVITY_SQL),
    (jobs.churn_by_age_group, jobs.CHURN_BY_AGE_GROUP_SQL),
    (jobs.churn_by_tenure_group, jobs.CHURN_BY_TENURE_GROUP_SQL),
    (jobs.churn_by_balance_decile, jobs.CHURN_BY_BALANCE_DECILE_SQL),
    (jobs.churn_by_credit_quintile, jobs.CHURN_BY_CREDIT_QUINTILE_SQL),
    (jobs.churn_rate, jobs.CHURN_RATE_SQL),
    (jobs.class_distribution, jobs.CLASS_DISTRIBUTION_SQL),
    (jobs.financial_impact, jobs.FINANCIAL_IMPACT_SQL),
    (jobs.balance_stats_by_class, jobs.BALANCE_STATS_BY_CLASS_SQL),
    (jobs.churn_pivot_age_products, jobs.CHURN_PIVOT_AGE_PRODUCTS_SQL),
    (jobs.churn_pivot_balance_activity, jobs.CHURN_PIVOT_BALANCE_ACTIVITY_SQL),
    (jobs.risk_segments, jobs.RISK_SEGMENTS_SQL),
    (jobs.risk_grid, jobs.RISK_GRID_SQL),
    (jobs.strategic_segments, jobs.STRATEGIC_SEGMENTS_SQL),
    (jobs.products_activity_grid, jobs.PRODUCTS_ACTIVITY_GRID_SQL),
    (jobs.churn_by_extract_month, jobs.CHURN_BY_EXTRACT_MONTH_SQL),
    (jobs.churn_segment_cube, jobs.CHURN_SEGMENT_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_query(data_dir, sql))


def test_shares_sum_to_100(spark, mid_dir):
    rows = jobs.churn_by_geography(spark, mid_dir).collect()
    assert abs(sum(r["balance_share_pct"] for r in rows) - 100.0) < 1e-9


def test_risk_segments_ordered(spark, mid_dir):
    rows = jobs.risk_segments(spark, mid_dir).collect()
    rates = [r["churn_rate"] for r in rows]
    assert rates == sorted(rates, reverse=True)
