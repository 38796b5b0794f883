"""Profiles, quality checks and bands agree with their SQL statements."""

from __future__ import annotations

import math

import pytest

from churnlab.jobs import profiles, quality
from duck_checks import assert_same_rows, duck_query

CASES = [
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.volumetry, quality.VOLUMETRY_SQL),
    (quality.null_counts, quality.NULL_COUNTS_SQL),
    (quality.numeric_rule_violations, quality.NUMERIC_RULE_VIOLATIONS_SQL),
    (quality.date_order_violations, quality.DATE_ORDER_VIOLATIONS_SQL),
    (quality.duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    (quality.quality_by_file, quality.QUALITY_BY_FILE_SQL),
    (quality.quarantine_invalid_records, quality.QUARANTINE_INVALID_RECORDS_SQL),
    (quality.clean_customer_records, quality.CLEAN_CUSTOMER_RECORDS_SQL),
    (profiles.column_metadata, profiles.COLUMN_METADATA_SQL),
    (profiles.value_counts, profiles.VALUE_COUNTS_SQL),
    (profiles.count_by_class, profiles.COUNT_BY_CLASS_SQL),
    (profiles.describe_numeric, profiles.DESCRIBE_NUMERIC_SQL),
    (profiles.describe_categorical, profiles.DESCRIBE_CATEGORICAL_SQL),
    (profiles.iqr_outliers, profiles.IQR_OUTLIERS_SQL),
    (profiles.outlier_values, profiles.OUTLIER_VALUES_SQL),
    (profiles.box_stats, profiles.BOX_STATS_SQL),
    (profiles.histogram, profiles.HISTOGRAM_SQL),
    (profiles.histogram_by_class, profiles.HISTOGRAM_BY_CLASS_SQL),
    (profiles.auto_histogram_by_class, profiles.AUTO_HISTOGRAM_BY_CLASS_SQL),
    (profiles.feature_drift_by_month, profiles.FEATURE_DRIFT_BY_MONTH_SQL),
    (profiles.correlation_matrix, profiles.CORRELATION_MATRIX_SQL),
    (profiles.top_balances, profiles.TOP_BALANCES_SQL),
    (profiles.customer_bands, profiles.CUSTOMER_BANDS_SQL),
    (profiles.balance_deciles, profiles.BALANCE_DECILES_SQL),
    (profiles.balance_quartile_groups, profiles.BALANCE_QUARTILE_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_query(data_dir, sql), rel=1e-8, abs_tol=1e-8)


def test_approx_quantiles_rank_error(spark, mid_dir):
    out = profiles.approx_quantiles(spark, mid_dir).collect()
    assert len(out) == 6 * 9
    for r in out:
        col, p, v = r["column"], r["p"], r["value"]
        d = duck_query(mid_dir, f"""SELECT COUNT("{col}") n, COUNT_IF("{col}" < {v}) lt,
                                   COUNT_IF("{col}" <= {v}) le FROM customer_records""").iloc[0]
        n = d["n"]
        assert d["lt"] <= p * n + 0.001 * n and d["le"] >= p * n - 0.001 * n, (col, p, v)


def test_approx_distinct_within_5pct(spark, mid_dir):
    got = {(str(r["month"]), r["Geography"]): r["customers"]
           for r in profiles.approx_distinct_customers(spark, mid_dir).collect()}
    exact = duck_query(mid_dir, """SELECT CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE)::VARCHAR m,
        Geography, COUNT(DISTINCT CustomerId) n FROM customer_records
        WHERE CustomerId IS NOT NULL AND Geography IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(exact)
    for m, g, n in exact.itertuples(index=False, name=None):
        assert abs(got[(m, g)] - n) <= 0.05 * n


def test_sample_is_exact_and_seeded(spark, mid_dir):
    a = profiles.sample_customers(spark, mid_dir)
    assert a.count() == 1000
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    rows_b = sorted(map(tuple, profiles.sample_customers(spark, mid_dir).repartition(7).collect()), key=repr)
    assert rows_a == rows_b
    from churnlab.sources.tables import customer_records
    src = customer_records(spark, mid_dir)
    assert a.exceptAll(src).count() == 0


def test_example_per_value_covers_values(spark, mid_dir):
    got = profiles.example_per_value(spark, mid_dir)
    counts = profiles.value_counts(spark, mid_dir)
    keys = {(r["column"], r["value"]) for r in got.collect()}
    want = {(r["column"], r["value"]) for r in counts.collect() if r["column"] != "Exited"}
    assert keys == want


def test_density_matches_numpy(spark, small_dir):
    import numpy as np
    out = {(r["column"], r["k"]): r for r in profiles.density_curve(spark, small_dir).collect()}
    vals = duck_query(small_dir, "SELECT Age::DOUBLE a FROM customer_records WHERE Age IS NOT NULL")["a"].to_numpy()
    n, s = len(vals), vals.std(ddof=1)
    h = s * n ** -0.2
    lo, hi = vals.min(), vals.max()
    for k in (0, 57, 199):
        x = lo + k * (hi - lo) / 199
        d = np.exp(-((x - vals) ** 2) / (2 * h * h)).sum() / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(out[("Age", k)]["density"], d, rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(out[("Age", k)]["scaled"], d * n * (hi - lo) / 30, rel_tol=1e-9, abs_tol=1e-12)


def test_odd_rows_sample_and_examples(spark, odd_dir):
    from churnlab.sources.tables import customer_records
    src = customer_records(spark, odd_dir)
    sample = profiles.sample_customers(spark, odd_dir)
    assert sample.count() == 1000 and sample.exceptAll(src).count() == 0
    got = profiles.example_per_value(spark, odd_dir)
    ident = ["source_file", "RowNumber", "CustomerId"]
    # Set difference compares NULL identities as equal, unlike a join.
    assert got.select(*ident).subtract(src.select(*ident)).count() == 0


def test_density_odd_rows(spark, odd_dir):
    rows = profiles.density_curve(spark, odd_dir).collect()
    assert len(rows) == 4 * 200
    assert all(r["density"] >= 0 for r in rows)
