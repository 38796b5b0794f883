"""ABT, feature tables, screens and preparation reports."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from churnlab.jobs import preparation as prep
from churnlab.jobs import tables
from duck_checks import assert_same_rows, duck_query

CASES = [
    (tables.build_abt, tables.BUILD_ABT_SQL),
    (tables.build_refined_features, tables.BUILD_REFINED_FEATURES_SQL),
    (tables.wide_features, tables.WIDE_FEATURES_SQL),
    (tables.prune_wide_features, tables.PRUNE_WIDE_FEATURES_SQL),
    (tables.verify_snapshot, tables.VERIFY_SNAPSHOT_SQL),
    (tables.snapshot_history, tables.SNAPSHOT_HISTORY_SQL),
    (prep.class_weights, prep.CLASS_WEIGHTS_SQL),
    (prep.impute_constant, prep.IMPUTE_CONSTANT_SQL),
    (prep.standardize, prep.STANDARDIZE_SQL),
    (prep.one_hot_encode, prep.ONE_HOT_ENCODE_SQL),
    (prep.label_encode_gender, prep.LABEL_ENCODE_GENDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_query(data_dir, sql), rel=1e-8, abs_tol=1e-8)


def test_constant_columns_include_dates(spark, small_dir):
    got = {r["column"]: r["distinct_values"] for r in tables.constant_columns(spark, small_dir).collect()}
    assert got.get("processing_date") == 1 and got.get("refined_date") == 1


def test_column_roles(spark, mid_dir):
    roles = {r["column"]: (r["role"], r["categorical"]) for r in tables.column_roles(spark, mid_dir).collect()}
    assert len(roles) == 31
    assert roles["Geography"] == ("text", True)
    assert roles["is_zero_balance"][0] == "binary"
    assert roles["Balance"] == ("numeric", False)


def test_variance_filter(spark, mid_dir):
    rows = tables.variance_filter(spark, mid_dir).collect()
    assert rows and all(r["kept"] == (r["variance"] > 0) for r in rows)


def test_correlated_features(spark, small_dir):
    rows = tables.correlated_features(spark, small_dir).collect()
    assert all(r["max_abs_r"] > 0.85 for r in rows)
    names = tables.CORRELATION_SCREEN_COLUMNS
    for r in rows:
        assert names.index(r["partner"]) < names.index(r["feature"])


def test_split_exact_and_stable(spark, mid_dir):
    a = prep.train_test_split(spark, mid_dir)
    rows = a.collect()
    n = len(rows)
    assert n == 24000
    assert sum(r["split"] == "test" for r in rows) == math.ceil(0.2 * n)
    b = prep.train_test_split(spark, mid_dir).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, b), key=repr)


def test_split_on_odd_rows(spark, odd_dir):
    rows = prep.train_test_split(spark, odd_dir).collect()
    assert sum(r["split"] == "test" for r in rows) == math.ceil(0.2 * len(rows))


def test_folds_balanced(spark, odd_dir):
    rows = prep.stratified_folds(spark, odd_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r["Exited"], [0] * 5)[r["fold"]] += 1
    for sizes in by.values():
        assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_pruned_features(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(tables.pruned_features(spark, data_dir), duck_query(data_dir, tables.PRUNED_FEATURES_SQL))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_formatted_report(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(tables.formatted_geography_report(spark, data_dir),
                     duck_query(data_dir, tables.FORMATTED_GEOGRAPHY_REPORT_SQL))


def test_exploratory_report_sections(spark, small_dir):
    from churnlab.jobs.report import exploratory_report
    rows = exploratory_report(spark, small_dir).collect()
    sections = {r["section"] for r in rows}
    assert {"churn_rate", "churn_by_geography", "describe_numeric", "shapiro_wilk_normality"} <= sections
    rate = [r["value"] for r in rows if r["section"] == "churn_rate" and r["metric"] == "churn_rate"]
    assert len(rate) == 1 and 0 <= rate[0] <= 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_correlated_features_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(tables.correlated_features(spark, data_dir),
                     duck_query(data_dir, tables.CORRELATED_FEATURES_SQL), rel=1e-8, abs_tol=1e-8)


@pytest.mark.parametrize("job,sql", [(tables.constant_columns, tables.CONSTANT_COLUMNS_SQL),
                                     (tables.column_roles, tables.COLUMN_ROLES_SQL),
                                     (tables.variance_filter, tables.VARIANCE_FILTER_SQL)],
                         ids=["constant_columns", "column_roles", "variance_filter"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_screens_match_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_query(data_dir, sql), rel=1e-8, abs_tol=1e-8)
