"""Physical plans: no Python UDFs in row-level work, pruned scans, partial aggregation."""

from __future__ import annotations

import pytest

from churnlab.jobs import evaluation, preparation, profiles, quality, segments, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [segments.churn_by_geography, segments.churn_by_balance_decile, segments.churn_segment_cube,
            segments.risk_segments, quality.quality_report, quality.quality_by_file,
            profiles.describe_numeric, profiles.histogram, profiles.customer_bands, tables.wide_features,
            preparation.standardize, preparation.one_hot_encode, evaluation.roc_auc]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(segments.churn_pivot_age_products(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<Age:int,NumOfProducts:int,Exited:int>" in scan
    assert "PushedFilters: [IsNotNull(NumOfProducts)" in scan


def test_grouped_reports_combine_map_side(spark, small_dir):
    plan = _plan(segments.churn_by_gender(spark, small_dir))
    assert "partial_count" in plan and "Exchange hashpartitioning" in plan
