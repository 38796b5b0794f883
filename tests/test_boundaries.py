"""Boundary cases of bins, ratios, quantiles, flags, encodings and quality gates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlab.functions import binning
from churnlab.operators import preparation, profiling, quality, quantiles


def _one_col(spark, values, typ="int", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {typ}")


def test_age_bands(spark):
    ages = [17, 18, 25, 30, 50, 51, 65, 101, None]
    df = _one_col(spark, ages, name="Age")
    rows = df.select("Age", binning.age_bucket().alias("b"), binning.age_group().alias("g"),
                     binning.age_band().alias("a")).collect()
    got = {r["Age"]: (r["b"], r["g"], r["a"]) for r in rows}
    assert got == {
        17: ("Young", None, None), 18: ("Young", None, "18_24"), 25: ("Young", "18-30", "18_24"),
        30: ("Adult", "18-30", "25_34"), 50: ("Adult", "41-50", "45_54"), 51: ("Senior", "51-60", "45_54"),
        65: ("Senior", "61+", "55_64"), 101: ("Senior", None, "65_More"), None: ("Senior", None, None)}


def test_credit_bands_and_flags(spark):
    df = _one_col(spark, [301, 302, 501, 701, 702, 720, 721], name="CreditScore")
    out = df.select("CreditScore", binning.credit_band().alias("band"),
                    F.when(F.col("CreditScore") >= 721, 1).otherwise(0).alias("hi")).collect()
    got = {r["CreditScore"]: (r["band"], r["hi"]) for r in out}
    assert [got[s][0] for s in (301, 302, 501, 701, 702)] == ["very_low", "low", "low", "good", "excellent"]
    assert (got[720][1], got[721][1]) == (0, 1)


def test_quartiles_and_fences(spark):
    df = _one_col(spark, [1, 2, 3, 10])
    r = profiling.iqr_outliers(df, ["x"]).first()
    assert (r["q1"], r["q3"], r["lower"], r["upper"], r["total"], r["pct"]) == (1.75, 4.75, -2.75, 9.25, 1, 25.0)


def test_repeated_edges_and_fallback(spark):
    df = _one_col(spark, [0.0, 0.0, 0.0, 40.0, 100.0], "double", "Balance")
    bins = quantiles.quantile_bins(df, "Balance", 4, "b").orderBy("Balance").collect()
    assert [r["b"] for r in bins] == [0, 0, 0, 0, 1]
    groups = quantiles.quantile_or_equal_width_bins(df, "Balance", ["Low", "Medium", "High", "Very High"],
                                                    "g", "rule").orderBy("Balance").collect()
    assert [r["g"] for r in groups] == ["Low", "Low", "Low", "Medium", "Very High"]
    assert {r["rule"] for r in groups} == {"equal_width"}


def test_column_roles_binary_and_constant(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (None, 0)], "a int, b int")
    roles = {r["column"]: r["role"] for r in preparation.column_roles(df).collect()}
    assert roles == {"a": "binary", "b": "numeric"}
    const = {r["column"]: r["distinct_values"] for r in preparation.constant_columns(df).collect()}
    assert const == {"b": 1}


def test_unseen_level_encodes_to_zeros(spark):
    fit = _one_col(spark, ["a", "b"], "string", "c")
    out = preparation.one_hot(_one_col(spark, ["z", None, "b"], "string", "c"), fit, {"c": "v"}).collect()
    assert [r["v"] for r in out] == [[0, 0], [0, 0], [0, 1]]


def test_empty_table_gate(spark):
    empty = spark.createDataFrame([], "Age int, CustomerId bigint, loaded_at timestamp, extracted_at timestamp")
    rows = quality.quality_gate(empty, "t", ["CustomerId"], [("Age", "<= 0")],
                                [("loaded_at", "extracted_at")], fail_on_error=True).collect()
    got = {(r["check"], r["column"]): (r["violations"], r["passed"]) for r in rows}
    assert got[("volumetry", "rows")] == (0, False)
    assert got[("numeric", "Age")] == (0, True) and got[("not_null", "CustomerId")] == (0, True)


def test_gate_fails_in_order(spark):
    df = spark.createDataFrame([(0, None)], "Age int, CustomerId bigint")
    with pytest.raises(quality.QualityError, match="not_null"):
        quality.quality_gate(df, "t", ["CustomerId"], [("Age", "<= 0")], fail_on_error=True)


def test_encodings_have_no_level_limit(spark):
    many = spark.range(10_001).select(F.format_string("%05d", "id").alias("c"))
    codes = preparation.label_codes(many.union(spark.sql("SELECT CAST(NULL AS STRING)")), "c", "code").collect()
    assert len(codes) == 10_002 and all(r["code"] == (None if r["c"] is None else int(r["c"])) for r in codes)
    row = preparation.one_hot(many.where("c = '00007'"), many, {"c": "v"}).first()
    assert len(row["v"]) == 10_001 and row["v"][7] == sum(row["v"]) == 1
