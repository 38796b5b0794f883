"""Cleaned values and tests between classes, on small tables made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from churnlab import presets
from churnlab.functions.stats import chi_square_sf
from churnlab.operators.cleaning import clean_records
from churnlab.operators.significance import chi_square_tests, rank_sum_tests


def test_spellings_padding_and_impossible_numbers(spark):
    texts = ["España", "España", " FR ", "Frànce", " ", None, "Peru ", "DE"]
    rows = [("f", i, t, -1 if i == 0 else i) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[2]], "source_file string, RowNumber int, Geography string, Age int")
    spellings = {"Geography": presets.SPELLINGS["Geography"]}
    clean = clean_records(table, ["source_file", "RowNumber"], spellings, [("Age", "< 0")])
    got = {r["RowNumber"]: (r["Geography"], r["Age"], r["fixes"]) for r in clean.collect()}
    want = ["Spain", "Spain", "France", "France", None, None, "Peru", "Germany"]
    assert got == {i: (w, None if i == 0 else i, ([] if w == texts[i] else ["Geography"]) + (["Age"] if i == 0 else [])) for i, w in enumerate(want)}
    again = clean_records(clean.drop("fixes"), ["source_file", "RowNumber"], spellings, [("Age", "< 0")])
    assert all(not r["fixes"] for r in again.collect())


def test_tests_between_classes_equal_brute_force(spark):
    pick = random.Random(7)
    rows = [(int(pick.random() < 0.4), float(pick.randrange(9)) if pick.random() < 0.9 else None, pick.choice("abc"), 5.0, None) for _ in range(90)]
    table = spark.createDataFrame([(c, x + c if x is not None else None, t, s, n) for c, x, t, s, n in rows],
                                  "c int, x double, t string, same double, none double")
    found = table.collect()
    one, zero = ([r["x"] for r in found if r["c"] == c and r["x"] is not None] for c in (1, 0))
    a, b, n = len(one), len(zero), len(one) + len(zero)
    u = sum((p > q) + (p == q) / 2 for p in one for q in zero)
    ties = sum(t ** 3 - t for t in Counter(one + zero).values())
    z = (u - a * b / 2) / math.sqrt(a * b / 12 * (n + 1 - ties / (n * (n - 1))))
    got = {r["attribute"]: tuple(r)[2:] for r in rank_sum_tests(table, ["x", "same", "none"], "c").collect()}
    assert got["x"] == pytest.approx((n, z, 2 * u / (a * b) - 1, math.erfc(abs(z) / math.sqrt(2))))
    assert got["same"] == (90, None, None, None) and got["none"] == (0, None, None, None)
    cells, by_class, by_text = Counter((r["c"], r["t"]) for r in found), Counter(r["c"] for r in found), Counter(r["t"] for r in found)
    chi = sum((cells[c, t] - by_class[c] * by_text[t] / 90) ** 2 / (by_class[c] * by_text[t] / 90) for c in by_class for t in by_text)
    got = {r["attribute"]: tuple(r)[2:] for r in chi_square_tests(table, ["t", "same"], "c").collect()}
    assert got["t"] == pytest.approx((90, chi, math.sqrt(chi / 90), math.exp(-chi / 2))) and got["same"][1:] == (None, None, None)


def test_chi_square_tail(spark):
    # Critical values of the 5 percent level from printed tables.
    known = [(3.841, 1), (5.991, 2), (7.815, 3), (18.307, 10), (124.342, 100)]
    got = spark.createDataFrame(known, "x double, k long").select(chi_square_sf("x", "k").alias("p")).collect()
    assert [round(r["p"], 3) for r in got] == [0.05] * 5
