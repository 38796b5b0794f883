"""Probability curves against pooling by hand."""

from __future__ import annotations

import math
import random

import numpy as np

from churnlab.jobs.evaluation import calibrate_scores
from churnlab.operators import calibration
from churnlab.sources.tables import model_scores


def pooled(points):
    """Scores and their values: neighbours that fall are put together until none do."""
    by_score = {}
    for score, label in points:
        by_score.setdefault(score, []).append(label)
    pools = []
    for score in sorted(by_score):
        pools.append([sum(by_score[score]), len(by_score[score]), 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return sorted(by_score), [s / n for s, n, scores in pools for _ in range(scores)]


def check(train, tested):
    xs, ys = pooled(train)
    for score, probability in tested:
        assert math.isclose(probability, np.interp(score, xs, ys), abs_tol=1e-9), score
    ordered = [p for _, p in sorted(tested)]
    assert all(a <= b + 1e-12 for a, b in zip(ordered, ordered[1:])) and 0 <= ordered[0] and ordered[-1] <= 1
    assert math.isclose(np.mean(np.interp([s for s, _ in train], xs, ys)), np.mean([y for _, y in train]))


def test_every_model_of_the_tables(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        rows = [r for r in model_scores(spark, data_dir).collect() if r["score"] is not None and math.isfinite(r["score"])]
        got = calibrate_scores(spark, data_dir).collect()
        assert sorted((r["model_name"], r["CustomerId"], r["score"], r["label"]) for r in got) == sorted(
            (r["model_name"], r["CustomerId"], r["score"], r["label"]) for r in rows if r["split"] == "test")
        for name in {r["model_name"] for r in got}:
            check([(r["score"], r["label"]) for r in rows if r["model_name"] == name and r["split"] == "train"],
                  [(r["score"], r["probability"]) for r in got if r["model_name"] == name])


def test_ties_gaps_and_missing_scores(spark):
    rnd = random.Random(5)
    train = [("a", float(rnd.randint(-20, 20)), int(rnd.random() < 0.4)) for _ in range(400)]
    train += [("a", float("nan"), 1), ("a", None, 1), ("a", float("inf"), 0), ("one", 2.0, 1), ("one", 2.0, 0)]
    schema = "m string, score double, label int"
    curves = calibration.fit_curves(spark.createDataFrame(train, schema).repartition(7), "m")
    asked = [("a", x / 4, 0) for x in range(-100, 100)]
    odd = [("a", None, 0), ("a", float("nan"), 0), ("new", 1.0, 0), (None, 1.0, 0), ("one", -5.0, 0), ("one", 9.0, 0)]
    got = calibration.with_probability(spark.createDataFrame(asked + odd, schema), curves, "m").collect()
    check([(s, y) for m, s, y in train[:400]], [(r["score"], r["probability"]) for r in got if r["m"] == "a" and r["probability"] is not None])
    assert len(got) == len(asked + odd) and sum(r["probability"] is None for r in got) == 4
    assert {r["probability"] for r in got if r["m"] == "one"} == {0.5}
    none = spark.createDataFrame([], schema)
    assert calibration.fit_curves(none, "m") == {}
    assert calibration.with_probability(none, {}, "m").collect() == []
