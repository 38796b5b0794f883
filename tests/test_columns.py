"""Column selection, cohorts, labels and SQL views on rows built here."""

from __future__ import annotations

import pytest

from churnlab.functions.columns import map_labels


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([("Ana", 1, 2.5), ("Bo", 0, None), (None, None, 4.0), ("Cy", 7, 1.0)],
                                 "name string, active int, balance double")


def test_map_labels(people):
    labels = {0: "inactive", 1: "active"}
    rows = people.select(map_labels("active", labels).alias("label"),
                         map_labels("active", labels, keep_unmapped=True).alias("kept")).collect()
    assert [r["label"] for r in rows] == ["active", "inactive", None, None]
    assert [r["kept"] for r in rows] == ["active", "inactive", None, "7"]
