"""Models cross-validated together against the same ones fitted one at a time."""

from __future__ import annotations

import pytest

from churnlab.plans import modeling
from churnlab.sources.tables import customer_records


@pytest.fixture(scope="module")
def train(spark, mid_dir, tmp_path_factory):
    data = modeling.prepare(customer_records(spark, mid_dir), str(tmp_path_factory.mktemp("side")))
    rows = data.train.cache()
    yield rows
    rows.unpersist()


def _recall(model, rows) -> float:
    leavers = model.transform(rows.where("label = 1"))
    return 100.0 * leavers.where("prediction = 1").count() / leavers.count()


@pytest.mark.parametrize("name,settings", [
    ("logistic_regression", [{"C": 0.1, "penalty": "l2"}, {"C": 1e-3, "penalty": "l1"}]), ("linear_svm", [{"C": 4.2, "gamma": 0.202}])])
def test_linear_models_match_single_fits(train, name, settings):
    family = modeling.FAMILIES[name]
    est = family.make()
    maps = [family.params(est, s, 20_000) for s in settings]
    together = modeling._fold_recalls(family, est, train, maps, 1)
    for params, recalls in zip(maps, together):
        assert abs(recalls[2] - _recall(est.fit(train.where("fold <> 2"), params), train.where("fold = 2"))) < 1


def test_forests_keep_the_nodes_of_rows_while_they_grow(train):
    est = modeling.FAMILIES["random_forest"].make()
    assert est.getCacheNodeIds()
    small = {est.numTrees: 3, est.maxDepth: 4}
    # Reading one file in one task, so that both draw the same rows.
    rows = train.coalesce(1)
    kept, again = (est.copy(small | {est.cacheNodeIds: c}).fit(rows).toDebugString.split("\n", 1)[1] for c in (True, False))
    assert kept == again


def test_a_search_compares_settings_on_all_training_rows(train):
    assert train.where("NOT searched").count() == 0 and modeling.SEARCH_ROWS > 10 ** 12
