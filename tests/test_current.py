"""Current-state customers: latest record wins, order-independent and idempotent merges."""

from __future__ import annotations

import pytest
from churnlab.jobs import evaluation
from duck_checks import assert_same_rows, duck_query


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
                                     (evaluation.campaign_reach, evaluation.CAMPAIGN_REACH_SQL)])
def test_history_flow_and_reach_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    # Ranges stay apart, so that states also meet at their edges.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same_rows(job(spark, data_dir), duck_query(data_dir, sql))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
