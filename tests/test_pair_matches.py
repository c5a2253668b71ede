"""Matches of many queries with many listings: right, and never moved once they are found."""

import pyarrow.parquet as pq
from quarry.plans import catalog


def steps_after_matching(frame) -> str:
    """The part of the plan that works on joined pairs."""
    return frame._jdf.queryExecution().executedPlan().toString().split("Join")[0]


def test_shingle_sets_are_not_broadcast(spark, sf001):
    plan = catalog.near_duplicate_listings(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan
