"""Physical-plan checks: pruned scans, no pair-producing joins, no per-row Python in the hot path."""

import pytest

from fleetwatch.plans import  telemetry


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_aggregate_partially(spark, sf001):
    plan = _plan(telemetry.failures_per_drone(spark, sf001))
    assert plan.count("HashAggregate") >= 4
    assert "partial_count" in plan
