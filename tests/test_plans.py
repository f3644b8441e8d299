"""Physical plans: no Python in the hot path, pruned scans, no cartesian products."""

from __future__ import annotations

import os

import pytest

from procurelake.plans import  marts, refine
from procurelake.sources.tables import export_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def refined(spark, small):
    return refine.refine_contracts(export_rows(spark, small))


def test_refinement_stays_in_the_jvm(spark, small):
    awards = refine.refine_contracts(export_rows(spark, small), materialize=False)
    text = plan_text(awards)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_marts_aggregate_partially_before_the_shuffle(refined):
    text = plan_text(marts.dims_per_company(refined))
    assert "partial_" in text
