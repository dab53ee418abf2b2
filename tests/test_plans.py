"""Physical plan checks over every query: no Cartesian products, no
nested-loop joins, no Python evaluation, and pruned scans."""

import pytest

from reconcilia.queries import QUERIES

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]

# Queries that write reports or read files they wrote have plans over those
# files; they are covered by their own tests.
SKIP = {"write_audit_report"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - SKIP))
def test_plan_shape(spark, small_dir, name):
    text = plan_text(QUERIES[name](spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_deduction_scan_is_pruned(spark, small_dir):
    text = plan_text(QUERIES["deduction_audit"](spark, small_dir))
    assert "goal_amount" not in text
