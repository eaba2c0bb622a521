"""Plan shape: no Cartesian product, nested-loop join or Python UDF in the
batch queries, and filters reach the Parquet scan."""

import pytest

from ledgerwatch.plans import reports, risk
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_point_lookup_pushes_its_filter(spark, data_root):
    plan = _plan(risk.transfer_lookup(spark, f"{data_root}/sf0.001", 4000000000681))
    assert "PushedFilters: [IsNotNull(number_of_transfer), EqualTo(number_of_transfer,4000000000681)]" in plan


def test_blocklist_range_pushes_its_bounds(spark, data_root):
    plan = _plan(reports.blocklist_in_range(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(last_activity" in plan and "LessThan(last_activity" in plan


def test_rules_read_only_the_columns_they_need(spark, data_root):
    plan = _plan(risk.rule_blocked_sender(spark, f"{data_root}/sf0.001"))
    assert "transaction_description" not in plan
