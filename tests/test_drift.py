"""Monthly drift of features against a plain comparison of both months' values."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import drift


def test_drift_equals_a_plain_comparison(spark):
    draw = random.Random(5)
    rows = [(dt.datetime(2023, m, draw.randint(1, 28)), draw.choice([None, draw.gauss(m, 2), 1.0])) for m in (1, 2, 3, 5, 6) for _ in range(300)]
    rows += [(dt.datetime(2023, 7, 1), None)]
    table = spark.createDataFrame(rows, "at timestamp, x double")
    counts = drift.value_counts(table, "at", {"x": F.col("x"), "high": F.col("x") > 3})
    got = {(r["feature"], r["month"].month): r for r in drift.monthly_drift(counts).collect()}
    assert set(got) == {(f, m) for f in ("x", "high") for m in (2, 3, 6, 7)}
    for (feature, month), row in got.items():
        now, then = (
            [v if feature == "x" else float(v > 3) for at, v in rows if at.month == m and v is not None] for m in (month, month - 1)
        )
        assert (row["n_values"], row["n_previous"]) == (len(now), len(then))
        if not now:
            assert row["drift"] is None
            continue
        apart = max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in then) / len(then)) for x in now + then)
        assert row["drift"] == pytest.approx(apart)


def test_no_rows_have_no_drift(spark):
    empty = spark.createDataFrame([], "at timestamp, x double")
    assert drift.monthly_drift(drift.value_counts(empty, "at", {"x": F.col("x")})).count() == 0


def test_values_of_one_feature_do_not_meet_in_one_task(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        table = spark.createDataFrame([(dt.datetime(2023, m, 1), float(m)) for m in (1, 2)], "at timestamp, x double")
        moved = drift.monthly_drift(drift.value_counts(table, "at", {"x": F.col("x")}))
        plan = moved._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and not re.search(r"SortMergeJoin \[feature#\d+\],", plan)
