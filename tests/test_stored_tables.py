"""Stored tables start empty, are rerun with other settings, and keep their keys."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions import json as js
from ledgerwatch.functions.numbering import number_rows
from ledgerwatch.functions.partitions import part_int
from ledgerwatch.operators import graph
from ledgerwatch.sources import sinks


def test_table_merged_from_no_rows_is_read_as_empty(spark, out_dir):
    sinks.merge_by_key(spark, spark.createDataFrame([], "k long, v string"), f"{out_dir}/t", ["k"])
    assert sinks.read_merged(spark, f"{out_dir}/t").collect() == []
    sinks.merge_by_key(spark, spark.createDataFrame([(1, "a")], "k long, v string"), f"{out_dir}/t", ["k"])
    assert [tuple(r) for r in sinks.read_merged(spark, f"{out_dir}/t").collect()] == [(1, "a")]


def test_other_bucket_count_does_not_repeat_keys(spark, out_dir):
    for buckets in (8, 5):
        rows = spark.range(100).select(F.col("id").alias("k"), F.lit(buckets).alias("v"))
        sinks.merge_by_key(spark, rows, f"{out_dir}/t", ["k"], buckets=buckets)
    stored = sinks.read_merged(spark, f"{out_dir}/t").collect()
    assert sorted(r["k"] for r in stored) == list(range(100)) and {r["v"] for r in stored} == {5}


@pytest.mark.parametrize(
    ("text", "is_object"),
    [
        ('{"a": 1}', True), (' {"a": 1} ', True), ('{"a": 1} junk', False), ('{"a": 1}{"b": 2}', False),
        ('{"a": 1},{"b": 2}', False), ('{"a": 1', False), ("[1]", False), ("", False),
    ],
)
def test_only_a_whole_json_object_is_parsed(spark, text, is_object):
    parsed = spark.createDataFrame([(text,)], "t string").select(js.parse_object(F.col("t")).isNotNull())
    assert parsed.first()[0] is is_object


def test_number_field_takes_json_numbers_only(spark):
    rows = spark.createDataFrame([('{"n": 12.5}',), ('{"n": 3}',), ('{"n": "12.5"}',), ('{"n": true}',)], "t string")
    got = rows.select(js.number_field(js.parse_object(F.col("t")), "n", "double")).collect()
    assert [r[0] for r in got] == [12.5, 3.0, None, None]


def test_positions_are_complete_with_columns_outside_the_order(spark):
    rows = spark.range(2_000_000).select((F.col("id") % 1000).alias("k"), F.xxhash64("id").alias("other"))
    got = number_rows(rows, [F.col("k")]).agg(F.min("position"), F.max("position"), F.count_distinct("position"))
    assert tuple(got.first()) == (1, 2_000_000, 2_000_000)


def test_padded_partition_part_is_a_number(spark):
    rows = spark.createDataFrame([("000000000008",), ("99999999999",), ("1t",)], "hour string")
    assert [r[0] for r in rows.select(part_int("hour")).collect()] == [8, None, None]


def test_component_of_a_long_chain_is_whole(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = graph.connected_components(edges, spark.range(301).select(F.col("id").alias("node")))
    assert labels.select("label").distinct().count() == 1
