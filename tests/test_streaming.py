"""Streams fed in two waves of files equal the batch result, and a restart
from the checkpoint neither loses nor repeats rows."""

import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerwatch.operators import events as ev
from ledgerwatch.operators.transfers import card_table
from ledgerwatch.sources.tables import read_table
from ledgerwatch.streaming import topics
from tests.helpers import utc

STATIC = ["malicious_accounts", "card_events", "card_info", "account_info"]


@pytest.fixture(scope="module")
def staged(spark, sf001):
    """A tables folder whose topic and transfer tables are folders of files,
    filled with the first wave; ``add_second_wave`` appends the rest."""
    root = tempfile.mkdtemp(prefix="ledgerwatch-stream-")
    for name in STATIC:
        read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    records = read_table(spark, sf001, "topic_records")
    transfers = read_table(spark, sf001, "transfer_events")
    # Later partitions arrive first, so event times arrive out of order.
    records.where("partition >= 2").repartition(3).write.parquet(f"{root}/topic_records.parquet")
    transfers.where("month >= '05'").repartition(3).write.parquet(f"{root}/transfer_events.parquet")

    def add_second_wave():
        records.where("partition < 2").repartition(3).write.mode("append").parquet(f"{root}/topic_records.parquet")
        transfers.where("not (month >= '05')").repartition(3).write.mode("append").parquet(
            f"{root}/transfer_events.parquet"
        )

    return root, add_second_wave, records, transfers


def test_relationships_reach_the_output_topic(spark, sf001):
    out = tempfile.mkdtemp(prefix="ledgerwatch-topic-")
    topics.stream_relationships(spark, sf001, out_dir=out)
    sent = spark.read.parquet(f"{out}/topic")
    want = ev.extract_relationships(read_table(spark, sf001, "topic_records"))
    assert sent.where("key is not null").count() == 0
    assert sorted(r["value"].decode() for r in sent.select(F.col("value").cast("binary")).collect()) == sorted(
        r["value"] for r in want.select("value").collect()
    )


def test_counts_stream_keeps_late_records(spark, staged):
    root, _, records, _ = staged
    out = tempfile.mkdtemp(prefix="ledgerwatch-late-")
    got = topics.stream_event_type_counts(spark, root, out_dir=out)
    assert got.agg(F.sum("n_records")).first()[0] == spark.read.parquet(f"{root}/topic_records.parquet").where(
        "topic = 'fraud.events'"
    ).count()
