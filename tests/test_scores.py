"""Risk models: they learn a planted pattern, judge on held-out accounts, and score
streams as they score tables. All accounts and transfers are made up."""

import datetime as dt
import json
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import events, scoring
from ledgerwatch.plans import scores
from ledgerwatch.schemas import TOPIC_RECORDS
from ledgerwatch.sources import models, sinks
from ledgerwatch.sources.tables import Tables, read_table
from ledgerwatch.streaming import serving
from ledgerwatch.streaming.scores import score_transactions, stream_transfer_scores
from tests.helpers import canon, duck, sql_rows, spark_rows, utc, write_tables


def transactions(n, bad):
    """Malicious accounts send large amounts, mostly at night."""
    rnd = random.Random(n)
    for i in range(n):
        account = f"{'bad' if i % 4 == 0 and bad else 'good'}{i % 60}"
        evil = account.startswith("bad")
        at = utc(2023, 2 + i % 6, 1 + i % 27, rnd.randrange(5) if evil else rnd.randrange(6, 24), i % 60)
        yield i, account, at, rnd.randrange(800, 3000) if evil else rnd.randrange(1, 900)


def record(offset, number, account, at, amount):
    event = {"event_type": "transaction", "number_of_transfer": number, "account": account, "amount_of_transfer": amount,
             "ip_sender": "1.1.1.1", "ip_receiver": "2.2.2.2", "email": None, "props": {"time": at and at.timestamp()}}
    return {"value": bytearray(json.dumps(event).encode()), "topic": "fraud.events", "partition": offset % 3, "offset": offset,
            "timestamp": utc(2023, 8, 1, 0, offset % 60), "timestampType": 0}


@pytest.fixture(scope="module")
def tables(spark):
    sent = [
        {"number_of_transfer": n, "source_account": a, "destination_account": f"good{n % 7}", "transaction_timestamp": at,
         "transaction_amount": Decimal(amount), "ip_sender": "1.1.1.1", "year": "2023", "month": "01", "day": "01", "hour": "01"}
        for n, a, at, amount in transactions(1200, True)
    ]
    new = [record(i, 1100 + n, a, at, amount) for i, (n, a, at, amount) in enumerate(transactions(300, True))]
    new += [record(400, 1150, "good1", None, 7), record(401, 5000, None, None, None), record(402, 5001, "good1", None, 3)]
    return write_tables(spark, {
        "transfer_events": sent, "topic_records": new,
        "malicious_accounts": [{"sender_ip": "1.1.1.1", "account_number": f"bad{i}"} for i in range(0, 60, 4)] + [{"sender_ip": "x"}],
    })


def test_accounts_are_told_apart_by_behaviour(spark, tables, out_dir):
    scored = scores.malicious_account_classifier(spark, tables, out_dir)
    assert scored.count() == scored.select("account").distinct().count() == 62
    assert scored.where("score is null or score not between 0 and 1").count() == 0
    quality = spark.read.parquet(f"{out_dir}/quality").first()
    assert quality["n_malicious"] + quality["n_other"] == scored.where("held_out").count() > 0
    assert quality["area_under_roc"] > 0.9
    assert "malicious" not in scores.ACCOUNT_FEATURES and "blocked_status" not in scores.ACCOUNT_FEATURES


def test_stored_model_scores_every_transfer(spark, tables, out_dir):
    first = spark_rows(scores.transfer_risk_scores(spark, tables, out_dir))
    assert len(first) == 1200 and all(0 <= r[-2] <= 1 and r[-1] == (r[-2] < 0.5) for r in first)
    assert spark.read.parquet(f"{out_dir}/quality").first()["area_under_roc"] > 0.9
    assert spark_rows(scores.transfer_risk_scores(spark, tables, out_dir)) == first
    assert models.versions(spark, out_dir).count() == 1


def test_only_a_better_model_replaces_the_one_in_use(spark, tables, out_dir):
    def worse(examples, features):
        return scoring.train(examples.withColumn("malicious", ~F.col("malicious")), features)

    scores.model_refresh(spark, tables, out_dir, train=worse)
    scores.model_refresh(spark, tables, out_dir)
    scores.model_refresh(spark, tables, out_dir, train=worse)
    rows = {r["version"]: r for r in scores.model_refresh(spark, tables, out_dir).collect()}
    assert [rows[v]["promoted"] for v in (1, 2, 3, 4)] == [True, True, False, False]
    assert rows[3]["current_area_under_roc"] == rows[2]["area_under_roc"] > 0.9


def test_quality_equals_its_definition(spark):
    rows = [(True, 0.9), (True, 0.4), (False, 0.4), (False, 0.1), (False, 0.6)]
    got = scoring.quality(spark.createDataFrame(rows, "malicious boolean, score double")).first()
    assert tuple(got) == (2, 3, pytest.approx(4.5 / 6), 0.5, 0.5)
    none = scoring.quality(spark.createDataFrame([], "malicious boolean, score double")).first()
    assert tuple(none) == (0, 0, None, None, None)


def staged(spark, tables, order):
    """The same tables with the topic as files added one by one."""
    root = tempfile.mkdtemp(prefix="ledgerwatch-topic-")
    for name in ("transfer_events", "malicious_accounts"):
        read_table(spark, tables, name).write.parquet(f"{root}/{name}.parquet")
    records = Tables(spark, tables).topic_records

    def add(partition):
        wave = records.where(F.col("partition") == partition)
        spark.createDataFrame(wave.collect(), TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(f"{root}/topic_records.parquet")

    add(order[0])
    return root, [lambda p=p: add(p) for p in order[1:]]


@pytest.fixture
def few_buckets(monkeypatch):
    """Small stored tables, so that upserts of a few rows write a few files."""
    monkeypatch.setattr(sinks.merge_by_key, "__defaults__", (2,))


def test_streamed_scores_equal_a_batch_in_any_order(spark, tables, out_dir, few_buckets):
    root, later = staged(spark, tables, [2, 0, 1])
    stream_transfer_scores(spark, root, out_dir)
    # The blocklist changes after training.
    Tables(spark, tables).malicious_accounts.limit(1).write.mode("overwrite").parquet(f"{root}/malicious_accounts.parquet")
    for add in later:
        add()
    got = stream_transfer_scores(spark, root, out_dir, max_files_per_trigger=1)
    landed = events.land_transaction_events(Tables(spark, tables).topic_records)
    want = score_transactions(landed, Tables(spark, tables).transfer_events, models.current_model(spark, out_dir), 0.5)
    assert spark_rows(got) == spark_rows(want) and got.count() == 302
    assert got.where("score is null").count() == 0
    assert spark.read.parquet(f"{out_dir}/quality").first()["area_under_roc"] > 0.8


def test_account_totals_are_the_same_for_every_cutoff(spark, tables, out_dir, few_buckets):
    con = duck(tables)
    landed = events.land_transaction_events(Tables(spark, tables).topic_records).toPandas()
    con.register("landed", landed)
    columns = ["account", "n_transfers", "total_amount", "last_at"]
    want = sql_rows(con, serving.ACCOUNT_TOTALS_SQL, columns)
    root, later = staged(spark, tables, [1, 0, 2])
    for add, cutoff in zip(later, [utc(2023, 3, 1), utc(2030, 1, 1)], strict=True):
        serving.account_serving_view(spark, root, cutoff, out_dir)
        add()
    # The live view alone takes what arrived after the last batch run, whatever its time.
    serving.run_batch_view(spark, root, out_dir, utc(2023, 5, 1))
    serving.follow_stream(spark, root, out_dir)
    assert spark_rows(serving.serve_accounts(spark, out_dir)) == canon(want)
    assert spark_rows(serving.account_serving_view(spark, root, dt.datetime(2023, 6, 1), out_dir)) == canon(want)
