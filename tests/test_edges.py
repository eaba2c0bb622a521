"""Edge enrichment on small built tables: hour selection, join semantics,
hour-slice replacement and a resumable backfill."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import edges, graph
from ledgerwatch.operators.edges import CARD, EDGE_SPECS, IP, PHONE, TRANSFER, enrich_all_hours, enrich_hour
from ledgerwatch.plans import reports
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table
from tests.helpers import canon, utc, write_tables

# Accounts, addresses, cards and phones below are made up for the tests.
H = "2023-08-12T15:30:00"


def parts(y="2023", m="08", d="12", h="15"):
    return {"year": y, "month": m, "day": d, "hour": h}


def tables(spark):
    return write_tables(spark, {
        "transfer_events": [
            {"source_account": "account123", "number_of_transfer": 1, "destination_account": "account456",
             "transaction_timestamp": utc(2023, 8, 12, 16, 45), **parts()},
            {"source_account": "account456", "number_of_transfer": 2, "destination_account": "account123",
             "transaction_timestamp": utc(2023, 8, 12, 15, 5), **parts(m="8", h=" 15")},
            {"source_account": "account789", "number_of_transfer": 3, "destination_account": "account123",
             "transaction_timestamp": utc(2023, 8, 12, 15, 6), **parts()},
            {"source_account": None, "number_of_transfer": 4, **parts()},
            {"source_account": "account123", "number_of_transfer": 5, **parts(h="1t")},
            {"source_account": "account123", "number_of_transfer": 6, **parts(h="16")},
        ],
        "account_info": [
            {"source_account_event": "account123"},
            {"source_account_event": "account456"},
            {"source_account_event": "account456"},
            {"source_account_event": None},
        ],
        "card_events": [
            {"timestamp": utc(2023, 8, 12, 15, 1), "expiration_date": "2023-08-19 ", "account_id": "account123", **parts()},
            {"timestamp": utc(2023, 8, 12, 15, 2), "expiration_date": "08/27", "account_id": "account456", **parts()},
        ],
        "card_info": [
            {"account_number": "account123", "credit_card_number": "111 555"},
            {"account_number": "account456", "credit_card_number": "111 222"},
        ],
        "ip_events": [
            {"IP": "192.168.1.2", "IP_created_timestamp": utc(2023, 8, 12, 15, 1), **parts()},
            {"IP": "192.168.1.3", "IP_created_timestamp": utc(2023, 8, 12, 15, 2), **parts()},
            {"IP": "192.168.1.4", "IP_created_timestamp": utc(2023, 8, 12, 15, 3), **parts(h="1t")},
        ],
        "ip_info": [
            {"account_ID": "456", "IP_event": "192.168.1.2", "Action_Type": "login", "Login_Time": "t"},
            {"account_ID": "789", "IP_event": "192.168.1.3", "Action_Type": "login", "Login_Time": "t"},
            {"account_ID": "999", "IP_event": "192.168.1.4", "Action_Type": "login", "Login_Time": "t"},
        ],
        "phone_events": [
            {"timestamp": utc(2023, 8, 12, 15, 1), "account_id": "5e6f7g8h", "phone_number": "555-987-6543", **parts()},
            {"timestamp": utc(2023, 8, 12, 15, 2), "account_id": "1a2b3c4d", "phone_number": "(555) 123-4567", **parts()},
        ],
        "phone_info": [
            {"phone": "555-987-6543", "phone_created_timestamp": utc(2022, 1, 1)},
            {"phone": "555-987-6543", "phone_created_timestamp": utc(2022, 6, 1)},
            {"phone": "555-123-4567", "phone_created_timestamp": utc(2022, 6, 1)},
        ],
        "email_events": [
            {"timestamp": utc(2023, 8, 12, 15, 1), "email": "user@example.com", "pp_account": "account123", **parts()},
            {"timestamp": utc(2023, 8, 12, 15, 2), "email": "USER2@example.com", "pp_account": "account456", **parts()},
        ],
        "email_info": [
            {"org_email": "user@example.com", "email_created_timestmap": "unknown"},
            {"org_email": "user2@example.com", "email_created_timestmap": "2020-01-01"},
        ],
    })


def _edges(spark, root, kind):
    spec = EDGE_SPECS[kind]
    return enrich_hour(spec, read_table(spark, root, spec.events), read_table(spark, root, spec.lookup), H)


def test_transfer_edges_follow_partition_parts(spark):
    root = tables(spark)
    rows = _edges(spark, root, "transfer").collect()
    pairs = sorted((r["src"], r["dst"]) for r in rows)
    # The 16:45 event sits in hour 15; a duplicated profile repeats the event;
    # a sender without a profile, a null sender and junk hours vanish.
    assert pairs == [("account123", "account456"), ("account456", "account123"), ("account456", "account123")]
    assert {r["edge_type"] for r in rows} == {"TRANSFER"}
    assert rows[0].asDict().keys() >= {"transaction_fee", "number_of_transfer"}


def test_other_edge_kinds(spark):
    root = tables(spark)
    card = sorted((r["src"], r["dst"], r["expiration_date"]) for r in _edges(spark, root, "card").collect())
    assert card == [("account123", "111 555", "2023-08-19 "), ("account456", "111 222", "08/27")]
    ip = sorted((r["src"], r["dst"]) for r in _edges(spark, root, "ip").collect())
    assert ip == [("192.168.1.2", "456"), ("192.168.1.3", "789")]
    phone = sorted((r["src"], r["dst"], r["timestamp"]) for r in _edges(spark, root, "phone").collect())
    assert [(s, d) for s, d, _ in phone] == [("555-987-6543", "5e6f7g8h")] * 2
    assert phone[0][2] != phone[1][2]
    email = [(r["src"], r["email_created_timestmap"]) for r in _edges(spark, root, "email").collect()]
    assert email == [("user@example.com", "unknown")]


def test_all_hours_equals_union_of_hours(spark):
    root = tables(spark)
    for spec in (TRANSFER, CARD, IP, PHONE):
        ev, lk = read_table(spark, root, spec.events), read_table(spark, root, spec.lookup)
        every = enrich_all_hours(spec, ev, lk).drop("hour_start")
        hours = [utc(2023, 8, 12, 15), utc(2023, 8, 12, 16)]
        union = enrich_hour(spec, ev, lk, hours[0]).unionByName(enrich_hour(spec, ev, lk, hours[1]))
        assert sorted(map(tuple, every.collect()), key=repr) == sorted(map(tuple, union.collect()), key=repr)


def test_hour_filter_reaches_the_scan(spark, sf001):
    spec = TRANSFER
    ev = read_table(spark, sf001, "transfer_events")
    plan = enrich_hour(spec, ev, read_table(spark, sf001, "account_info"), H)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(source_account)" in plan


def test_edges_of_a_busy_address_are_made_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(edges, "BLOCK_ROWS", 2)
    root = write_tables(spark, {
        "ip_events": [{"IP": "10.0.0.1", "IP_owner_name": str(n), **parts()} for n in range(7)]
        + [{"IP": "10.0.0.2", "IP_owner_name": "x", **parts()}, {"IP_owner_name": "no address", **parts()}],
        "ip_info": [{"account_ID": str(n), "IP_event": ip} for ip, of in (("10.0.0.1", 5), ("10.0.0.2", 1)) for n in range(of)],
    })
    made = enrich_all_hours(EDGE_SPECS["ip"], read_table(spark, root, "ip_events"), read_table(spark, root, "ip_info"))
    rows = made.select("IP_owner_name", "dst", "src", F.spark_partition_id().alias("task")).collect()
    want = [(str(n), str(account)) for n in range(7) for account in range(5)] + [("x", "0")]
    assert sorted((r[0], r[1]) for r in rows) == sorted(want)
    assert len({r["task"] for r in rows if r["src"] == "10.0.0.1"}) > 1


def test_small_hours_are_written_by_several_tasks(spark, out_dir):
    hours = spark.range(48).select("id", F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"))
    sinks.replace_partitions(sinks.add_hour_parts(hours).drop("hour_start"), f"{out_dir}/t")
    files = [f for _, _, names in os.walk(f"{out_dir}/t") for f in names if f.endswith(".parquet")]
    assert len(files) == 48 and len({f[:10] for f in files}) > 1
    assert sorted(r["id"] for r in sinks.read_hour_table(spark, f"{out_dir}/t").collect()) == list(range(48))


def test_neighbouring_small_hours_are_written_together(spark, out_dir):
    hours = spark.range(480).select("id", F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"))
    sinks.replace_partitions(sinks.add_hour_parts(hours).drop("hour_start"), f"{out_dir}/t")
    folders = [(f, names) for f, _, names in os.walk(f"{out_dir}/t") if "part_hour" in f]
    assert len(folders) == 480 and all(len(names) == 1 for _, names in folders)
    assert len({(os.path.dirname(f), names[0][:10]) for f, names in folders}) < 80


def test_vertices_count_a_busy_address_before_it_meets_its_accounts(spark):
    seen = [{"IP": "10.0.0.1", "IP_created_timestamp": utc(2023, 8, 12, h), **parts()} for h in (1, 2, 3)]
    root = write_tables(spark, {
        "ip_events": seen + [{"IP": "10.0.0.1", **parts()}, {"IP": "10.0.0.1", **parts(h="24")}],
        "ip_info": [{"account_ID": a, "IP_event": "10.0.0.1"} for a in ("a", "b", "b")],
    })
    assert sum(kind.count() for kind in reports.all_edges(spark, root)) == 3
    every = [enrich_all_hours(s, read_table(spark, root, s.events), read_table(spark, root, s.lookup)) for s in EDGE_SPECS.values()]
    want = canon(graph.vertex_table(every).collect())
    assert canon(reports.vertex_table(spark, root).collect()) == want and len(want) == 3
