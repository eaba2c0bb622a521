"""Event classification, quarantine, landing and relationship extraction on
built topic records, and edge-message decoding and routing."""

import datetime as dt
import json
from ledgerwatch.operators import events as ev
from ledgerwatch.schemas import TOPIC_RECORDS
from tests.helpers import utc

# Every event below is made up for the tests.
TX = {
    "event_type": " Transaction ", "number_of_transfer": 7000000000001, "account": "012345678",
    "ip_sender": "10.0.0.1", "ip_receiver": "10.0.0.2", "amount_of_transfer": 125.45,
    "email": "someone@example.test", "props": {"os": "iOS", "time": 1674777476, "browser": "app", "region": "Japan"},
}


def record(value, offset, partition=0, topic="fraud.events", ts=None):
    raw = value if isinstance(value, bytes) else value.encode("utf-8")
    return (None, raw, topic, partition, offset, ts or utc(2023, 1, 1, 0, 0), 0)


def records(spark):
    rows = [
        record(json.dumps(TX), 0),
        record(json.dumps({**TX, "props": None}), 1),
        record(json.dumps({"event_type": "IP Address Update", "account": "1", "IP": "fd5e::1"}), 2),
        record(json.dumps({"event_type": "email_update", "account": "1", "email": "x"}), 3),
        record(json.dumps({"account": "1", "email": "x"}), 4),
        record('{"event_type": "transaction", "number_of_transfer":', 5),
        record(json.dumps({"event_type": "Credit Card Update", "account": "2", "credit_card": 4907218638707670}), 6),
        record(json.dumps({"event_type": "PhoneNumberUpdate", "account": "3", "phone": "0907-7141"}), 7),
        record(json.dumps({"event_type": "emailupdate", "account": "4"}), 8),
        record(json.dumps({"event_type": "\tTransaction", "account": "5"}), 9),
        record(b"\xff\xfe{}", 10),
        record(json.dumps([1, 2]), 11),
        record(json.dumps({"event_type": None}), 12),
        record(json.dumps(TX), 3, partition=1),
        record(json.dumps({**TX, "account": "999"}), 0, partition=2),
    ]
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def test_classify_reasons(spark):
    got = {(r["partition"], r["offset"]): (r["kind"], r["reason"]) for r in ev.classify_events(records(spark)).collect()}
    assert got[(0, 0)] == ("transaction", None)
    assert got[(0, 2)] == ("ipaddressupdate", None)
    assert got[(0, 3)] == (None, "unknown_type")
    assert got[(0, 4)] == (None, "missing_type")
    assert got[(0, 5)] == (None, "malformed_json")
    assert got[(0, 9)] == (None, "unknown_type")
    assert got[(0, 10)] == (None, "malformed_json")
    assert got[(0, 11)] == (None, "malformed_json")
    assert got[(0, 12)] == (None, "missing_type")
    assert len(got) == 15


def test_rejected_keep_raw_text(spark):
    rej = {r["offset"]: r for r in ev.rejected_events(records(spark)).where("partition = 0").collect()}
    assert set(rej) == {3, 4, 5, 9, 10, 11, 12}
    assert rej[3]["event_type"] == "email_update"
    assert rej[5]["event_type"] is None
    assert "�" in rej[10]["raw_value"]


def test_extract_relationships(spark):
    msgs = ev.extract_relationships(records(spark)).where("partition = 0").collect()
    by = {(r["offset"], r["position"]): r for r in msgs}
    assert [by[(0, i)]["relation"] for i in range(5)] == [
        "account_ip", "account_email", "transfer_ip_sender", "transfer_ip_receiver", "account_region",
    ]
    assert json.loads(by[(0, 0)]["value"]) == {"account": "012345678", "ip": "10.0.0.1"}
    assert json.loads(by[(0, 2)]["value"]) == {"number_of_transfer": 7000000000001, "ip_sender": "10.0.0.1"}
    assert by[(0, 2)]["first"] == "7000000000001"
    assert by[(1, 4)]["second"] is None
    assert json.loads(by[(1, 4)]["value"]) == {"account": "012345678", "region": None}
    assert json.loads(by[(2, 0)]["value"]) == {"account": "1", "IP": "fd5e::1"}
    assert by[(6, 0)]["second"] == "4907218638707670"
    assert json.loads(by[(6, 0)]["value"])["credit_card"] == 4907218638707670
    assert by[(7, 0)]["second"] == "0907-7141"
    assert json.loads(by[(8, 0)]["value"]) == {"account": "4", "email": None}
    # Five messages per transaction and one per update.
    assert len(msgs) == 5 + 5 + 1 + 1 + 1 + 1


def test_land_keeps_first_delivery(spark):
    landed = {r["number_of_transfer"]: r for r in ev.land_transaction_events(records(spark)).collect()}
    assert list(landed) == [7000000000001]
    row = landed[7000000000001]
    assert row["account"] == "012345678"
    assert str(row["amount_of_transfer"]) == "125.45"
    assert row["event_time"] == dt.datetime.fromtimestamp(1674777476, dt.timezone.utc).replace(tzinfo=None)


def test_custom_event_kind_is_extracted(spark):
    login = ev.EventSpec("login", (ev.Message("login_ip", ("account", "account"), ("ip", "ip_sender")),))
    rows = spark.createDataFrame([record(json.dumps({"event_type": "Login", "account": "7", "ip_sender": "10.1.1.1"}), 0)], TOPIC_RECORDS)
    assert ev.classify_events(rows).first()["reason"] == "unknown_type"
    msgs = ev.extract_relationships(rows, ev.EVENT_SPECS + (login,)).collect()
    assert [(m["relation"], m["first"], m["second"]) for m in msgs] == [("login_ip", "7", "10.1.1.1")]
