"""Point-in-time features and signals against plain Python and SQL, with ties, exact
borders of windows and one busy account."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerwatch.functions.running import running_totals
from ledgerwatch.operators import features, signals
from ledgerwatch.plans import alerts, scores
from ledgerwatch.sources.tables import Tables
from tests.helpers import assert_matches_sql, utc, write_tables

START = utc(2023, 3, 1)


def transfer(number, sender, receiver, at, amount=10):
    return {
        "number_of_transfer": number, "source_account": sender, "destination_account": receiver,
        "transaction_timestamp": at, "transaction_amount": Decimal(amount), "year": "2023", "month": "03", "day": "01", "hour": "00",
    }


@pytest.fixture(scope="module")
def made_up(spark):
    """Two in three transfers come from one account; many share an instant or lie exactly
    a day, five minutes or an hour apart. Rows repeat, and some parts are null."""
    rnd = random.Random(4)
    steps = [dt.timedelta(0), dt.timedelta(minutes=5), dt.timedelta(minutes=5, microseconds=1), dt.timedelta(hours=1), dt.timedelta(days=1)]
    at, rows = START, []
    for n in range(400):
        at += rnd.choice(steps) if rnd.random() < 0.5 else dt.timedelta(0)
        sender = "busy" if rnd.random() < 0.66 else f"a{rnd.randrange(6)}"
        rows.append(transfer(n, sender, f"a{rnd.randrange(6)}", at, rnd.choice([0, 5, 20])))
    rows += rows[:20] + [transfer(900, None, "a1", at), transfer(901, "a1", None, at), transfer(902, "a1", "a2", None)]
    changes = [{"account_id": r["source_account"], "timestamp": r["transaction_timestamp"] - rnd.choice(steps)} for r in rows[::9]]
    return write_tables(spark, {
        "transfer_events": rows,
        "account_info": [{"source_account_event": "busy", "transfer_limit": x} for x in (30, 10, None)],
        "card_events": changes,
        "phone_events": changes[::2],
        "email_events": [{"pp_account": "busy", "timestamp": START}, {"pp_account": None, "timestamp": START}],
        "ip_info": [{"account_ID": a, "IP_event": ip} for a, ip in [("busy", "1.1.1.1"), ("a1", "1.1.1.1"), ("a2", "9.9.9.9")]],
        "account_identifiers": [{"account": a, "kind": "email", "identifier": e} for a, e in [("busy", " X@y.z"), ("a2", "x@Y.z "), ("a3", "")]],
    })


def test_features_equal_brute_force(spark, made_up):
    rows = {tuple(r) for r in Tables(spark, made_up).transfer_events.select(*features.TRANSFER_KEY).collect() if None not in tuple(r)}
    got = {tuple(r)[:5]: r for r in scores.transfer_feature_table(spark, made_up).collect()}
    assert set(got) == rows
    by_sender = defaultdict(list)
    for r in rows:
        by_sender[r[1]].append(r)
    for r in rows:
        earlier = [e for e in by_sender[r[1]] if e[3] < r[3]]
        mean = sum(e[4] for e in earlier) / len(earlier) if earlier else None
        f = got[r]
        assert f["sent_before"] == len(earlier)
        assert f["sent_last_day"] == sum(r[3] - e[3] <= dt.timedelta(days=1) for e in earlier)
        assert f["receivers_before"] == len({e[2] for e in earlier})
        assert f["new_receiver"] == (r[2] not in {e[2] for e in earlier})
        assert f["senders_before"] == len({e[1] for e in rows if e[2] == r[2] and e[3] < r[3]})
        assert f["seconds_since_last"] == (min((r[3] - e[3]).total_seconds() for e in earlier) if earlier else None)
        assert f["amount_ratio"] == (pytest.approx(float(r[4] / mean)) if mean else None)
        assert f["over_limit"] == (r[4] > 10 if r[1] == "busy" else None)


SQL = [
    (scores.transfer_feature_table, features.TRANSFER_FEATURES_SQL),
    (alerts.account_takeover_signals, signals.TAKEOVER_SIGNALS_SQL),
    (alerts.transfer_velocity_by_account, signals.TRANSFER_VELOCITY_SQL),
    (alerts.shared_identifier_transfers, signals.SHARED_IDENTIFIER_TRANSFERS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), SQL, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_equal_sql(spark, made_up, sf001, job, sql):
    for tables in (made_up, sf001):
        rows = job(spark, tables)
        assert rows.count() > 0
        assert_matches_sql(rows, tables, sql)


@pytest.mark.parametrize("job", [j for j, _ in SQL], ids=lambda j: j.__name__)
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark, write_tables(spark, {})).count() == 0


def test_totals_cross_buckets_and_negative_instants(spark):
    rows = [("k", at, 1, True) for at in (-7, -6, -1, 0, 0, 4, 5, 19)]
    got = running_totals(spark.createDataFrame(rows, "k string, at long, n int, asks boolean"), "k", "at", ["n"], width=5)
    assert sorted((r["at"], r["n"]) for r in got.collect()) == [(-7, 0), (-6, 1), (-1, 2), (0, 3), (0, 3), (4, 5), (5, 6), (19, 7)]
