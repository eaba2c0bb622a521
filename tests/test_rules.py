"""Rule boundaries on small built transfers, and brute-force checks of the
history rules on random data with a busy account."""

import datetime as dt
import random
from decimal import Decimal

from ledgerwatch.operators import rules
from ledgerwatch.schemas import MALICIOUS_ACCOUNTS, TRANSFER_EVENTS
from tests.helpers import utc

# Accounts, IPs and emails below are made up for the tests.
BASE = utc(2023, 3, 1, 12, 0, 0)


def transfer(n, src, dst, ts, amount="10.00", email=None, ip_s=None, ip_r=None, status="COMPLETED"):
    return (
        src, n, dst, ts, None if amount is None else Decimal(amount), "TRANSFER", status, "", "0.30", "USD",
        email, ip_s, ip_r, "2023", "03", "01", "12",
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, TRANSFER_EVENTS)


def verdict_map(df):
    return {r["number_of_transfer"]: r["approved"] for r in df.collect()}


def test_blocked_ip_rules(spark):
    te = frame(spark, [
        transfer(1, "A", "B", BASE, ip_s="10.0.0.1", ip_r="10.0.0.9"),
        transfer(2, "A", "B", BASE, ip_s="10.0.0.2", ip_r="10.0.0.1"),
        transfer(3, "A", "B", BASE, ip_s=None, ip_r=None),
        transfer(3, "A", "B", BASE, ip_s=None, ip_r=None, status="FAILED"),
    ])
    bl = spark.createDataFrame(
        [("10.0.0.1", "A", "Online", "Linux", BASE), ("10.0.0.1", "A", "Online", "Linux", BASE)], MALICIOUS_ACCOUNTS
    )
    r1 = rules.rule_blocked_sender(te, bl)
    assert r1.count() == 3
    assert verdict_map(r1) == {1: False, 2: True, 3: True}
    assert {r["approval_status"] for r in r1.where("not approved").collect()} == {"Not Approved - Malicious IP"}
    assert verdict_map(rules.rule_blocked_receiver(te, bl)) == {1: True, 2: False, 3: True}


def test_dormant_account_boundaries(spark):
    year = dt.timedelta(days=365)
    te = frame(spark, [
        transfer(1, "A", "X", BASE),
        transfer(2, "A", "X", BASE + year),
        transfer(3, "B", "X", BASE),
        transfer(4, "B", "X", BASE + year + dt.timedelta(seconds=1)),
        transfer(5, "C", "X", BASE),
    ])
    assert verdict_map(rules.rule_dormant_account(te)) == {1: True, 2: True, 3: True, 4: False, 5: True}


def test_rapid_repeat_boundaries(spark):
    te = frame(spark, [
        transfer(1, "A", "X", BASE),
        transfer(2, "A", "X", BASE + dt.timedelta(seconds=300)),
        transfer(3, "B", "X", BASE),
        transfer(4, "B", "X", BASE + dt.timedelta(seconds=301)),
        transfer(5, "C", "X", BASE),
        transfer(6, "C", "X", BASE),
    ])
    assert verdict_map(rules.rule_rapid_repeat(te)) == {1: True, 2: False, 3: True, 4: True, 5: True, 6: True}


def test_amount_spike_boundaries(spark):
    te = frame(spark, [
        transfer(1, "A", "X", BASE, "100.00", email="e@x.test"),
        transfer(2, "A", "X", BASE + dt.timedelta(hours=1), "100.00", email="e@x.test"),
        transfer(3, "A", "X", BASE + dt.timedelta(hours=2), "150.00", email="e@x.test"),
        transfer(4, "B", "X", BASE, "100.00", email="f@x.test"),
        transfer(5, "B", "X", BASE + dt.timedelta(hours=1), "100.00", email="f@x.test"),
        transfer(6, "B", "X", BASE + dt.timedelta(hours=2), "149.99", email="f@x.test"),
        transfer(7, "C", "X", BASE, "999.00", email=None),
        # The same email in another case is another email.
        transfer(8, "C", "X", BASE + dt.timedelta(days=3), "999.00", email="E@x.test"),
    ])
    assert verdict_map(rules.rule_amount_spike(te)) == {
        1: True, 2: True, 3: False, 4: True, 5: True, 6: True, 7: True, 8: True,
    }


def test_laundering_boundaries(spark):
    day = dt.timedelta(days=1)
    te = frame(spark, [
        # 1 is rejected: its receiver B sent the same amount exactly a day earlier.
        transfer(1, "A", "B", BASE, "50.00"),
        transfer(2, "B", "Z", BASE - day, "50.00"),
        # 3 is approved: the onward transfer is a day and a second earlier.
        transfer(3, "A", "C", BASE, "50.00"),
        transfer(4, "C", "Z", BASE - day - dt.timedelta(seconds=1), "50.00"),
        # 5 is rejected: same instant.
        transfer(5, "A", "D", BASE, "60.00"),
        transfer(6, "D", "Z", BASE, "60.00"),
        # 7 is approved: another amount.
        transfer(7, "A", "E", BASE, "70.00"),
        transfer(8, "E", "Z", BASE, "70.01"),
        # 9 is a lone self-transfer: approved.
        transfer(9, "S", "S", BASE, "80.00"),
        # 10 is a self-transfer with an earlier transfer of another number.
        transfer(10, "T", "T", BASE, "90.00"),
        transfer(11, "T", "Z", BASE - dt.timedelta(hours=1), "90.00"),
    ])
    v = verdict_map(rules.rule_laundering(te))
    assert v[1] is False and v[3] is True and v[5] is False and v[7] is True
    assert v[9] is True and v[10] is False


def test_expired_card_boundaries(spark):
    te = frame(spark, [
        transfer(1, "A", "X", utc(2023, 8, 15, 10, 0, 0)),
        transfer(2, "B", "X", utc(2023, 8, 12, 12, 0, 0)),
        transfer(3, "C", "X", utc(2023, 8, 15, 10, 0, 0)),
        transfer(4, "D", "X", utc(2023, 8, 11, 23, 0, 0)),
    ])
    cards = spark.createDataFrame(
        [
            ("A", "1111", dt.date(2023, 8, 19)),
            ("A", "2222", dt.date(2023, 8, 12)),
            ("B", "3333", dt.date(2023, 8, 12)),
            ("D", "4444", None),
            ("D", "5555", dt.date(2023, 8, 12)),
        ],
        "account_number string, credit_card_number string, expiration_date date",
    )
    got = {(r["number_of_transfer"], r["subject"]): r["approved"] for r in rules.rule_expired_card(te, cards).collect()}
    assert got == {
        (1, "1111"): True, (1, "2222"): False, (2, "3333"): False, (4, "4444"): True, (4, "5555"): True,
    }


def _random_transfers(seed=3, n=400):
    """Random transfers with a busy account repeating amounts minutes apart,
    ties in time, repeated numbers and nulls."""
    rnd = random.Random(seed)
    accounts = ["P"] * 6 + [f"a{i}" for i in range(12)]
    rows = []
    t = BASE
    for i in range(n):
        t = t + dt.timedelta(minutes=rnd.choice([0, 1, 3, 5, 240, 600]))
        src = rnd.choice(accounts + [None])
        dst = rnd.choice(accounts)
        amount = rnd.choice(["10.00", "20.00", "30.00", None])
        email = rnd.choice(["e1", "e2", "e3", None])
        num = i if rnd.random() > 0.1 else max(0, i - 1)
        rows.append(transfer(num, src, dst, t if rnd.random() > 0.05 else None, amount, email=email))
    return rows


def _brute(rows):
    v = {tuple(r[i] for i in (1, 0, 2, 3, 4, 10)) for r in rows}  # number, src, dst, ts, amount, email
    nums = {r[0] for r in v}
    r2, r3, r4, r6 = set(), set(), set(), set()
    for n, s, d, ts, a, e in v:
        if s is not None and ts is not None:
            prev = [p[3] for p in v if p[1] == s and p[3] is not None and p[3] < ts]
            if prev and max(prev) < ts - dt.timedelta(days=365):
                r2.add(n)
            if prev and max(prev) >= ts - dt.timedelta(minutes=5):
                r4.add(n)
        if e is not None and a is not None and ts is not None:
            hist = [p[4] for p in v if p[5] == e and p[4] is not None and p[3] is not None and (p[3], p[0]) < (ts, n)]
            if hist and a * len(hist) >= Decimal("1.5") * sum(hist):
                r3.add(n)
        if d is not None and a is not None and ts is not None:
            if any(p[1] == d and p[4] == a and p[0] != n and p[3] is not None
                   and ts - dt.timedelta(days=1) <= p[3] <= ts for p in v):
                r6.add(n)
    return nums, r2, r3, r4, r6


def test_history_rules_match_brute_force(spark):
    rows = _random_transfers()
    te = frame(spark, rows).repartition(7)
    nums, r2, r3, r4, r6 = _brute(rows)
    for fn, want in (
        (rules.rule_dormant_account, r2),
        (rules.rule_amount_spike, r3),
        (rules.rule_rapid_repeat, r4),
        (rules.rule_laundering, r6),
    ):
        got = verdict_map(fn(te))
        assert set(got) == nums
        assert {n for n, ok in got.items() if not ok} == want, fn.__name__


def test_dormant_rule_with_short_gap_matches_brute_force(spark):
    rows = _random_transfers(seed=11, n=300)
    te = frame(spark, rows)
    got = verdict_map(rules.rule_dormant_account(te, gap=dt.timedelta(hours=2)))
    v = {tuple(r[i] for i in (1, 0, 3)) for r in rows}
    want = set()
    for n, s, ts in v:
        if s is None or ts is None:
            continue
        prev = [p[2] for p in v if p[1] == s and p[2] is not None and p[2] < ts]
        if prev and max(prev) < ts - dt.timedelta(hours=2):
            want.add(n)
    assert {n for n, ok in got.items() if not ok} == want
