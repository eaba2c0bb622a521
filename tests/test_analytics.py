"""Sketch accuracy, top-k, sampling and numbering on the sample tables."""

import math

from pyspark.sql import functions as F

from ledgerwatch.operators import analytics, verdicts
from ledgerwatch.plans import reports as report_jobs
from ledgerwatch.plans import risk
from ledgerwatch.sources.tables import read_table


def test_accounts_per_ip_within_bounds(spark, sf001):
    te = read_table(spark, sf001, "transfer_events")
    est = {r["ip_sender"]: r["n_accounts"] for r in analytics.approx_accounts_per_ip(te).collect()}
    exact = {
        r["ip_sender"]: r["n"]
        for r in te.where("ip_sender is not null and source_account is not null")
        .groupBy("ip_sender").agg(F.count_distinct("source_account").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for ip, n in exact.items():
        assert est[ip] == n if n < 10 else abs(est[ip] - n) <= 0.05 * n


def test_senders_per_day_within_bounds(spark, sf001):
    te = read_table(spark, sf001, "transfer_events")
    est = {r["day"]: r for r in analytics.approx_distinct_senders_per_day(te).collect()}
    exact = te.where("transaction_timestamp is not null").groupBy(F.to_date("transaction_timestamp").alias("day")).agg(
        F.count("*").alias("n"), F.count_distinct("source_account").alias("a"), F.count_distinct("ip_sender").alias("i")
    ).collect()
    for r in exact:
        e = est[r["day"]]
        assert e["n_rows"] == r["n"]
        assert abs(e["n_accounts"] - r["a"]) <= 0.02 * r["a"] + 0.5
        assert abs(e["n_ips"] - r["i"]) <= 0.02 * r["i"] + 0.5


def test_quantiles_within_one_point(spark, sf001):
    te = read_table(spark, sf001, "transfer_events")
    q = analytics.approx_amount_quantiles(te).collect()
    rows = te.where("transaction_amount is not null and transaction_currency is not null and transaction_timestamp is not null").select(
        F.upper(F.trim("transaction_currency")).alias("c"),
        F.to_date(F.date_trunc("month", "transaction_timestamp")).alias("m"),
        "transaction_amount",
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["c"], r["m"]), []).append(r["transaction_amount"])
    for r in q:
        vals = sorted(groups[(r["currency"], r["month"])])
        assert r["n_rows"] == len(vals)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            # With tied amounts, the rank of a value spans [below, at or below].
            below = sum(1 for v in vals if v < r[name]) / len(vals)
            upto = sum(1 for v in vals if v <= r[name]) / len(vals)
            slack = 0.01 + 1 / len(vals)
            assert below - slack <= p <= upto + slack, (r, name)


def test_top_receivers_match_exact_ranking(spark, sf001):
    te = read_table(spark, sf001, "transfer_events")
    got = [(r["currency"], r["rank"], r["destination_account"]) for r in analytics.top_receivers(te, k=5, salt_buckets=4).collect()]
    chosen = analytics.chosen_transfers(te).select(
        F.upper(F.trim("transaction_currency")).alias("c"), "destination_account", "transaction_amount"
    ).where("c is not null and destination_account is not null and transaction_amount is not null").collect()
    totals = {}
    for r in chosen:
        key = (r["c"], r["destination_account"])
        totals[key] = totals.get(key, 0) + r["transaction_amount"]
    want = []
    for c in {k[0] for k in totals}:
        ranked = sorted(((-t, d) for (cc, d), t in totals.items() if cc == c))[:5]
        want += [(c, i + 1, d) for i, (_, d) in enumerate(ranked)]
    assert sorted(got) == sorted(want)


def test_review_sample_is_repeatable_and_stratified(spark, sf001):
    decisions = risk._decisions(spark, sf001).cache()
    a = verdicts.review_sample(decisions, seed=3)
    b = verdicts.review_sample(decisions.repartition(5), seed=3)
    assert sorted(r[0] for r in a.select("number_of_transfer").collect()) == sorted(
        r[0] for r in b.select("number_of_transfer").collect()
    )
    for approved, frac in ((True, 0.01), (False, 0.10)):
        n = decisions.where(F.col("approved") == approved).count()
        k = a.where(F.col("approved") == approved).count()
        assert abs(k - frac * n) <= 4 * math.sqrt(n * frac * (1 - frac)) + 1


def test_blocked_week_counts_sum_to_month(spark, sf001):
    bl = read_table(spark, sf001, "malicious_accounts")
    weeks = report_jobs.blocked_per_week(spark, sf001, "2023-04-03").collect()
    month = bl.where("last_activity >= '2023-03-01' and last_activity < '2023-04-01'").count()
    assert sum(r["blocked_count"] for r in weeks) == month
    assert 4 <= len(weeks) <= 6
