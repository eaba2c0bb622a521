"""The seven risk rules, each judging every transfer number.

A rule returns one verdict per transfer number (R7: one per card of the
sender) with ``approved`` and a status text. A number is rejected when any
of its versions is rejected; a null in a compared column never rejects.

The history rules (R2, R3, R4, R6) look at earlier transfers of the same
account or email. One payout account may send a large share of all rows,
so no rule orders a whole account history in one task: histories are cut
into time buckets, each bucket is ordered on its own with a cumulative
window, and the totals of earlier buckets are added from a small per-bucket
table. Only cumulative frames are used, which Spark evaluates in one pass.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators import transfers as transfers_sql
from ledgerwatch.operators.transfers import NUMBER, transfer_versions

# Status texts written after "Not Approved - " when a rule rejects, by rule id.
REJECT_REASONS = {
    "R1": "Malicious IP",
    "R2": "hasn't been active for a year",
    "R3": "suspicious amount of transfer",
    "R4": "last transfer was last then 5 minuets ago",
    "R5": "Malicious destination IP",
    "R6": "possible money laundering",
    "R7": "credit card expired",
}
APPROVED = "Approved"
DEFAULT_RULES = ["R1", "R3", "R5", "R6", "R7"]
ALL_RULES = ["R1", "R2", "R3", "R4", "R5", "R6", "R7"]

#: Time bucket that one task orders for one account or email. The table of bucket
#: totals grows with the length of the history, not with the number of transfers.
HOUR_US = 3_600_000_000
VERDICT_COLUMNS = [NUMBER, "rule_id", "subject", "approved", "approval_status"]


def status(rule_id: str, approved: Column) -> Column:
    return F.when(approved, F.lit(APPROVED)).otherwise(
        F.lit(f"Not Approved - {REJECT_REASONS[rule_id]}")
    )


def _micros(delta: dt.timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def per_number(transfer_events: DataFrame, rejected: DataFrame, rule_id: str) -> DataFrame:
    """One verdict per transfer number from rows ``(number_of_transfer, rejected)``.

    Every number of the input gets a row; the flags are combined with a
    partial aggregation, so no join is needed to add the approved numbers.
    """
    flags = transfer_events.select(NUMBER, F.lit(False).alias("rejected")).unionByName(
        rejected.select(NUMBER, F.col("rejected").cast("boolean"))
    )
    out = flags.groupBy(NUMBER).agg(F.bool_or("rejected").alias("rejected"))
    approved = ~F.col("rejected")
    return out.select(
        NUMBER,
        F.lit(rule_id).alias("rule_id"),
        F.lit("").alias("subject"),
        approved.alias("approved"),
        status(rule_id, approved).alias("approval_status"),
    )


def blocked_ips(blocklist: DataFrame) -> DataFrame:
    """Distinct blocklisted IPs, exactly as stored, with their listing count."""
    return (
        blocklist.where(F.col("sender_ip").isNotNull())
        .groupBy("sender_ip")
        .agg(F.count("*").alias("n_listings"))
    )


def ip_hits(transfer_events: DataFrame, blocklist: DataFrame, ip_col: str) -> DataFrame:
    """Numbers with a version whose ``ip_col`` is on the blocklist."""
    listed = blocklist.select(F.col("sender_ip").alias("listed_ip")).distinct()
    return transfer_events.join(
        listed, transfer_events[ip_col] == listed["listed_ip"], "left_semi"
    ).select(NUMBER, F.lit(True).alias("rejected"))


def _ip_rule(transfer_events: DataFrame, blocklist: DataFrame, ip_col: str, rule_id: str) -> DataFrame:
    return per_number(transfer_events, ip_hits(transfer_events, blocklist, ip_col), rule_id)


def rule_blocked_sender(transfer_events: DataFrame, blocklist: DataFrame) -> DataFrame:
    """R1: the sender IP is on the blocklist (exact text)."""
    return _ip_rule(transfer_events, blocklist, "ip_sender", "R1")


def rule_blocked_receiver(transfer_events: DataFrame, blocklist: DataFrame) -> DataFrame:
    """R5: the receiver IP is on the blocklist (exact text)."""
    return _ip_rule(transfer_events, blocklist, "ip_receiver", "R5")


def previous_time(
    rows: DataFrame, key: str = "source_account", time_col: str = "transaction_timestamp"
) -> DataFrame:
    """For each row with a key and a time: ``prev_us``, the latest time
    (epoch microseconds) of the same key strictly before the row's time.

    Rows at the same instant do not see each other. Each (key, hour) is
    ordered on its own; the latest time of earlier hours comes from a small
    per-hour table, so one very busy key never sits in a single task.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(
        NUMBER,
        key,
        F.unix_micros(time_col).alias("us"),
    ).withColumn("hour_no", F.floor(F.col("us") / HOUR_US))
    in_hour = Window.partitionBy(key, "hour_no").orderBy("us").rangeBetween(
        Window.unboundedPreceding, -1
    )
    whole_hour = Window.partitionBy(key, "hour_no")
    rows = rows.withColumn("hour_prev_us", F.max("us").over(in_hour)).withColumn(
        "hour_max", F.max("us").over(whole_hour)
    )
    # The per-hour table comes from the windowed rows themselves, which are
    # already partitioned by (key, hour): no second scan or shuffle of the rows.
    hours = (
        rows.groupBy(key, "hour_no")
        .agg(F.max("hour_max").alias("hour_max"))
        .withColumn(
            "before_hour_us",
            F.lag("hour_max").over(Window.partitionBy(key).orderBy("hour_no")),
        )
        .drop("hour_max")
    )
    return rows.join(hours, [key, "hour_no"]).select(
        NUMBER, key, "us", F.coalesce("hour_prev_us", "before_hour_us").alias("prev_us")
    )


def dormant(p: DataFrame, gap: dt.timedelta) -> Column:
    return F.col("prev_us") < F.col("us") - F.lit(_micros(gap))


def rapid(p: DataFrame, window: dt.timedelta) -> Column:
    return F.col("prev_us") >= F.col("us") - F.lit(_micros(window))


def dormant_hits(transfer_events: DataFrame, gap: dt.timedelta = dt.timedelta(days=365)) -> DataFrame:
    p = previous_time(transfer_events)
    return p.where(dormant(p, gap)).select(NUMBER, F.lit(True).alias("rejected"))


def rapid_hits(transfer_events: DataFrame, window: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    p = previous_time(transfer_events)
    return p.where(rapid(p, window)).select(NUMBER, F.lit(True).alias("rejected"))


def rule_dormant_account(
    transfer_events: DataFrame, gap: dt.timedelta = dt.timedelta(days=365)
) -> DataFrame:
    """R2: the sender's previous transfer is more than ``gap`` older (strict)."""
    return per_number(transfer_events, dormant_hits(transfer_events, gap), "R2")


def rule_rapid_repeat(
    transfer_events: DataFrame, window: dt.timedelta = dt.timedelta(minutes=5)
) -> DataFrame:
    """R4: the sender's previous transfer is at most ``window`` older (inclusive)."""
    return per_number(transfer_events, rapid_hits(transfer_events, window), "R4")


def earlier_amounts(versions: DataFrame, key: str = "email", time_col: str = "transaction_timestamp",
                    amount_col: str = "transaction_amount") -> DataFrame:
    """For each version with a key, amount and time: ``n_prev`` and ``sum_prev``,
    the count and sum of the key's versions strictly before it in
    (time, number) order.

    Versions equal in (time, number) do not precede each other. A cumulative
    frame over peers, minus the peers themselves, gives the strict prefix
    inside an hour; earlier hours come from a per-hour running total.
    """
    v = versions.where(
        F.col(key).isNotNull() & F.col(amount_col).isNotNull() & F.col(time_col).isNotNull()
    ).withColumn("hour_no", F.floor(F.unix_micros(time_col) / HOUR_US))
    upto = Window.partitionBy(key, "hour_no").orderBy(time_col, NUMBER).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peers = Window.partitionBy(key, "hour_no", time_col, NUMBER)
    whole_hour = Window.partitionBy(key, "hour_no")
    v = v.withColumn(
        "hour_n", F.count("*").over(upto) - F.count("*").over(peers)
    ).withColumn(
        "hour_sum", F.sum(amount_col).over(upto) - F.sum(amount_col).over(peers)
    ).withColumn("of_hour", F.count("*").over(whole_hour)).withColumn("hour_total", F.sum(amount_col).over(whole_hour))
    before = Window.partitionBy(key).orderBy("hour_no").rowsBetween(Window.unboundedPreceding, -1)
    # Hour totals come from the windowed rows, already partitioned by (key, hour).
    hours = (
        v.groupBy(key, "hour_no")
        .agg(F.max("of_hour").alias("n"), F.max("hour_total").alias("total"))
        .select(
            key,
            "hour_no",
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_n"),
            F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before_sum"),
        )
    )
    return v.join(hours, [key, "hour_no"]).select(
        *[c for c in versions.columns],
        (F.col("hour_n") + F.col("before_n")).alias("n_prev"),
        (F.col("hour_sum") + F.col("before_sum")).alias("sum_prev"),
    )


def spike(amount: Column, n_prev: Column, sum_prev: Column, factor: Decimal) -> Column:
    """amount >= factor * mean(earlier), cross-multiplied so decimals stay exact."""
    return (n_prev >= 1) & (amount * n_prev >= F.lit(factor) * sum_prev)


def spike_hits(transfer_events: DataFrame, factor: Decimal = Decimal("1.5")) -> DataFrame:
    h = earlier_amounts(transfer_versions(transfer_events))
    return h.where(
        spike(F.col("transaction_amount"), F.col("n_prev"), F.col("sum_prev"), factor)
    ).select(NUMBER, F.lit(True).alias("rejected"))


def rule_amount_spike(transfer_events: DataFrame, factor: Decimal = Decimal("1.5")) -> DataFrame:
    """R3: the amount is at least ``factor`` times the mean of the email's
    earlier amounts."""
    return per_number(transfer_events, spike_hits(transfer_events, factor), "R3")


def onward_matches(
    transfer_events: DataFrame, window: dt.timedelta = dt.timedelta(days=1)
) -> DataFrame:
    """Numbers whose receiver sent the same amount, under another number,
    within ``window`` before the transfer (both ends inclusive).

    "Sent" rows are keyed by (sender, amount) and "probe" rows by (receiver,
    amount). Time is cut into buckets of the window's width; a sent row also
    joins the next bucket, so each probe sees every sent row it can match
    while no bucket holds more than two windows of one key. In one ordered
    pass a probe picks up the latest sent row at or before it; if that row is
    the probe's own number, the latest sent row of any other number is used,
    which a first pass records for every sent row.
    """
    w_us = _micros(window)
    rows = transfer_events.where(
        F.col("transaction_amount").isNotNull() & F.col("transaction_timestamp").isNotNull()
    ).select(
        NUMBER,
        "source_account",
        "destination_account",
        F.col("transaction_amount").alias("amount"),
        F.unix_micros("transaction_timestamp").alias("us"),
    )
    bucket = F.floor(F.col("us") / w_us)
    part = ["acct", "amount", "bucket"]
    sent = rows.where(F.col("source_account").isNotNull()).select(
        F.col("source_account").alias("acct"),
        "amount",
        "us",
        NUMBER,
        F.explode(F.array(bucket, bucket + 1)).alias("bucket"),
    )
    by_time = Window.partitionBy(*part).orderBy("us", NUMBER)
    prev_num = F.lag(NUMBER).over(by_time)
    sent = sent.withColumn(
        "run_prev_us",
        F.when(prev_num.isNotNull() & (prev_num != F.col(NUMBER)), F.lag("us").over(by_time)),
    ).withColumn(
        "other_us",
        F.last("run_prev_us", ignorenulls=True).over(
            by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    probes = rows.where(F.col("destination_account").isNotNull()).select(
        F.col("destination_account").alias("acct"), "amount", "us", NUMBER, bucket.alias("bucket")
    )
    both = sent.select(
        *part,
        "us",
        NUMBER,
        F.lit(0).alias("kind"),
        F.struct(F.col("us").alias("s_us"), F.col(NUMBER).alias("s_num"), "other_us").alias("s"),
    ).unionByName(
        probes.select(*part, "us", NUMBER, F.lit(1).alias("kind"),
                      F.lit(None).cast("struct<s_us:bigint,s_num:bigint,other_us:bigint>").alias("s"))
    )
    upto = Window.partitionBy(*part).orderBy("us", "kind", NUMBER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_sent = F.last("s", ignorenulls=True).over(upto)
    matched = both.withColumn("ls", last_sent).where(F.col("kind") == 1)
    match_us = F.when(F.col("ls.s_num") != F.col(NUMBER), F.col("ls.s_us")).otherwise(
        F.col("ls.other_us")
    )
    return matched.where(match_us >= F.col("us") - F.lit(w_us)).select(
        NUMBER, F.lit(True).alias("rejected")
    )


def rule_laundering(
    transfer_events: DataFrame, window: dt.timedelta = dt.timedelta(days=1)
) -> DataFrame:
    """R6: the receiver sent the same amount to anyone within ``window`` before."""
    return per_number(transfer_events, onward_matches(transfer_events, window), "R6")


def rule_expired_card(transfer_events: DataFrame, cards: DataFrame) -> DataFrame:
    """R7: one verdict per card of the sender; rejected when the transfer
    happened after midnight UTC of the card's expiry date."""
    t = transfer_events.select(NUMBER, "source_account", "transaction_timestamp")
    pairs = t.join(cards, t["source_account"] == cards["account_number"])
    expired = F.coalesce(
        F.col("transaction_timestamp") > F.col("expiration_date").cast("timestamp"),
        F.lit(False),
    )
    out = pairs.groupBy(NUMBER, "credit_card_number", "expiration_date").agg(
        F.bool_or(expired).alias("rejected")
    )
    approved = ~F.col("rejected")
    return out.select(
        NUMBER,
        F.lit("R7").alias("rule_id"),
        F.col("credit_card_number").alias("subject"),
        "expiration_date",
        approved.alias("approved"),
        status("R7", approved).alias("approval_status"),
    )


# Equivalent SQL: the transfer versions and per-number verdict shape shared
# by the rule queries below.
_VERSIONS = """
v AS (SELECT DISTINCT number_of_transfer, source_account, destination_account,
             transaction_timestamp, transaction_amount, email, ip_sender, ip_receiver
      FROM transfer_events)"""


def _verdict_sql(rule_id: str, rejected_sql: str) -> str:
    reason = REJECT_REASONS[rule_id].replace("'", "''")
    return f"""
WITH {_VERSIONS},
r AS ({rejected_sql}),
n AS (SELECT number_of_transfer, bool_or(rej) AS rej
      FROM (SELECT number_of_transfer, false AS rej FROM v
            UNION ALL SELECT number_of_transfer, true FROM r)
      GROUP BY number_of_transfer)
SELECT number_of_transfer, '{rule_id}' AS rule_id, '' AS subject, NOT rej AS approved,
       CASE WHEN rej THEN 'Not Approved - {reason}' ELSE 'Approved' END AS approval_status
FROM n
"""


BLOCKED_IPS_SQL = """
SELECT sender_ip, count(*) AS n_listings FROM malicious_accounts
WHERE sender_ip IS NOT NULL GROUP BY sender_ip
"""

BLOCKED_SENDER_SQL = _verdict_sql(
    "R1", "SELECT number_of_transfer FROM v WHERE ip_sender IN (SELECT sender_ip FROM malicious_accounts)"
)
BLOCKED_RECEIVER_SQL = _verdict_sql(
    "R5", "SELECT number_of_transfer FROM v WHERE ip_receiver IN (SELECT sender_ip FROM malicious_accounts)"
)
_PREV = """
SELECT t.number_of_transfer FROM v t
WHERE t.source_account IS NOT NULL AND t.transaction_timestamp IS NOT NULL
  AND EXISTS (
    SELECT 1 FROM v p
    WHERE p.source_account = t.source_account
      AND p.transaction_timestamp < t.transaction_timestamp
      AND {cond})
"""
# R2 rejects when the latest earlier time is older than the gap, i.e. no
# earlier transfer falls within the gap but some earlier one exists.
DORMANT_ACCOUNT_SQL = _verdict_sql(
    "R2",
    """
SELECT t.number_of_transfer FROM v t
WHERE (SELECT max(p.transaction_timestamp) FROM v p
       WHERE p.source_account = t.source_account
         AND p.transaction_timestamp < t.transaction_timestamp)
      < t.transaction_timestamp - INTERVAL 365 DAY
""",
)
RAPID_REPEAT_SQL = _verdict_sql(
    "R4", _PREV.format(cond="p.transaction_timestamp >= t.transaction_timestamp - INTERVAL 5 MINUTE")
)
AMOUNT_SPIKE_SQL = _verdict_sql(
    "R3",
    """
SELECT number_of_transfer FROM (
  SELECT t.number_of_transfer, t.transaction_amount,
         (SELECT count(*) FROM v p WHERE p.email = t.email
            AND p.transaction_amount IS NOT NULL AND p.transaction_timestamp IS NOT NULL
            AND (p.transaction_timestamp < t.transaction_timestamp
                 OR (p.transaction_timestamp = t.transaction_timestamp
                     AND p.number_of_transfer < t.number_of_transfer))) AS n_prev,
         (SELECT sum(p.transaction_amount) FROM v p WHERE p.email = t.email
            AND p.transaction_amount IS NOT NULL AND p.transaction_timestamp IS NOT NULL
            AND (p.transaction_timestamp < t.transaction_timestamp
                 OR (p.transaction_timestamp = t.transaction_timestamp
                     AND p.number_of_transfer < t.number_of_transfer))) AS sum_prev
  FROM v t
  WHERE t.email IS NOT NULL AND t.transaction_amount IS NOT NULL
    AND t.transaction_timestamp IS NOT NULL
) WHERE n_prev >= 1 AND transaction_amount * n_prev >= 1.5 * sum_prev
""",
)
LAUNDERING_SQL = _verdict_sql(
    "R6",
    """
SELECT t.number_of_transfer FROM v t
WHERE EXISTS (
  SELECT 1 FROM v p
  WHERE p.source_account = t.destination_account
    AND p.transaction_amount = t.transaction_amount
    AND p.number_of_transfer <> t.number_of_transfer
    AND p.transaction_timestamp BETWEEN t.transaction_timestamp - INTERVAL 1 DAY
                                    AND t.transaction_timestamp)
""",
)

EXPIRED_CARD_SQL = f"""
WITH c AS ({transfers_sql.CARD_TABLE_SQL}),
p AS (
  SELECT t.number_of_transfer, c.credit_card_number, c.expiration_date,
         coalesce(timezone('UTC', t.transaction_timestamp) > CAST(c.expiration_date AS TIMESTAMP), false) AS rej
  FROM transfer_events t JOIN c ON t.source_account = c.account_number
)
SELECT number_of_transfer, 'R7' AS rule_id, credit_card_number AS subject, expiration_date,
       NOT bool_or(rej) AS approved,
       CASE WHEN bool_or(rej) THEN 'Not Approved - credit card expired' ELSE 'Approved' END AS approval_status
FROM p GROUP BY number_of_transfer, credit_card_number, expiration_date
"""

_R7_MERGED = f"""
SELECT number_of_transfer, rule_id, subject, bool_and(approved) AS approved,
       CASE WHEN bool_and(approved) THEN 'Approved' ELSE 'Not Approved - credit card expired' END AS approval_status
FROM ({EXPIRED_CARD_SQL}) GROUP BY number_of_transfer, rule_id, subject
"""


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT number_of_transfer, rule_id, subject, approved, approval_status FROM ({p})" for p in parts
    )


# Equivalent SQL of the verdict log with the default rules, and with all seven.
RISK_VERDICTS_SQL = _union_sql(
    [BLOCKED_SENDER_SQL, AMOUNT_SPIKE_SQL, BLOCKED_RECEIVER_SQL, LAUNDERING_SQL, _R7_MERGED]
)
ALL_RULE_VERDICTS_SQL = _union_sql(
    [BLOCKED_SENDER_SQL, DORMANT_ACCOUNT_SQL, AMOUNT_SPIKE_SQL, RAPID_REPEAT_SQL,
     BLOCKED_RECEIVER_SQL, LAUNDERING_SQL, _R7_MERGED]
)
