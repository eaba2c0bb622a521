"""What was known before each transfer: features that risk models train on and score with.

Every feature of a transfer looks only at strictly earlier transfers, so rows that
arrive later never change it, and a model sees in training what it will see when it
scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.running import ALWAYS, HOUR_US, running_totals

TRANSFER_KEY = [
    "number_of_transfer",
    "source_account",
    "destination_account",
    "transaction_timestamp",
    "transaction_amount",
]
DAY = dt.timedelta(days=1)


def transfer_features(
    transfer_events: DataFrame, account_info: DataFrame, recent: dt.timedelta = DAY, facts: DataFrame | None = None
) -> DataFrame:
    """One row per distinct transfer (``TRANSFER_KEY``, without nulls) with its features.

    Of the sender's earlier transfers: ``sent_before`` counts them, ``sent_last_day``
    those at most ``recent`` older, ``receivers_before`` their distinct receivers;
    ``seconds_since_last`` is the time since the latest one and ``amount_ratio`` this
    amount divided by their mean (null without earlier transfers or with a mean of 0).
    ``new_receiver`` tells that none of them went to this receiver. ``senders_before``
    counts the distinct earlier senders to the receiver. ``over_limit`` compares the
    amount with the sender's smallest limit in ``account_info`` (null without one).

    ``facts`` may add numbers about the sender: one row per ``source_account``, whose
    other columns are appended. They travel with the sender's history, so even the
    busiest account is never joined transfer by transfer.
    """
    transfers = transfer_events.select(*TRANSFER_KEY).dropna().distinct()
    us = F.unix_micros("transaction_timestamp")
    timed = transfers.withColumn("us", us)
    # Distinct partners so far are the pairs whose first transfer is earlier.
    firsts = timed.groupBy("source_account", "destination_account").agg(F.min("us").alias("us"))

    asking = timed.select(
        *TRANSFER_KEY, "us", F.lit(True).alias("asks"), F.lit(1).alias("sent_before"),
        F.col("transaction_amount").cast("decimal(38,2)").alias("sum_before"), F.col("us").alias("last_us"),
    )
    # A transfer leaves the recent ones once ``recent`` has passed since it.
    expired = timed.select(
        "source_account", (F.col("us") + int(recent.total_seconds() * 1_000_000)).alias("us"), F.lit(1).alias("expired")
    )
    partners = firsts.select("source_account", "us", F.lit(1).alias("receivers_before"))
    limits = (
        account_info.where("source_account_event is not null and transfer_limit is not null")
        .groupBy(F.col("source_account_event").alias("source_account"))
        .agg(F.min("transfer_limit").alias("transfer_limit"))
        .withColumn("us", F.lit(ALWAYS))
    )
    known = [] if facts is None else [c for c in facts.columns if c != "source_account"]
    events = asking
    for other in (expired, partners, limits, *([facts.withColumn("us", F.lit(ALWAYS))] if known else [])):
        events = events.unionByName(other, allowMissingColumns=True)
    sent = running_totals(
        events, "source_account", "us",
        sums=["sent_before", "sum_before", "expired", "receivers_before"], latest=["last_us", "transfer_limit", *known],
    )

    first = firsts.select("source_account", "destination_account", "us", F.lit(True).alias("new_receiver"))
    sent = sent.join(first, ["source_account", "destination_account", "us"], "left")
    arrivals = firsts.select("destination_account", "us", F.lit(1).alias("senders_before"))
    received = running_totals(
        sent.withColumn("senders_before", F.lit(0)).unionByName(arrivals, allowMissingColumns=True),
        "destination_account", "us", sums=["senders_before"],
    )

    mean = F.col("sum_before").cast("double") / F.col("sent_before")
    return received.select(
        *TRANSFER_KEY,
        F.col("sent_before").cast("bigint").alias("sent_before"),
        (F.col("sent_before") - F.col("expired")).cast("bigint").alias("sent_last_day"),
        F.col("receivers_before").cast("bigint").alias("receivers_before"),
        ((F.col("us") - F.col("last_us")) / 1e6).alias("seconds_since_last"),
        F.when((F.col("sent_before") > 0) & (F.col("sum_before") != 0), F.col("transaction_amount").cast("double") / mean).alias(
            "amount_ratio"
        ),
        F.coalesce("new_receiver", F.lit(False)).alias("new_receiver"),
        F.col("senders_before").cast("bigint").alias("senders_before"),
        (F.col("transaction_amount") > F.col("transfer_limit")).alias("over_limit"),
        *known,
    )


def account_graph(ip_info: DataFrame, ip_events: DataFrame, card_info: DataFrame, card_events: DataFrame) -> DataFrame:
    """Each account's place in the graph of identifiers, one row per ``source_account``:
    its IPs, the accounts on its most shared IP, how often its IPs were seen, its cards
    and how often cards were added."""
    logins = ip_info.select(F.col("account_ID").alias("source_account"), F.col("IP_event").alias("ip")).dropna().distinct()
    sightings = ip_events.groupBy(F.col("IP").alias("ip")).agg(F.count("*").alias("seen"))
    sharers = logins.groupBy("ip").agg(F.count("*").alias("accounts")).join(sightings, "ip", "left")
    by_ip = logins.join(sharers, "ip").groupBy("source_account").agg(
        F.count("*").alias("ips"), F.max("accounts").alias("ip_sharers"), F.sum("seen").alias("ip_sightings")
    )
    cards = card_info.groupBy(F.col("account_number").alias("source_account")).agg(
        F.count_distinct(F.replace("credit_card_number", F.lit(" "), F.lit(""))).alias("cards")
    )
    added = card_events.groupBy(F.col("account_id").alias("source_account")).agg(F.count("*").alias("cards_added"))
    together = by_ip.join(cards, "source_account", "full").join(added, "source_account", "full")
    return together.where("source_account is not null")


def account_features(transfer_events: DataFrame, account_info: DataFrame, ip_info: DataFrame) -> DataFrame:
    """How every known account behaves, one row per ``account``: what it sent and
    received, with whom and how fast, its logins and its profile.

    The profile's ``blocked_status`` is left out: it follows from a block, so a model
    would learn the answer from it.
    """
    amount = F.col("transaction_amount").cast("double")
    transfers = transfer_events.select(
        "number_of_transfer", "source_account", "destination_account", "transaction_timestamp", "transaction_amount",
        "transaction_status", "ip_sender",
    ).distinct()
    bad = F.upper(F.trim("transaction_status")).isin("FAILED", "REVERSED").cast("int")
    night = (F.hour("transaction_timestamp") < 6).cast("int")
    sent = transfers.groupBy(F.col("source_account").alias("account")).agg(
        F.count("*").alias("sent"), F.avg(amount).alias("mean_sent"), F.max(amount).alias("most_sent"),
        F.approx_count_distinct("destination_account").alias("receivers"), F.approx_count_distinct("ip_sender").alias("sender_ips"),
        F.avg(bad).alias("failed_share"), F.avg(night).alias("night_share"),
    )
    received = transfers.groupBy(F.col("destination_account").alias("account")).agg(
        F.count("*").alias("received"), F.avg(amount).alias("mean_received"),
        F.approx_count_distinct("source_account").alias("senders"),
    )
    logins = ip_info.select(F.col("account_ID").alias("account"), "IP_event", "Device_Type").where("account is not null")
    sharers = logins.groupBy("IP_event").agg(F.approx_count_distinct("account").alias("accounts"))
    devices = logins.join(sharers, "IP_event").groupBy("account").agg(
        F.count("*").alias("logins"), F.count_distinct("Device_Type").alias("devices"), F.max("accounts").alias("ip_sharers")
    )
    profiles = account_info.groupBy(F.col("source_account_event").alias("account")).agg(
        F.min("transfer_limit").alias("transfer_limit"), F.max("weekly_transfer_amount").alias("weekly_amount")
    )
    together = sent
    for other in (received, devices, profiles):
        together = together.join(other, "account", "full")
    return together.where("account is not null")


def as_of_history(rows: DataFrame, transfer_events: DataFrame) -> DataFrame:
    """``rows`` (``account``, ``at``, ``amount`` and others) with what ``transfer_events``
    tells about the account up to the end of the day before ``at``: ``past_sent``,
    ``past_mean`` and ``past_gap``, the seconds since its last transfer. Rows without an
    account or time have no history.

    A row's history depends on that table alone, never on other ``rows``, so it is the
    same whenever and in whatever company the row is looked up.
    """
    day_us = 24 * HOUR_US
    us = F.unix_micros("transaction_timestamp")
    days = (
        transfer_events.where("source_account is not null and transaction_timestamp is not null")
        .groupBy(F.col("source_account").alias("account"), (us - F.pmod(us, F.lit(day_us)) + day_us - 1).alias("us"))
        .agg(F.count("*").alias("past_sent"), F.sum("transaction_amount").cast("decimal(38,2)").alias("past_sum"), F.max(us).alias("past_us"))
    )
    timed = rows.withColumn("us", F.unix_micros("at"))
    known = timed.where("account is not null and us is not null").withColumn("asks", F.lit(True))
    # A day counts from its last microsecond on: that is no later than any row of the next day.
    found = running_totals(
        known.unionByName(days.join(known.select("account").distinct(), "account", "left_semi"), allowMissingColumns=True),
        "account", "us", sums=["past_sent", "past_sum"], latest=["past_us"], width=day_us,
    )
    mean = F.when(F.col("past_sent") > 0, F.col("past_sum").cast("double") / F.col("past_sent"))
    seen = found.select(*rows.columns, "past_sent", mean.alias("past_mean"), ((F.col("us") - F.col("past_us")) / 1e6).alias("past_gap"))
    return seen.unionByName(timed.where("account is null or us is null").select(*rows.columns), allowMissingColumns=True)


# Equivalent SQL of transfer_features.
TRANSFER_FEATURES_SQL = """
WITH t AS (
  SELECT DISTINCT number_of_transfer, source_account, destination_account, transaction_timestamp, transaction_amount
  FROM transfer_events
  WHERE number_of_transfer IS NOT NULL AND source_account IS NOT NULL AND destination_account IS NOT NULL
    AND transaction_timestamp IS NOT NULL AND transaction_amount IS NOT NULL
), firsts AS (
  SELECT source_account, destination_account, min(transaction_timestamp) AS first_at FROM t GROUP BY ALL
), s AS (
  SELECT *, count(*) OVER before AS sent_before, sum(transaction_amount) OVER before AS total,
         max(transaction_timestamp) OVER before AS last_at,
         count(*) OVER (PARTITION BY source_account ORDER BY transaction_timestamp
           RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS sent_last_day
  FROM t
  WINDOW before AS (PARTITION BY source_account ORDER BY transaction_timestamp
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT s.number_of_transfer, s.source_account, s.destination_account, s.transaction_timestamp, s.transaction_amount,
       sent_before, sent_last_day,
       (SELECT count(*) FROM firsts f WHERE f.source_account = s.source_account
          AND f.first_at < s.transaction_timestamp) AS receivers_before,
       date_diff('microsecond', last_at, s.transaction_timestamp) / 1e6 AS seconds_since_last,
       CASE WHEN total <> 0 THEN CAST(s.transaction_amount AS DOUBLE) / (CAST(total AS DOUBLE) / sent_before) END AS amount_ratio,
       NOT EXISTS (SELECT 1 FROM firsts f WHERE f.source_account = s.source_account
          AND f.destination_account = s.destination_account AND f.first_at < s.transaction_timestamp) AS new_receiver,
       (SELECT count(*) FROM firsts f WHERE f.destination_account = s.destination_account
          AND f.first_at < s.transaction_timestamp) AS senders_before,
       s.transaction_amount > (SELECT min(transfer_limit) FROM account_info a
          WHERE a.source_account_event = s.source_account) AS over_limit
FROM s
"""
