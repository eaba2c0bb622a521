"""Signs of fraud around a transfer: changed identifiers, bursts, and shared identifiers."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.running import HOUR_US, running_totals

CHANGE_KINDS = ["card", "email", "phone"]
TIMED_KEY = ["number_of_transfer", "source_account", "transaction_timestamp"]


def micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _timed_transfers(transfer_events: DataFrame) -> DataFrame:
    return transfer_events.select(*TIMED_KEY).dropna().distinct().withColumn("us", F.unix_micros("transaction_timestamp"))


def identifier_changes(card_events: DataFrame, email_events: DataFrame, phone_events: DataFrame) -> DataFrame:
    """Distinct changes of an account's identifiers: ``account``, ``kind`` and ``changed_at``."""
    tables = [(card_events, "account_id"), (email_events, "pp_account"), (phone_events, "account_id")]
    changes = [
        events.select(F.col(account).alias("account"), F.lit(kind).alias("kind"), F.col("timestamp").alias("changed_at"))
        for kind, (events, account) in zip(CHANGE_KINDS, tables, strict=True)
    ]
    return reduce(DataFrame.unionByName, changes).dropna().distinct()


def takeover_signals(transfer_events: DataFrame, changes: DataFrame, window: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Transfers whose sender's card, email or phone changed at most ``window`` before
    them or at the same instant: the number of changes, their kinds and the latest one.

    A change counts from its own instant until ``window`` has passed, so the changes a
    transfer sees are those begun less those ended; transfers and changes are never paired.
    """
    # Instants are doubled, so that a change can begin just before the transfers of its
    # instant and end just after those exactly ``window`` later.
    begin = F.unix_micros("changed_at") * 2 - 1
    counted = {k: F.when(F.col("kind") == k, 1).otherwise(0) for k in CHANGE_KINDS}
    begun = changes.select(
        F.col("account").alias("source_account"), begin.alias("at"),
        F.unix_micros("changed_at").alias("changed_us"), *[c.alias(k) for k, c in counted.items()],
    )
    ended = changes.select(
        F.col("account").alias("source_account"), (begin + 1 + 2 * micros(window)).alias("at"),
        *[(-c).alias(k) for k, c in counted.items()],
    )
    asking = _timed_transfers(transfer_events).select(*TIMED_KEY, (F.col("us") * 2).alias("at"), F.lit(True).alias("asks"))
    events = asking.unionByName(begun, allowMissingColumns=True).unionByName(ended, allowMissingColumns=True)
    seen = running_totals(events, "source_account", "at", sums=CHANGE_KINDS, latest=["changed_us"], width=2 * HOUR_US)
    n_changes = reduce(lambda a, b: a + b, [F.col(k) for k in CHANGE_KINDS])
    return seen.where(n_changes > 0).select(
        *TIMED_KEY,
        n_changes.cast("bigint").alias("n_changes"),
        F.array_compact(F.array(*[F.when(F.col(k) > 0, k) for k in CHANGE_KINDS])).alias("changed_kinds"),
        F.timestamp_micros("changed_us").alias("last_change_at"),
    )


def transfer_velocity(transfer_events: DataFrame, span: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per sender and hour: the transfers sent, and the most within any ``span`` that
    starts at one of them, both ends included, also across the end of the hour.

    The transfers from a time ``t`` to ``t + span`` are those up to ``t + span`` less those before ``t``.
    """
    timed = _timed_transfers(transfer_events)
    asking = timed.select("source_account", "us", (F.col("us") * 2).alias("at"), F.lit(True).alias("asks"), F.lit(-1).alias("n"))
    reached = timed.select("source_account", ((F.col("us") - micros(span)) * 2 - 1).alias("at"), F.lit(1).alias("n"))
    counted = running_totals(
        asking.unionByName(reached, allowMissingColumns=True), "source_account", "at", sums=["n"], width=2 * HOUR_US
    )
    hour = F.timestamp_micros(F.col("us") - F.pmod("us", F.lit(HOUR_US)))
    return counted.groupBy("source_account", hour.alias("hour")).agg(
        F.count("*").alias("n_transfers"), F.max("n").cast("bigint").alias("max_in_span")
    )


def identifier_links(ip_info: DataFrame, card_info: DataFrame, account_info: DataFrame, account_identifiers: DataFrame) -> DataFrame:
    """Distinct links ``account``, ``kind``, ``identifier``, from login, card and profile
    tables and from what holders registered. Cards lose their spaces, emails their outer
    spaces and capitals; links with a null part or an empty identifier are left out."""

    def links(table: DataFrame, account: str, kind, identifier: str) -> DataFrame:
        return table.select(F.col(account).alias("account"), kind.alias("kind"), F.col(identifier).alias("identifier"))

    found = reduce(
        DataFrame.unionByName,
        [
            links(ip_info, "account_ID", F.lit("ip"), "IP_event"),
            links(card_info, "account_number", F.lit("card"), "credit_card_number"),
            links(account_info, "source_account_event", F.lit("email"), "profile_email"),
            links(account_info, "source_account_event", F.lit("phone"), "profile_phone"),
            links(account_identifiers, "account", F.col("kind"), "identifier"),
        ],
    )
    cleaned = (
        F.when(F.col("kind") == "card", F.replace("identifier", F.lit(" "), F.lit("")))
        .when(F.col("kind") == "email", F.lower(F.trim("identifier")))
        .otherwise(F.col("identifier"))
    )
    return found.withColumn("identifier", cleaned).dropna().where("identifier != ''").distinct()


def shared_identifier_transfers(transfer_events: DataFrame, links: DataFrame) -> DataFrame:
    """Transfers between two accounts that share an identifier, one row per identifier,
    with how many accounts share it (``n_accounts``), to tell a household from a gateway.

    The sender's few identifiers are looked up among the receiver's, once per pair of
    accounts; the accounts behind a widely shared address are never paired.
    """
    ends = ["source_account", "destination_account"]
    transfers = (
        transfer_events.select("number_of_transfer", *ends)
        .where("source_account != destination_account")
        .distinct()
    )
    of_sender = links.withColumnRenamed("account", "source_account")
    of_receiver = links.withColumnRenamed("account", "destination_account")
    shared = (
        transfers.select(*ends).distinct()
        .join(of_sender, "source_account")
        .join(of_receiver, ["destination_account", "kind", "identifier"], "left_semi")
    )
    # Only identifiers that some pair shares need their number of accounts.
    sizes = links.groupBy("kind", "identifier").agg(F.count("*").alias("n_accounts"))
    return (
        shared.join(sizes, ["kind", "identifier"])
        .join(transfers, ends)
        .select("number_of_transfer", *ends, "kind", "identifier", "n_accounts")
    )


# Equivalent SQL of takeover_signals with its default window.
TAKEOVER_SIGNALS_SQL = """
WITH c AS (
  SELECT DISTINCT * FROM (
    SELECT account_id AS account, 'card' AS kind, timestamp AS changed_at FROM card_events
    UNION ALL SELECT pp_account, 'email', timestamp FROM email_events
    UNION ALL SELECT account_id, 'phone', timestamp FROM phone_events)
  WHERE account IS NOT NULL AND changed_at IS NOT NULL
), t AS (
  SELECT DISTINCT number_of_transfer, source_account, transaction_timestamp FROM transfer_events
  WHERE number_of_transfer IS NOT NULL AND source_account IS NOT NULL AND transaction_timestamp IS NOT NULL
)
SELECT number_of_transfer, source_account, transaction_timestamp, count(*) AS n_changes,
       list_sort(list(DISTINCT kind)) AS changed_kinds, max(changed_at) AS last_change_at
FROM t JOIN c ON account = source_account AND changed_at BETWEEN transaction_timestamp - INTERVAL 1 DAY AND transaction_timestamp
GROUP BY ALL
"""

# Equivalent SQL of transfer_velocity with its default span.
TRANSFER_VELOCITY_SQL = """
WITH t AS (
  SELECT DISTINCT number_of_transfer, source_account, transaction_timestamp FROM transfer_events
  WHERE number_of_transfer IS NOT NULL AND source_account IS NOT NULL AND transaction_timestamp IS NOT NULL
), w AS (
  SELECT *, count(*) OVER (PARTITION BY source_account ORDER BY transaction_timestamp
    RANGE BETWEEN CURRENT ROW AND INTERVAL 5 MINUTE FOLLOWING) AS n
  FROM t
)
SELECT source_account, date_trunc('hour', transaction_timestamp) AS hour, count(*) AS n_transfers, max(n) AS max_in_span
FROM w GROUP BY ALL
"""

# Equivalent SQL of identifier_links and shared_identifier_transfers together.
SHARED_IDENTIFIER_TRANSFERS_SQL = """
WITH l AS (
  SELECT DISTINCT account, kind, CASE kind WHEN 'card' THEN replace(identifier, ' ', '')
    WHEN 'email' THEN lower(trim(identifier)) ELSE identifier END AS identifier
  FROM (
    SELECT account_ID AS account, 'ip' AS kind, IP_event AS identifier FROM ip_info
    UNION ALL SELECT account_number, 'card', credit_card_number FROM card_info
    UNION ALL SELECT source_account_event, 'email', profile_email FROM account_info
    UNION ALL SELECT source_account_event, 'phone', profile_phone FROM account_info
    UNION ALL SELECT account, kind, identifier FROM account_identifiers)
), k AS (
  SELECT * FROM l WHERE account IS NOT NULL AND kind IS NOT NULL AND identifier <> ''
), t AS (
  SELECT DISTINCT number_of_transfer, source_account, destination_account FROM transfer_events
  WHERE source_account <> destination_account
)
SELECT t.*, a.kind, a.identifier,
       (SELECT count(*) FROM k WHERE k.kind = a.kind AND k.identifier = a.identifier) AS n_accounts
FROM t JOIN k a ON a.account = source_account
       JOIN k b ON b.account = destination_account AND b.kind = a.kind AND b.identifier = a.identifier
"""
