"""Transfers as the risk rules see them, and the serving tables they read.

A transfer may be delivered more than once: exact repeats, and the same
transfer number again in a later hour with another status. A *version* is a
distinct row of the columns the rules read (``TRANSFER_COLUMNS``); most
rules reject a number when any of its versions is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.partitions import sql_partition_hour
from ledgerwatch.operators.edges import CARD, enrich_all_hours
from ledgerwatch.schemas import TRANSFER_COLUMNS

NUMBER = "number_of_transfer"


def transfer_versions(transfer_events: DataFrame) -> DataFrame:
    """Distinct versions of every transfer, over all partitions."""
    return transfer_events.select(*TRANSFER_COLUMNS).distinct()


def transfer_table(transfer_events: DataFrame) -> DataFrame:
    """One row per transfer number, taken whole from one of its versions.

    The greatest version (compared column by column) is kept, so the choice
    is the same however the data is partitioned or reloaded.
    """
    rest = [c for c in TRANSFER_COLUMNS if c != NUMBER]
    return (
        transfer_events.where(F.col(NUMBER).isNotNull())
        .groupBy(NUMBER)
        .agg(F.max(F.struct(*rest)).alias("v"))
        .select(NUMBER, *[F.col(f"v.{c}").alias(c) for c in rest])
    )


def transfer_lookup(transfer_events: DataFrame, number: int) -> DataFrame:
    """The versions of one transfer; the filter reaches the Parquet scan."""
    return (
        transfer_events.where(F.col(NUMBER) == F.lit(number))
        .select(*TRANSFER_COLUMNS)
        .distinct()
    )


def parse_expiry(text):
    """An expiry text as a date: ISO ``YYYY-MM-DD`` after trimming spaces, else null."""
    t = F.trim(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")
    )


def card_table(card_events: DataFrame, card_info: DataFrame) -> DataFrame:
    """Distinct (account, card, parsed expiry) of the card edges of every valid hour."""
    edges = enrich_all_hours(CARD, card_events, card_info)
    return edges.select(
        F.col("src").alias("account_number"),
        F.col("dst").alias("credit_card_number"),
        parse_expiry(F.col("expiration_date")).alias("expiration_date"),
    ).distinct()


def previous_activity(transfer_events: DataFrame) -> DataFrame:
    """Per sending account: latest transfer time, the latest strictly before
    it, and the number of distinct transfer numbers."""
    rows = transfer_events.where(
        F.col("source_account").isNotNull() & F.col("transaction_timestamp").isNotNull()
    )
    ts = F.col("transaction_timestamp")
    per_account = rows.groupBy("source_account").agg(
        F.max(ts).alias("latest"), F.count_distinct(NUMBER).alias("n_transfers")
    )
    # The second-latest instant, found without ordering an account's history:
    # the maximum over rows strictly before that account's latest.
    before = (
        rows.join(per_account.select("source_account", "latest"), "source_account")
        .where(ts < F.col("latest"))
        .groupBy("source_account")
        .agg(F.max(ts).alias("previous"))
    )
    return per_account.join(before, "source_account", "left").select(
        "source_account", "latest", "previous", "n_transfers"
    )


def amount_history(transfer_events: DataFrame) -> DataFrame:
    """Per sender email with two or more versions: the last amount and the
    count and mean of the earlier ones, in (time, number) order."""
    v = transfer_versions(transfer_events).where(
        F.col("email").isNotNull()
        & F.col("transaction_amount").isNotNull()
        & F.col("transaction_timestamp").isNotNull()
    )
    order = F.struct("transaction_timestamp", NUMBER, "transaction_amount")
    agg = v.groupBy("email").agg(
        F.count("*").alias("n"),
        F.sum("transaction_amount").alias("total"),
        F.max(order).alias("last"),
    )
    last_amount = F.col("last.transaction_amount")
    return agg.where(F.col("n") >= 2).select(
        "email",
        last_amount.alias("last_amount"),
        (F.col("n") - 1).alias("n_earlier"),
        ((F.col("total") - last_amount) / (F.col("n") - 1)).cast("double").alias("mean_earlier"),
    )


TRANSFER_VERSIONS_SQL = """
SELECT DISTINCT number_of_transfer, source_account, destination_account,
       transaction_timestamp, transaction_amount, email, ip_sender, ip_receiver
FROM transfer_events
"""

# Equivalent SQL of previous_activity.
PREVIOUS_ACTIVITY_SQL = """
WITH r AS (
  SELECT * FROM transfer_events
  WHERE source_account IS NOT NULL AND transaction_timestamp IS NOT NULL
), l AS (
  SELECT source_account, max(transaction_timestamp) AS latest,
         count(DISTINCT number_of_transfer) AS n_transfers
  FROM r GROUP BY source_account
)
SELECT l.source_account, l.latest,
       (SELECT max(r.transaction_timestamp) FROM r
         WHERE r.source_account = l.source_account
           AND r.transaction_timestamp < l.latest) AS previous,
       l.n_transfers
FROM l
"""

# Equivalent SQL of amount_history.
AMOUNT_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT number_of_transfer, source_account, destination_account,
         transaction_timestamp, transaction_amount, email, ip_sender, ip_receiver
  FROM transfer_events
  WHERE email IS NOT NULL AND transaction_amount IS NOT NULL
    AND transaction_timestamp IS NOT NULL
), o AS (
  SELECT email, transaction_amount AS amount,
         row_number() OVER (PARTITION BY email ORDER BY transaction_timestamp DESC,
                            number_of_transfer DESC, transaction_amount DESC) AS rn,
         count(*) OVER (PARTITION BY email) AS n,
         sum(transaction_amount) OVER (PARTITION BY email) AS total
  FROM v
)
SELECT email, amount AS last_amount, n - 1 AS n_earlier,
       CAST((total - amount) / (n - 1) AS DOUBLE) AS mean_earlier
FROM o WHERE rn = 1 AND n >= 2
"""


# Equivalent SQL of the cards table (card edges of every valid hour).
CARD_TABLE_SQL = f"""
SELECT DISTINCT e.account_id AS account_number, l.credit_card_number,
       CASE WHEN regexp_full_match(trim(e.expiration_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(trim(e.expiration_date) AS DATE) END AS expiration_date
FROM card_events e JOIN card_info l ON e.account_id = l.account_number
WHERE {sql_partition_hour()} IS NOT NULL
"""
