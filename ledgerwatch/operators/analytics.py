"""Transfer analytics: daily pair totals, flows, top receivers and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.transfers import NUMBER, transfer_versions

TOTAL = "decimal(38,2)"


def transfer_pair_totals(transfer_events: DataFrame) -> DataFrame:
    """One weighted edge per (sender, receiver, UTC day)."""
    v = transfer_versions(transfer_events).where(
        F.col("source_account").isNotNull()
        & F.col("destination_account").isNotNull()
        & F.col("transaction_timestamp").isNotNull()
    )
    key = ["source_account", "destination_account", F.to_date("transaction_timestamp").alias("day")]
    # First collapse to distinct (pair, day, number, amount), so amounts are
    # summed once per (number, amount) however often a version repeats.
    per_amount = v.groupBy(*key, NUMBER, "transaction_amount").agg(
        F.min("transaction_timestamp").alias("first_at"), F.max("transaction_timestamp").alias("last_at")
    )
    return per_amount.groupBy("source_account", "destination_account", "day").agg(
        F.count_distinct(NUMBER).alias("n_transfers"),
        F.sum("transaction_amount").cast(TOTAL).alias("total_amount"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def norm_code(c) -> F.Column:
    """Trim spaces and upper-case a code such as a currency or a status."""
    return F.upper(F.trim(c))


def transfer_flow_by_day(transfer_events: DataFrame) -> DataFrame:
    """Daily volume per currency and status, each transfer number counted once."""
    t = transfer_events.where(F.col("transaction_timestamp").isNotNull()).select(
        F.to_date("transaction_timestamp").alias("day"),
        norm_code(F.col("transaction_currency")).alias("currency"),
        norm_code(F.col("transaction_status")).alias("status"),
        NUMBER,
        "transaction_amount",
    )
    key = ["day", "currency", "status"]
    per_amount = t.groupBy(*key, NUMBER, "transaction_amount").agg(F.count("*").alias("rows"))
    return per_amount.groupBy(*key).agg(
        F.count_distinct(NUMBER).alias("n_transfers"),
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.sum("transaction_amount").cast(TOTAL).alias("total_amount"),
    )


def chosen_transfers(transfer_events: DataFrame) -> DataFrame:
    """One whole version per transfer number (the greatest), with its currency."""
    cols = [
        "source_account", "destination_account", "transaction_timestamp", "transaction_amount",
        "email", "ip_sender", "ip_receiver", "transaction_currency",
    ]
    return (
        transfer_events.groupBy(NUMBER)
        .agg(F.max(F.struct(*cols)).alias("v"))
        .select(NUMBER, *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def top_receivers(transfer_events: DataFrame, k: int = 20, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` receivers of the largest total amount per currency.

    A currency may hold a large share of all receivers, so ranking them in
    one window per currency would put that currency in one task. Receivers
    are first ranked within hash buckets of the account, keeping the top
    ``k`` of each bucket (a receiver in the overall top k is in its bucket's
    top k); the final ranking sees at most ``k * salt_buckets`` rows per
    currency.
    """
    t = chosen_transfers(transfer_events).select(
        norm_code(F.col("transaction_currency")).alias("currency"),
        "destination_account",
        "transaction_amount",
        NUMBER,
    ).where(
        F.col("currency").isNotNull()
        & F.col("destination_account").isNotNull()
        & F.col("transaction_amount").isNotNull()
    )
    per_receiver = t.groupBy("currency", "destination_account").agg(
        F.sum("transaction_amount").cast(TOTAL).alias("total_amount"),
        F.count("*").alias("n_transfers"),
    )
    order = [F.col("total_amount").desc(), F.col("destination_account").asc()]
    bucket = F.pmod(F.xxhash64("destination_account"), F.lit(salt_buckets))
    local = per_receiver.withColumn("bucket", bucket).withColumn(
        "r", F.row_number().over(Window.partitionBy("currency", "bucket").orderBy(*order))
    ).where(F.col("r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("currency").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "currency", F.col("rank").cast("int").alias("rank"), "destination_account", "total_amount", "n_transfers"
    )


def approx_accounts_per_ip(transfer_events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct sending accounts per sender IP.

    An HLL sketch per IP: exact while an IP has few accounts (the sketch
    keeps the hashed values themselves until it fills), within about 1%
    beyond that, and merged across partitions before the shuffle.
    """
    t = transfer_events.where(F.col("ip_sender").isNotNull() & F.col("source_account").isNotNull())
    return t.groupBy("ip_sender").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("source_account", lg_config_k))).cast("bigint").alias("n_accounts")
    )


def approx_amount_quantiles(transfer_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per currency and month."""
    t = transfer_events.where(
        F.col("transaction_amount").isNotNull()
        & F.col("transaction_currency").isNotNull()
        & F.col("transaction_timestamp").isNotNull()
    )
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], accuracy)
    out = t.groupBy(
        norm_code(F.col("transaction_currency")).alias("currency"),
        F.to_date(F.date_trunc("month", "transaction_timestamp")).alias("month"),
    ).agg(F.count("*").alias("n_rows"), q.alias("q"))
    return out.select(
        "currency", "month", "n_rows",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_distinct_senders_per_day(transfer_events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Rows per UTC day, and estimated distinct sending accounts and sender IPs.

    HLL sketches with 2^16 buckets (relative standard error about 0.4%, so
    2% is about five standard errors). A sketch stays a compact list of
    hashes while a day has few values, so small days cost little.
    """
    t = transfer_events.where(F.col("transaction_timestamp").isNotNull())

    def estimate(c: str):
        return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))).cast("bigint")

    return t.groupBy(F.to_date("transaction_timestamp").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.coalesce(estimate("source_account"), F.lit(0)).alias("n_accounts"),
        F.coalesce(estimate("ip_sender"), F.lit(0)).alias("n_ips"),
    )


TRANSFER_PAIR_TOTALS_SQL = """
WITH v AS (
  SELECT DISTINCT number_of_transfer, source_account, destination_account,
         transaction_timestamp, transaction_amount, email, ip_sender, ip_receiver
  FROM transfer_events
  WHERE source_account IS NOT NULL AND destination_account IS NOT NULL
    AND transaction_timestamp IS NOT NULL
), a AS (
  SELECT source_account, destination_account,
         CAST(timezone('UTC', transaction_timestamp) AS DATE) AS day,
         number_of_transfer, transaction_amount,
         min(transaction_timestamp) AS first_at, max(transaction_timestamp) AS last_at
  FROM v GROUP BY ALL
)
SELECT source_account, destination_account, day,
       count(DISTINCT number_of_transfer) AS n_transfers,
       CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount,
       min(first_at) AS first_at, max(last_at) AS last_at
FROM a GROUP BY source_account, destination_account, day
"""

TRANSFER_FLOW_BY_DAY_SQL = """
WITH t AS (
  SELECT CAST(timezone('UTC', transaction_timestamp) AS DATE) AS day,
         upper(trim(transaction_currency)) AS currency,
         upper(trim(transaction_status)) AS status,
         number_of_transfer, transaction_amount
  FROM transfer_events WHERE transaction_timestamp IS NOT NULL
), a AS (
  SELECT day, currency, status, number_of_transfer, transaction_amount, count(*) AS n
  FROM t GROUP BY ALL
)
SELECT day, currency, status, count(DISTINCT number_of_transfer) AS n_transfers,
       CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount
FROM a GROUP BY day, currency, status
"""
