"""Risk jobs: serving tables, rule verdicts, the verdict log and decisions."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import session
from ledgerwatch.functions.partitions import in_hour
from ledgerwatch.operators import rules, transfers, verdicts
from ledgerwatch.operators.edges import TRANSFER, e, enrich_hour
from ledgerwatch.plans.enrichment import DEFAULT_HOUR, transfer_edges_hourly
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table


def _root(spark: SparkSession, tables_dir: str, out_dir: str | None) -> str:
    return out_dir or session.job_dir(spark, tables_dir, "risk")


def _inputs(spark: SparkSession, tables_dir: str):
    session.prepare(spark)
    return (
        read_table(spark, tables_dir, "transfer_events"),
        read_table(spark, tables_dir, "malicious_accounts"),
    )


def cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfers.card_table(
        read_table(spark, tables_dir, "card_events"), read_table(spark, tables_dir, "card_info")
    )


def blocked_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct blocklisted IPs with their listing counts."""
    return rules.blocked_ips(_inputs(spark, tables_dir)[1])


def rule_blocked_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, bl = _inputs(spark, tables_dir)
    return rules.rule_blocked_sender(te, bl)


def rule_blocked_receiver(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, bl = _inputs(spark, tables_dir)
    return rules.rule_blocked_receiver(te, bl)


def rule_dormant_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, _ = _inputs(spark, tables_dir)
    return rules.rule_dormant_account(te)


def rule_amount_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, _ = _inputs(spark, tables_dir)
    return rules.rule_amount_spike(te)


def rule_rapid_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, _ = _inputs(spark, tables_dir)
    return rules.rule_rapid_repeat(te)


def rule_laundering(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, _ = _inputs(spark, tables_dir)
    return rules.rule_laundering(te)


def rule_expired_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, _ = _inputs(spark, tables_dir)
    return rules.rule_expired_card(te, cards(spark, tables_dir))


def previous_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, _ = _inputs(spark, tables_dir)
    return transfers.previous_activity(te)


def amount_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, _ = _inputs(spark, tables_dir)
    return transfers.amount_history(te)


# The transfer number the point-lookup job shows when none is given.
DEFAULT_TRANSFER_NUMBER = 4000000000681


def transfer_lookup(spark: SparkSession, tables_dir: str, number: int = DEFAULT_TRANSFER_NUMBER) -> DataFrame:
    te, _ = _inputs(spark, tables_dir)
    return transfers.transfer_lookup(te, number)


def build_transfer_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert one row per transfer number into the serving transfers table."""
    te, _ = _inputs(spark, tables_dir)
    path = f"{_root(spark, tables_dir, out_dir)}/transfers"
    incoming = transfers.transfer_table(te)
    if sinks.table_exists(spark, path):
        # Keep the choice stable across reloads: the stored row competes with
        # the incoming one under the same rule that picked it.
        stored = sinks.read_merged(spark, path)
        incoming = transfers.transfer_table(stored.unionByName(incoming))
    sinks.merge_by_key(spark, incoming, path, [transfers.NUMBER])
    return sinks.read_merged(spark, path)


def build_card_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cards table the expired-card rule reads."""
    session.prepare(spark)
    path = f"{_root(spark, tables_dir, out_dir)}/cards"
    cards(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _verdicts(spark: SparkSession, tables_dir: str, rule_ids=tuple(rules.DEFAULT_RULES)) -> DataFrame:
    te, bl = _inputs(spark, tables_dir)
    return verdicts.rule_verdicts(te, bl, cards(spark, tables_dir), rule_ids)


def risk_verdicts(
    spark: SparkSession,
    tables_dir: str,
    rule_ids=tuple(rules.DEFAULT_RULES),
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the enabled rules to every transfer and upsert the verdict log."""
    path = f"{_root(spark, tables_dir, out_dir)}/verdict_log"
    sinks.merge_by_key(spark, _verdicts(spark, tables_dir, rule_ids), path, verdicts.VERDICT_KEY)
    # The log may also hold verdicts of rules enabled in earlier runs.
    return sinks.read_merged(spark, path).where(F.col("rule_id").isin(*rule_ids))


def risk_verdicts_for_hour(
    spark: SparkSession, tables_dir: str, hour=DEFAULT_HOUR, out_dir: str | None = None
) -> DataFrame:
    """Verdicts of the transfers that arrived in one hour, judged against the
    whole history, upserted into the verdict log."""
    te, _ = _inputs(spark, tables_dir)
    in_scope = te.where(in_hour(hour)).select(transfers.NUMBER).distinct()
    hour_verdicts = _verdicts(spark, tables_dir).join(in_scope, transfers.NUMBER, "left_semi")
    path = f"{_root(spark, tables_dir, out_dir)}/verdict_log"
    sinks.merge_by_key(spark, hour_verdicts, path, verdicts.VERDICT_KEY)
    return sinks.read_merged(spark, path).join(in_scope, transfers.NUMBER, "left_semi")


def transfer_decisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One decision per transfer, replacing earlier decisions."""
    path = f"{_root(spark, tables_dir, out_dir)}/decisions"
    _decisions(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, bl = _inputs(spark, tables_dir)
    return verdicts.decisions_for_rules(te, bl, cards(spark, tables_dir))


def rule_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, _ = _inputs(spark, tables_dir)
    v = _verdicts(spark, tables_dir, rules.ALL_RULES)
    return verdicts.rule_rejection_summary(v, verdicts.transfer_days(te))


def detection_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the rules catch 90% of the blocklisted senders, and whom else they flag."""
    te, bl = _inputs(spark, tables_dir)
    every = verdicts.decisions_for_rules(te, bl, cards(spark, tables_dir), rules.ALL_RULES)
    return verdicts.detection_rate_report(te, every, bl, rules.DEFAULT_RULES)


def account_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    te, bl = _inputs(spark, tables_dir)
    return verdicts.account_risk_summary(te, _decisions(spark, tables_dir), bl)


def review_sample(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    return verdicts.review_sample(_decisions(spark, tables_dir), seed)


def hour_blocked_ip_screen(spark: SparkSession, tables_dir: str, hour=DEFAULT_HOUR) -> DataFrame:
    """Which of one hour's enriched transfers came from a blocked IP.

    The minimal slice from event table to verdict: the hour's transfer
    edges (senders with a profile row), built by a variant of the transfer
    edge spec that also carries the event's sender IP, screened against the
    distinct blocklisted IPs; one verdict per transfer number.
    """
    te, bl = _inputs(spark, tables_dir)
    edges = enrich_hour(
        TRANSFER_WITH_SENDER_IP, te, read_table(spark, tables_dir, "account_info"), hour
    )
    listed = bl.select(F.col("sender_ip").alias("listed_ip")).distinct()
    flagged = edges.join(listed, F.col("ip_sender") == F.col("listed_ip"), "left").select(
        transfers.NUMBER,
        "source_account",
        "ip_sender",
        F.col("listed_ip").isNotNull().alias("hit"),
    )
    out = flagged.groupBy(transfers.NUMBER).agg(
        F.max(F.struct("source_account", "ip_sender")).alias("row"),
        F.bool_or("hit").alias("rejected"),
    )
    approved = ~F.col("rejected")
    return out.select(
        transfers.NUMBER,
        F.col("row.source_account").alias("source_account"),
        F.col("row.ip_sender").alias("ip_sender"),
        approved.alias("approved"),
        rules.status("R1", approved).alias("approval_status"),
    )


# The transfer edge kind, extended with the event's sender IP.
TRANSFER_WITH_SENDER_IP = dataclasses.replace(
    TRANSFER, extras=TRANSFER.extras + [("ip_sender", lambda: e("ip_sender"))]
)

HOUR_BLOCKED_IP_SCREEN_SQL = (
    """
WITH h AS (
  SELECT t.* FROM transfer_events t
  JOIN account_info a ON t.source_account = a.source_account_event
  WHERE """
    + "{hour_filter}"
    + """
), f AS (
  SELECT number_of_transfer, source_account, ip_sender,
         ip_sender IN (SELECT sender_ip FROM malicious_accounts) AS hit
  FROM h
)
SELECT number_of_transfer,
       max(source_account) AS source_account, max(ip_sender) AS ip_sender,
       NOT coalesce(bool_or(hit), false) AS approved,
       CASE WHEN coalesce(bool_or(hit), false) THEN 'Not Approved - Malicious IP'
            ELSE 'Approved' END AS approval_status
FROM f GROUP BY number_of_transfer
"""
)
