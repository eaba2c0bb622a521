"""Jobs that point reviewers to suspicious transfers and accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import session
from ledgerwatch.operators import rings, signals
from ledgerwatch.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, tables_dir)


def account_takeover_signals(spark: SparkSession, tables_dir: str, window: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Transfers sent within ``window`` after the sender's card, email or phone was changed."""
    t = _tables(spark, tables_dir)
    changes = signals.identifier_changes(t.card_events, t.email_events, t.phone_events)
    return signals.takeover_signals(t.transfer_events, changes, window)


def transfer_velocity_by_account(spark: SparkSession, tables_dir: str, span: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per account and hour: transfers sent, and the most within any ``span``."""
    return signals.transfer_velocity(_tables(spark, tables_dir).transfer_events, span)


def _identifier_links(t: Tables) -> DataFrame:
    return signals.identifier_links(t.ip_info, t.card_info, t.account_info, t.account_identifiers)


def shared_identifier_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers whose sender and receiver share an IP, card, email or phone."""
    t = _tables(spark, tables_dir)
    return signals.shared_identifier_transfers(t.transfer_events, _identifier_links(t))


def fraud_ring_report(spark: SparkSession, tables_dir: str, max_share: int = 100) -> DataFrame:
    """Groups of accounts joined by shared identifiers, their blocklisted members and the
    money moved inside, out and in."""
    session.job_dir(spark, tables_dir, "graph")
    t = _tables(spark, tables_dir)
    return rings.ring_report(rings.ring_members(_identifier_links(t), max_share), t.transfer_events, t.malicious_accounts)
