"""Risk rules on streamed transactions, and the transfer-edge stream.

Transactions are landed from every micro-batch into a shared table, one row
per transfer number where the first delivery (smallest partition, offset)
wins, so redelivered copies add nothing. Each micro-batch then recomputes
the verdicts of the transfer numbers, emails and accounts it touched from
the landed table and upserts them. Because every verdict is a function of
the landed table alone, a replayed micro-batch, a restart, or transactions
arriving out of order all end in the same result as a batch run.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import session
from ledgerwatch.functions.partitions import partition_hour
from ledgerwatch.operators import events as ev
from ledgerwatch.operators import rules
from ledgerwatch.operators.edges import TRANSFER, enrich
from ledgerwatch.operators.transfers import NUMBER, card_table
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.topics import stream_table
from ledgerwatch.streaming.runner import read_sink, run_foreach_batch, run_to_parquet

RULE_OUTPUTS = ["blocked_ips", "expired_card", "amount_spike", "velocity"]


def land_batch(batch: DataFrame, landed_path: str) -> DataFrame:
    """Merge a micro-batch's transactions into the landed table; return the
    landed rows of the transfer numbers the batch carried."""
    spark = batch.sparkSession
    incoming = ev.first_delivery(ev.transaction_rows(ev.classify(ev.parsed_events(batch))))
    incoming = incoming.checkpoint()
    if sinks.table_exists(spark, landed_path):
        stored = sinks.read_merged(spark, landed_path).join(
            incoming.select(NUMBER), NUMBER, "left_semi"
        )
        incoming = ev.first_delivery(stored.unionByName(incoming)).checkpoint()
    sinks.merge_by_key(spark, incoming, landed_path, [NUMBER])
    return incoming


def ip_verdicts(landed: DataFrame, blocklist: DataFrame) -> DataFrame:
    """R1 and R5 for landed transactions: two rows per transfer number."""
    listed = blocklist.select(F.col("sender_ip").alias("listed_ip")).distinct()
    out = []
    for rule_id, col in (("R1", "ip_sender"), ("R5", "ip_receiver")):
        hit = landed.join(listed, landed[col] == listed["listed_ip"], "left_semi").select(
            NUMBER, F.lit(True).alias("hit")
        )
        flags = landed.select(NUMBER, F.lit(False).alias("hit")).unionByName(hit)
        v = flags.groupBy(NUMBER).agg(F.bool_or("hit").alias("rejected"))
        approved = ~F.col("rejected")
        out.append(
            v.select(
                NUMBER,
                F.lit(rule_id).alias("rule_id"),
                approved.alias("approved"),
                rules.status(rule_id, approved).alias("approval_status"),
            )
        )
    return out[0].unionByName(out[1])


def card_verdicts(landed: DataFrame, cards: DataFrame) -> DataFrame:
    """R7 for landed transactions: one row per card of the account."""
    pairs = landed.join(cards, landed["account"] == cards["account_number"])
    expired = F.coalesce(F.col("event_time") > F.col("expiration_date").cast("timestamp"), F.lit(False))
    approved = ~expired
    return pairs.select(
        NUMBER,
        F.col("credit_card_number").alias("subject"),
        "expiration_date",
        approved.alias("approved"),
        rules.status("R7", approved).alias("approval_status"),
    )


def spike_verdicts(history: DataFrame, factor: Decimal = Decimal("1.5")) -> DataFrame:
    """R3 by event time over landed transactions (one row per number)."""
    h = rules.earlier_amounts(history, "email", "event_time", "amount_of_transfer")
    hit = h.where(
        rules.spike(F.col("amount_of_transfer"), F.col("n_prev"), F.col("sum_prev"), factor)
    ).select(NUMBER, F.lit(True).alias("rejected"))
    flags = history.select(NUMBER, F.lit(False).alias("rejected")).unionByName(hit)
    v = flags.groupBy(NUMBER).agg(F.bool_or("rejected").alias("rejected"))
    approved = ~F.col("rejected")
    return v.select(NUMBER, approved.alias("approved"), rules.status("R3", approved).alias("approval_status"))


def velocity_verdicts(
    history: DataFrame,
    gap: dt.timedelta = dt.timedelta(days=365),
    window: dt.timedelta = dt.timedelta(minutes=5),
) -> DataFrame:
    """R2 and R4 by event time over landed transactions (two rows per number)."""
    p = rules.previous_time(history, "account", "event_time")
    out = []
    for rule_id, cond in (("R2", rules.dormant(p, gap)), ("R4", rules.rapid(p, window))):
        hit = p.where(cond).select(NUMBER, F.lit(True).alias("rejected"))
        flags = history.select(NUMBER, F.lit(False).alias("rejected")).unionByName(hit)
        v = flags.groupBy(NUMBER).agg(F.bool_or("rejected").alias("rejected"))
        approved = ~F.col("rejected")
        out.append(
            v.select(
                NUMBER,
                F.lit(rule_id).alias("rule_id"),
                approved.alias("approved"),
                rules.status(rule_id, approved).alias("approval_status"),
            )
        )
    return out[0].unionByName(out[1])


def run_transaction_rules(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> str:
    """Stream the events topic and keep the four rule sinks current.

    The blocklist and the cards table are static tables, read at each
    micro-batch. Returns the folder holding the sinks.
    """
    session.prepare(spark)
    root = out_dir or session.job_dir(spark, tables_dir, "stream_rules")
    landed_path = f"{root}/landed"
    records = stream_table(spark, tables_dir, "topic_records", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        touched = land_batch(batch, landed_path)
        landed = sinks.read_merged(s, landed_path)
        mine = landed.join(touched.select(NUMBER), NUMBER, "left_semi")
        blocklist = read_table(s, tables_dir, "malicious_accounts")
        cards = card_table(read_table(s, tables_dir, "card_events"), read_table(s, tables_dir, "card_info"))
        sinks.merge_by_key(s, ip_verdicts(mine, blocklist), f"{root}/blocked_ips", [NUMBER, "rule_id"])
        sinks.merge_by_key(
            s, card_verdicts(mine, cards), f"{root}/expired_card", [NUMBER, "subject", "expiration_date"]
        )
        emails = touched.where(F.col("email").isNotNull()).select("email").distinct()
        by_email = landed.join(emails, "email", "left_semi")
        sinks.merge_by_key(s, spike_verdicts(by_email).join(
            by_email.select(NUMBER), NUMBER, "left_semi"), f"{root}/amount_spike", [NUMBER])
        # Numbers without an email are approved and never gain history.
        no_email = spike_verdicts(mine.where(F.col("email").isNull()))
        sinks.merge_by_key(s, no_email, f"{root}/amount_spike", [NUMBER])
        accounts = touched.where(F.col("account").isNotNull()).select("account").distinct()
        by_account = landed.join(accounts, "account", "left_semi")
        sinks.merge_by_key(s, velocity_verdicts(by_account), f"{root}/velocity", [NUMBER, "rule_id"])
        no_account = velocity_verdicts(mine.where(F.col("account").isNull()))
        sinks.merge_by_key(s, no_account, f"{root}/velocity", [NUMBER, "rule_id"])

    run_foreach_batch(records, process, f"{root}/_checkpoints/rules", available_now=available_now)
    return root


def _rule_output(spark, tables_dir, name, out_dir, max_files_per_trigger, available_now=True) -> DataFrame:
    root = run_transaction_rules(spark, tables_dir, out_dir, max_files_per_trigger, available_now)
    path = f"{root}/{name}"
    if not sinks.table_exists(spark, path):
        return None
    return sinks.read_merged(spark, path)


def stream_rule_blocked_ips(spark: SparkSession, tables_dir: str, out_dir=None, max_files_per_trigger=None, available_now=True) -> DataFrame:
    """R1 and R5 on streamed transactions against the static blocklist."""
    return _rule_output(spark, tables_dir, "blocked_ips", out_dir, max_files_per_trigger, available_now).select(
        NUMBER, "rule_id", "approved", "approval_status"
    )


def stream_rule_expired_card(spark: SparkSession, tables_dir: str, out_dir=None, max_files_per_trigger=None, available_now=True) -> DataFrame:
    """R7 on streamed transactions against the static cards table."""
    return _rule_output(spark, tables_dir, "expired_card", out_dir, max_files_per_trigger, available_now).select(
        NUMBER, "subject", "expiration_date", "approved", "approval_status"
    )


def stream_amount_spike(spark: SparkSession, tables_dir: str, out_dir=None, max_files_per_trigger=None, available_now=True) -> DataFrame:
    """R3 on streamed transactions by event time, history kept across batches."""
    return _rule_output(spark, tables_dir, "amount_spike", out_dir, max_files_per_trigger, available_now).select(
        NUMBER, "approved", "approval_status"
    )


def stream_velocity_rules(spark: SparkSession, tables_dir: str, out_dir=None, max_files_per_trigger=None, available_now=True) -> DataFrame:
    """R2 and R4 on streamed transactions by event time, per account."""
    return _rule_output(spark, tables_dir, "velocity", out_dir, max_files_per_trigger, available_now).select(
        NUMBER, "rule_id", "approved", "approval_status"
    )


def stream_transfer_edges(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep the transfer edge table current from appended event files.

    A stream-static inner join to the profile lookup (read at start); each
    edge lands in the hour folder its partition parts name; rows whose parts
    are not a valid hour go to a quarantine sink.
    """
    session.prepare(spark)
    root = out_dir or session.job_dir(spark, tables_dir, "stream_transfer_edges")
    events = stream_table(spark, tables_dir, "transfer_events", max_files_per_trigger).withColumn(
        "hour_start", partition_hour()
    )
    lookup = read_table(spark, tables_dir, "account_info")
    valid = events.where(F.col("hour_start").isNotNull())
    edges = sinks.add_hour_parts(enrich(TRANSFER, valid, lookup, keep=["hour_start"])).drop("hour_start")
    run_to_parquet(edges, f"{root}/transfer_edges", f"{root}/_checkpoints/edges", sinks.HOUR_PARTS, available_now)
    invalid = events.where(F.col("hour_start").isNull()).drop("hour_start")
    run_to_parquet(invalid, f"{root}/quarantine", f"{root}/_checkpoints/quarantine", available_now=available_now)
    return read_sink(spark, f"{root}/transfer_edges", edges.schema).select(*TRANSFER.names)
