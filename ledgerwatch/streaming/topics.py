"""Streaming jobs over the events and edges topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import session
from ledgerwatch.operators import edge_messages as em
from ledgerwatch.operators import events as ev
from ledgerwatch.sources import sinks
from ledgerwatch.sources.topics import stream_table
from ledgerwatch.streaming.runner import read_sink, run_foreach_batch, run_to_parquet


def _root(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None) -> str:
    return out_dir or session.job_dir(spark, tables_dir, job)


def _records(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    session.prepare(spark)
    return stream_table(spark, tables_dir, "topic_records", max_files)


def stream_relationships(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Relationship messages of the events topic, continuously, with rejects
    quarantined; returns the messages written so far.

    The messages go to two sinks: ``messages`` keeps where each came from, and
    ``topic`` holds them as a topic takes them, UTF-8 JSON without a key.
    """
    root = _root(spark, tables_dir, "stream_relationships", out_dir)
    records = _records(spark, tables_dir, max_files_per_trigger)
    classified = ev.classify(ev.parsed_events(records))
    messages = ev.relationships(classified).select(
        *ev.RECORD_KEY,
        F.col("position").cast("int").alias("position"),
        "relation",
        "first",
        "second",
        F.col("value_json").alias("value"),
    )
    run_to_parquet(messages, f"{root}/messages", f"{root}/_checkpoints/messages", available_now=available_now)
    run_to_parquet(
        relationship_messages_for_topic(messages), f"{root}/topic", f"{root}/_checkpoints/topic",
        available_now=available_now,
    )
    rejects = classified.where(F.col("reason").isNotNull()).select(
        *ev.RECORD_KEY,
        "reason",
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw_value"),
        "event_type",
    )
    run_to_parquet(rejects, f"{root}/quarantine", f"{root}/_checkpoints/quarantine", available_now=available_now)
    return read_sink(spark, f"{root}/messages", messages.schema).select(*ev.MESSAGE_COLUMNS)


def relationship_messages_for_topic(messages: DataFrame) -> DataFrame:
    """Messages in the shape a topic sink takes: no key, UTF-8 JSON value."""
    return messages.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))


def stream_route_edges(
    spark: SparkSession,
    tables_dir: str,
    registry: dict[str, str] | None = None,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Edge messages stored in their routed tables, continuously."""
    root = _root(spark, tables_dir, "stream_route_edges", out_dir)
    decoded = em.decode_edge_messages(_records(spark, tables_dir, max_files_per_trigger))
    routed = em.route_edges(spark, decoded, registry)
    run_to_parquet(routed, f"{root}/routed", f"{root}/_checkpoints/routed", ["target_table"], available_now)
    return read_sink(spark, f"{root}/routed", routed.schema).select(*em.ROUTED_COLUMNS)


def stream_event_type_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Records per one-hour arrival window and label, kept current.

    Late records are never dropped: the aggregation keeps every window
    (one group per hour and label, a size set by the calendar, not the
    data) and each micro-batch replaces the result table.
    """
    root = _root(spark, tables_dir, "stream_event_type_counts", out_dir)
    c = ev.classify(ev.parsed_events(_records(spark, tables_dir, max_files_per_trigger)))
    counts = c.groupBy(
        F.window("timestamp", "1 hour").alias("w"),
        F.coalesce("kind", F.lit("rejected")).alias("label"),
    ).agg(F.count("*").alias("n_records"))
    path = f"{root}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), "label", "n_records").write.mode(
            "overwrite"
        ).parquet(path)

    run_foreach_batch(counts, write, f"{root}/_checkpoints/counts", "complete", available_now)
    return spark.read.parquet(path)


IDENTITY_KEY = ["account", "relation"]


def stream_account_identity_latest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Each account's current email, card, IP and phone from update events.

    A streaming aggregation keeps, per (account, relation), the update with
    the greatest (record time, partition, offset) and the update count; each
    micro-batch upserts the changed keys into the identity table.
    """
    root = _root(spark, tables_dir, "stream_account_identity", out_dir)
    latest = identity_aggregate(_records(spark, tables_dir, max_files_per_trigger))
    path = f"{root}/identity"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_by_key(batch.sparkSession, identity_rows(batch), path, IDENTITY_KEY)

    run_foreach_batch(latest, upsert, f"{root}/_checkpoints/identity", "update", available_now)
    return sinks.read_merged(spark, path)


def identity_aggregate(records: DataFrame) -> DataFrame:
    """Per (account, relation) of update events: the latest update and the count.

    Works on a stream or a batch of records alike.
    """
    c = ev.classify(ev.parsed_events(records))
    updates = ev.relationships(c.where(F.col("kind") != "transaction")).where(
        F.col("relation").isin(*ev.UPDATE_RELATIONS) & F.col("first").isNotNull()
    )
    return updates.groupBy(F.col("first").alias("account"), "relation").agg(
        F.max(F.struct("timestamp", "partition", "offset", "second")).alias("last"),
        F.count("*").alias("n_updates"),
    )


def identity_rows(aggregated: DataFrame) -> DataFrame:
    return aggregated.select(
        "account",
        "relation",
        F.col("last.second").alias("value"),
        F.col("last.timestamp").alias("updated_at"),
        "n_updates",
    )
