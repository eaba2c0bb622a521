"""Fraud risk of streamed transactions, scored by a stored model as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import session
from ledgerwatch.operators import scoring
from ledgerwatch.operators.features import as_of_history
from ledgerwatch.operators.transfers import NUMBER, transfer_versions
from ledgerwatch.sources import models, sinks
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.topics import stream_table
from ledgerwatch.streaming.runner import run_foreach_batch
from ledgerwatch.streaming.transactions import land_batch

FEATURES = ["amount", "past_sent", "past_mean", "past_gap", "to_mean", "night", "weekend", "same_ip", "ipv6", "no_email"]


def transaction_features(rows: DataFrame, transfer_events: DataFrame) -> DataFrame:
    """``rows`` (``account``, ``at``, ``amount``, ``ip_sender``, ``ip_receiver``, ``email``
    and others) with ``FEATURES``. Stored transfers give the history; account numbers,
    addresses and emails are compared or counted, never learned by their text."""
    return (
        as_of_history(rows, transfer_events)
        .withColumn("to_mean", F.try_divide(F.col("amount").cast("double"), "past_mean"))
        .withColumn("night", F.hour("at") < 6)
        .withColumn("weekend", F.dayofweek("at").isin(1, 7))
        .withColumn("same_ip", F.col("ip_sender") == F.col("ip_receiver"))
        .withColumn("ipv6", F.contains("ip_sender", F.lit(":")))
        .withColumn("no_email", F.coalesce(F.trim("email") == "", F.lit(True)))
    )


def train_transaction_model(spark: SparkSession, tables_dir: str, root: str) -> PipelineModel:
    """Train on stored transfers, labelled by the blocklist; store the model, and its
    quality on held-out accounts in ``quality``."""
    transfers = read_table(spark, tables_dir, "transfer_events")
    rows = transfer_versions(transfers).withColumnsRenamed(
        {"source_account": "account", "transaction_timestamp": "at", "transaction_amount": "amount"}
    )
    labelled = scoring.malicious(rows, read_table(spark, tables_dir, "malicious_accounts"), "account")
    transaction_features(labelled, transfers).write.mode("overwrite").parquet(f"{root}/examples")
    examples = spark.read.parquet(f"{root}/examples")
    unseen = F.coalesce(scoring.held_out(F.col("account")), F.lit(False))
    model = scoring.train(examples.where(~unseen), FEATURES)
    scoring.quality(scoring.score(examples.where(unseen), model)).coalesce(1).write.mode("overwrite").parquet(f"{root}/quality")
    area = spark.read.parquet(f"{root}/quality").first()["area_under_roc"]
    models.add_version(spark, root, model, area=area)
    return models.current_model(spark, root)


def score_transactions(landed: DataFrame, transfer_events: DataFrame, model: PipelineModel, threshold: float) -> DataFrame:
    """Score and decision of each landed transaction; a function of its row alone."""
    rows = landed.select(
        NUMBER, "account", "amount_of_transfer", "event_time", F.col("event_time").alias("at"),
        F.col("amount_of_transfer").alias("amount"), "ip_sender", "ip_receiver", "email",
    )
    return scoring.score(transaction_features(rows, transfer_events), model).select(
        NUMBER, "account", "amount_of_transfer", "event_time", "score", (F.col("score") < threshold).alias("approved")
    )


def stream_transfer_scores(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    available_now: bool = True, threshold: float = scoring.THRESHOLD,
) -> DataFrame:
    """The risk score of every streamed transaction, approved when it is under ``threshold``.

    The first run trains and stores the model; a restart uses the stored one, so neither
    later transfers in training nor changes of the blocklist alter a score. Each
    micro-batch scores the transfer numbers it carried from their landed rows, where the
    first delivery wins, and upserts them: arrival order, redelivered records and replayed
    batches make no difference.
    """
    session.prepare(spark)
    root = out_dir or session.job_dir(spark, tables_dir, "stream_scores")
    model = models.current_model(spark, root) or train_transaction_model(spark, tables_dir, root)
    records = stream_table(spark, tables_dir, "topic_records", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = land_batch(batch, f"{root}/landed")
        transfers = read_table(batch.sparkSession, tables_dir, "transfer_events")
        sinks.merge_by_key(batch.sparkSession, score_transactions(touched, transfers, model, threshold), f"{root}/scores", [NUMBER])

    run_foreach_batch(records, process, f"{root}/_checkpoints/scores", available_now=available_now)
    return sinks.read_merged(spark, f"{root}/scores")
