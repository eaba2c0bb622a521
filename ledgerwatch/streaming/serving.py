"""Current totals per account: a stored batch view of history plus a live view.

The batch view holds the totals of all stored transfers and of the streamed transactions
it took over. The live view holds the other streamed transactions, one row each, and is
kept current by the stream. Both belong to one *generation*: a batch run writes a new
pair and then names it in the table of generations, so readers and a restarted stream
see either the old pair or the new one, and no transaction is counted twice or lost.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import session
from ledgerwatch.operators.transfers import NUMBER
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.topics import stream_table
from ledgerwatch.streaming.runner import run_foreach_batch
from ledgerwatch.streaming.transactions import land_batch

GENERATIONS = "generation int, folder string, cutoff timestamp"
#: The first cutoff when a job gives none.
DEFAULT_CUTOFF = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)


def streamed_transfers(landed: DataFrame, transfer_events: DataFrame) -> DataFrame:
    """Landed transactions that no stored transfer has the number of, timed by their
    event or, without one, their arrival."""
    stored = transfer_events.select(NUMBER)
    return landed.join(stored, NUMBER, "left_anti").select(
        NUMBER, "account", F.col("amount_of_transfer").alias("amount"), F.coalesce("event_time", "arrival_time").alias("at")
    )


def account_totals(transfers: DataFrame) -> DataFrame:
    """Totals per account of distinct ``transfers`` (number, ``account``, ``amount``, ``at``)."""
    return transfers.where("account is not null").groupBy("account").agg(
        F.count_distinct(NUMBER).alias("n_transfers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
        F.max("at").alias("last_at"),
    )


def _generation(spark: SparkSession, root: str) -> str | None:
    """The folder of the pair of views in use."""
    path = f"{root}/generations"
    if not sinks.table_exists(spark, path):
        return None
    return f"{root}/{spark.read.schema(GENERATIONS).parquet(path).orderBy(F.desc('generation')).first()['folder']}"


def run_batch_view(spark: SparkSession, tables_dir: str, root: str, cutoff: dt.datetime) -> None:
    """Compute the batch view anew from all stored transfers and the streamed ones so far
    timed before ``cutoff``; the live view keeps the others. Run it while the stream is
    stopped: what arrives later goes to the live view, whatever its time."""
    transfers = read_table(spark, tables_dir, "transfer_events")
    stored = transfers.select(
        NUMBER, F.col("source_account").alias("account"), F.col("transaction_amount").alias("amount"), F.col("transaction_timestamp").alias("at")
    ).distinct()
    folder = f"views-{uuid.uuid4().hex}"
    path, covered = f"{root}/{folder}", stored
    live = spark.createDataFrame([], stored.schema)
    if sinks.table_exists(spark, f"{root}/landed"):
        streamed = streamed_transfers(sinks.read_merged(spark, f"{root}/landed"), transfers)
        old = F.col("at") < F.lit(cutoff)
        covered, live = stored.unionByName(streamed.where(old)), streamed.where(~F.coalesce(old, F.lit(False)))
        streamed.where(old).select(NUMBER).write.parquet(f"{path}/covered")
    account_totals(covered).write.parquet(f"{path}/batch")
    sinks.merge_by_key(spark, live, f"{path}/live", [NUMBER])
    generations = f"{root}/generations"
    last = spark.read.schema(GENERATIONS).parquet(generations).count() if sinks.table_exists(spark, generations) else 0
    sinks.append_rows(spark.createDataFrame([(last + 1, folder, cutoff)], GENERATIONS).coalesce(1), generations)


def follow_stream(
    spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> None:
    """Keep the live view current: each micro-batch upserts the transactions it carried,
    except those that the batch view holds."""

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        touched, path = land_batch(batch, f"{root}/landed"), _generation(s, root)
        fresh = streamed_transfers(touched, read_table(s, tables_dir, "transfer_events"))
        if sinks.table_exists(s, f"{path}/covered"):
            fresh = fresh.join(s.read.schema(f"{NUMBER} bigint").parquet(f"{path}/covered"), NUMBER, "left_anti")
        sinks.merge_by_key(s, fresh, f"{path}/live", [NUMBER])

    records = stream_table(spark, tables_dir, "topic_records", max_files_per_trigger)
    run_foreach_batch(records, process, f"{root}/_checkpoints/live", available_now=available_now)


def serve_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Both views together: one row per account with its transfers, total and latest time."""
    path = _generation(spark, root)
    both = spark.read.parquet(f"{path}/batch").unionByName(account_totals(sinks.read_merged(spark, f"{path}/live")))
    return both.groupBy("account").agg(
        F.sum("n_transfers").alias("n_transfers"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
        F.max("last_at").alias("last_at"),
    )


def account_serving_view(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out_dir: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Current totals per account from stored transfers and the events topic.

    Reads what has arrived on the topic, lets the batch view take over transactions timed
    before ``cutoff``, and merges both views; the totals are the same for every cutoff.
    """
    session.prepare(spark)
    root = out_dir or session.job_dir(spark, tables_dir, "account_view")
    if _generation(spark, root) is None:
        run_batch_view(spark, tables_dir, root, cutoff)
    follow_stream(spark, tables_dir, root, max_files_per_trigger, available_now)
    run_batch_view(spark, tables_dir, root, cutoff)
    return serve_accounts(spark, root)


# Equivalent SQL of account_serving_view over a table ``landed`` of streamed transactions.
ACCOUNT_TOTALS_SQL = """
WITH t AS (
  SELECT DISTINCT number_of_transfer, source_account AS account, transaction_timestamp AS moved_at, transaction_amount AS amount
  FROM transfer_events
  UNION ALL
  SELECT number_of_transfer, account, coalesce(event_time, arrival_time), amount_of_transfer
  FROM landed WHERE number_of_transfer NOT IN (SELECT number_of_transfer FROM transfer_events)
)
SELECT account, count(DISTINCT number_of_transfer) AS n_transfers, coalesce(sum(amount), 0) AS total_amount, max(moved_at) AS last_at
FROM t WHERE account IS NOT NULL GROUP BY account
"""
