"""Start streaming queries and wait for them to catch up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerwatch.sources import sinks


def checkpointed(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


def run_to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
):
    """Append a stream to a Parquet file sink (exactly-once with its checkpoint)."""
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _wait(checkpointed(writer, checkpoint, available_now).start(), available_now)


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a stream has written to a Parquet sink so far; no rows before its first ones."""
    return spark.read.schema(schema).parquet(path) if sinks.table_exists(spark, path) else spark.createDataFrame([], schema)


def _wait(query, available_now: bool):
    """Until caught up: wait for the end; continuous: wait for the data already there."""
    if available_now:
        query.awaitTermination()
    else:
        query.processAllAvailable()
    return query


def run_foreach_batch(df: DataFrame, fn, checkpoint: str, output_mode: str = "append", available_now: bool = True):
    """Hand every micro-batch to ``fn(batch_df, batch_id)``; ``fn`` must be idempotent."""
    writer = df.writeStream.foreachBatch(fn).outputMode(output_mode)
    return _wait(checkpointed(writer, checkpoint, available_now).start(), available_now)
