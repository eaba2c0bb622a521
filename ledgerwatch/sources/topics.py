"""Message topics as DataFrames, bounded or streaming.

In production a topic is read with Spark's Kafka source, whose rows are
``key, value, topic, partition, offset, timestamp, timestampType``. A
capture of topics in that same shape, stored as Parquet, is read the same
way, so every operator downstream works unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.schemas import TABLES, TOPIC_RECORDS


def read_kafka_batch(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Bounded read of a topic from the earliest offset; data loss does not fail the read."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .option("failOnDataLoss", "false")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Unbounded read of a topic, from the earliest offset on first start."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table of ``tables_dir`` as a stream of appended Parquet files.

    A folder table streams its files as they are added; a single-file table
    streams that one file.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet capture of topic records, read as a bounded batch."""
    return spark.read.schema(TOPIC_RECORDS).parquet(path)




def write_kafka_batch(messages: DataFrame, servers: str, topic: str) -> None:
    """Write rows with ``value`` (and optionally ``key``) to a topic as one batch."""
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def write_kafka_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Continuously publish a stream of ``value`` rows to a topic, with a checkpoint."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )
