"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Ordered histories take about 45 times their shuffled size in memory. By default Spark gives a task
#: 64 MB, and one side of a join 256 MB, before it splits them.
TASK_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}
#: By default rows go to Python 10,000 at a time, however long their texts are. Spark and Python
#: each hold such a batch for every task.
BATCH_SIZES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def use_utc(spark: SparkSession) -> None:
    """Every date, hour and day boundary in this package is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach (HDFS,
    object storage); the jobs keep their output tables, progress records and
    stream checkpoints beneath it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder"
        )
    return root.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A stable output folder for ``job`` run over the tables in ``tables_dir``.

    The same inputs always map to the same folder, so a rerun or a restart
    finds the tables, progress records and checkpoints of the earlier run.
    """
    enable_checkpoints(spark)
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/ledgerwatch/{tag}/{job}"


def _set_missing(spark: SparkSession, sizes: dict[str, str]) -> None:
    for name, size in sizes.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)


def bound_tasks(spark: SparkSession) -> None:
    """Keep what one task holds small however large the tables are, unless the session
    has sizes of its own."""
    _set_missing(spark, TASK_SIZES)


def bound_batches(spark: SparkSession) -> None:
    """Keep the batches that go to Python small however long texts are, unless the session
    has a size of its own."""
    _set_missing(spark, BATCH_SIZES)


def prepare(spark: SparkSession) -> None:
    """Settings every job needs before it builds a plan."""
    use_utc(spark)
    bound_tasks(spark)
