"""Table writers: hour-slice replacement, keyed merge and progress records.

Output tables are Parquet folders. Three write patterns cover every job:

* ``replace_hour`` rewrites exactly one hour folder of an hour-partitioned
  table, so rerunning an hour is idempotent and leaves other hours alone;
* ``replace_partitions`` rewrites the hour folders present in a DataFrame
  (dynamic partition overwrite), for backfills over many hours at once;
* ``merge_by_key`` upserts rows by a key: the table is split into hash
  buckets of the key and only the buckets that receive rows are rewritten.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

HOUR_PARTS = ["part_date", "part_hour"]
ROWS_PER_FILE = 1_000_000
BUCKET = "key_bucket"
#: For writers of very many small files. On a local disk Hadoop may start a process each time it sets
#: permissions, several times a file if a checksum file lies beside it. Parquet pages carry their own
#: checksums, so that file is left out. Other file systems are not affected.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
#: Beside the bucket folders; readers skip names that start with an underscore.
FACTS = "_table.json"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def add_hour_parts(df: DataFrame, hour_col: str = "hour_start") -> DataFrame:
    """Folder columns ``part_date`` and ``part_hour`` from an hour timestamp."""
    return df.withColumn("part_date", F.to_date(F.col(hour_col))).withColumn(
        "part_hour", F.hour(F.col(hour_col))
    )


def hour_folder(path: str, start: dt.datetime) -> str:
    return f"{path}/part_date={start:%Y-%m-%d}/part_hour={start.hour}"


def replace_hour(df: DataFrame, path: str, start: dt.datetime) -> None:
    """Write ``df`` as the whole content of one hour of the table at ``path``.

    An empty ``df`` leaves an empty slice, so stale rows of an earlier run of
    the same hour never survive.
    """
    df.drop(*HOUR_PARTS).write.mode("overwrite").parquet(hour_folder(path, start))


def replace_partitions(df: DataFrame, path: str) -> None:
    """Replace only the hour folders that ``df`` holds rows for.

    An hour's rows go to one file per ``ROWS_PER_FILE``, and the files are spread
    over all tasks, since many small hours cost time by the folder, not by the row.
    A task gets neighbouring hours: it makes few folders for their dates, and whole
    folders can be put in place.
    """
    files = F.ceil(F.count("*") / ROWS_PER_FILE).alias("_files")
    sized = df.join(F.broadcast(df.groupBy(*HOUR_PARTS).agg(files)), HOUR_PARTS)
    file = F.when(F.col("_files") > 1, F.pmod(F.xxhash64(*df.columns), F.col("_files"))).otherwise(0)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        sized.repartitionByRange(tasks, *HOUR_PARTS, file)
        .select(*df.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**SMALL_FILES)
        .partitionBy(*HOUR_PARTS)
        .parquet(path)
    )


def read_hour_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


def _null_safe_keys(left: str, right: str, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def _facts_file(spark: SparkSession, path: str):
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{FACTS}")
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), file


def _table_facts(spark: SparkSession, path: str) -> dict | None:
    """What ``merge_by_key`` keeps about a table; None before its first write."""
    fs, file = _facts_file(spark, path)
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return json.loads(stream.readUTF())
    finally:
        stream.close()


def _keep_table_facts(spark: SparkSession, path: str, facts: dict) -> None:
    fs, file = _facts_file(spark, path)
    stream = fs.create(file, True)
    try:
        stream.writeUTF(json.dumps(facts))
    finally:
        stream.close()


def merge_by_key(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: list[str],
    buckets: int = 64,
) -> None:
    """Upsert ``df`` into the table at ``path``: rows with a new key are added,
    rows whose key is already stored replace the stored row.

    ``df`` must hold at most one row per key. Only the hash buckets of the
    key that receive rows are read and rewritten; the merged buckets are
    checkpointed first so the write never reads the files it replaces. The
    schema and the number of buckets are kept with the table: a stored table
    keeps its own number, and one without rows can be read.
    """
    kept = _table_facts(spark, path)
    buckets = kept["buckets"] if kept else buckets
    incoming = df.withColumn(
        BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    )
    if kept:
        incoming = incoming.checkpoint()
        stored = spark.read.schema(StructType.fromJson(kept["schema"])).parquet(path)
        touched = incoming.select(BUCKET).distinct()
        stored = stored.join(touched, BUCKET, "left_semi")
        new_keys = incoming.select(*keys).alias("n")
        kept = stored.alias("s").join(
            new_keys, _null_safe_keys("s", "n", keys), "left_anti"
        )
        merged = kept.unionByName(incoming).checkpoint()
    else:
        merged = incoming
    if not kept:
        _keep_table_facts(spark, path, {"buckets": buckets, "schema": incoming.schema.jsonValue()})
    (
        merged.hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**SMALL_FILES)
        .partitionBy(BUCKET)
        .parquet(path)
    )


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromJson(_table_facts(spark, path)["schema"])
    return spark.read.schema(schema).parquet(path).drop(BUCKET)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
