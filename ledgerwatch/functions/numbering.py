"""Number all rows of a table 1..N in a sort order, without a single-task window.

An unpartitioned ``row_number()`` window moves every row into one task. Here
the rows are range-partitioned by the order and sorted within partitions;
``monotonically_increasing_id`` then holds (partition index, position in
partition), and a small table of per-partition sizes — one row per
partition — turns that into a global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.session import enable_checkpoints

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    cols = df.columns
    enable_checkpoints(df.sparkSession)
    # Sizes and positions must come from one copy: range bounds are drawn from a
    # sample, so sorting again may put rows into other partitions.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        *cols,
        F.shiftright("_mid", 33).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_local"),
    ).checkpoint()
    sizes = tagged.groupBy("_pid").agg((F.max("_local") + 1).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: the broadcast side is bounded by the partition count.
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(name), *cols
    )
