"""Intermediate tables and filters that several steps of a job share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import checkpoint_root

#: Size of a row filter: 8 MB, however many rows there are.
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15


def _write(df: DataFrame) -> tuple[str, DataFrame]:
    path = f"{checkpoint_root(df.sparkSession)}/ledgerwatch/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path, df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back,
    so later steps neither compute it again nor depend on the executors that did."""
    return _write(df)[1]


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``stored`` for tables that are needed within the block only. Their folders are
    deleted at its end, so what is used later must be stored, not just planned, before."""
    made = []

    def store(df: DataFrame) -> DataFrame:
        path, table = _write(df)
        made.append(path)
        return table

    try:
        yield store
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever characters their names hold."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def plain_names(names: list[str]) -> list[str]:
    """Names that Python functions can take in place of any others; ``text`` stays."""
    return [name if name == "text" else f"c{i}" for i, name in enumerate(names)]


def row_ref() -> Column:
    """A number that stands for a document: equal only for equal ids and texts."""
    return F.xxhash64("doc_id", "text")


class RefFilter:
    """Tells which rows cannot be among some references, so that only the others
    are shuffled to be joined with them. Its size is fixed: with very many
    references it lets more rows through, and never drops one that is needed."""

    def __init__(self, refs: DataFrame):
        bit = F.pmod("ref", F.lit(FILTER_BITS))
        maps = (
            refs.select(bit.alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
            .collect()
        )
        filled = np.zeros((FILTER_BITS // BITMAP_BITS + 2, BITMAP_BITS // 8), np.uint8)
        for row in maps:
            filled[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
        self.bits = refs.sparkSession.sparkContext.broadcast(filled)

    def may_hold(self, ref: Column) -> Column:
        bits = self.bits

        @F.pandas_udf("boolean")
        def look(bucket: pd.Series, position: pd.Series) -> pd.Series:
            return pd.Series((bits.value[bucket, position // 8] >> (position % 8) & 1).astype(bool))

        bit = F.pmod(ref, F.lit(FILTER_BITS))
        return look(F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit))
