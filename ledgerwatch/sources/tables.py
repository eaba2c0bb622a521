"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as Parquet, read with its declared schema.

    A table may be a single file or a folder of files; a folder laid out as
    ``year=/month=/day=/hour=`` is read with those parts as columns, so
    filters on them prune whole folders.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).transfer_events``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def read_serving_table(
    spark: SparkSession, fmt: str, columns: list[str] | None = None, **options: str
) -> DataFrame:
    """A serving table through any Spark data source (Parquet folder, Cassandra,
    JDBC, ...), optionally projected so only the needed columns are read."""
    df = spark.read.format(fmt).options(**options).load()
    return df.select(*columns) if columns else df


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog, by name."""
    return spark.table(name)
