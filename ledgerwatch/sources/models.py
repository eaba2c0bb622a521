"""Versions of trained models, kept in a folder that every executor reaches.

Each version has its own folder; a row in the table of versions, written after it, makes
it count. A run that stops half-way leaves a folder without a row, which nothing reads.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.sources import sinks

VERSIONS = "version int, folder string, promoted boolean, area_under_roc double, current_area_under_roc double"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version stored so far, with what decided whether it came into use."""
    path = f"{root}/versions"
    return spark.read.schema(VERSIONS).parquet(path) if sinks.table_exists(spark, path) else spark.createDataFrame([], VERSIONS)


def current_model(spark: SparkSession, root: str) -> PipelineModel | None:
    """The newest version in use, or None before the first one."""
    used = versions(spark, root).where("promoted").orderBy(F.desc("version")).first()
    return None if used is None else PipelineModel.load(f"{root}/{used['folder']}")


def add_version(
    spark: SparkSession, root: str, model: PipelineModel, promoted: bool = True,
    area: float | None = None, current_area: float | None = None,
) -> None:
    """Store ``model`` as the next version; it comes into use if ``promoted``."""
    last = versions(spark, root).agg(F.max("version")).first()[0] or 0
    folder = f"model-{uuid.uuid4().hex}"
    model.save(f"{root}/{folder}")
    row = spark.createDataFrame([(last + 1, folder, promoted, area, current_area)], VERSIONS)
    sinks.append_rows(row.coalesce(1), f"{root}/versions")
