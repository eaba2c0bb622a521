"""Data-quality checks of the raw tables: bad partitions, lateness, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.partitions import partition_hour
from ledgerwatch.schemas import PARTITION_PARTS

# The event-time column of each hourly table.
EVENT_TIME = {
    "transfer_events": "transaction_timestamp",
    "card_events": "timestamp",
    "email_events": "timestamp",
    "ip_events": "IP_created_timestamp",
    "phone_events": "timestamp",
}


def invalid_partition_rows(table: DataFrame) -> DataFrame:
    """Rows whose partition parts do not name a real UTC hour."""
    return table.where(partition_hour().isNull())


def invalid_partition_summary(name: str, table: DataFrame) -> DataFrame:
    """One row per bad (year, month, day, hour) combination with its row count."""
    return (
        invalid_partition_rows(table)
        .groupBy(*PARTITION_PARTS)
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit(name).alias("table_name"), *PARTITION_PARTS, "n_rows")
    )


def late_arrivals(name: str, table: DataFrame) -> DataFrame:
    """Rows per whole hours between the event hour and the partition hour."""
    ts = F.col(EVENT_TIME[name])
    hour = partition_hour()
    lateness = (F.unix_seconds(hour) - F.unix_seconds(F.date_trunc("hour", ts))) / 3600
    return (
        table.where(hour.isNotNull() & ts.isNotNull())
        .groupBy(lateness.cast("bigint").alias("lateness_hours"))
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "lateness_hours", "n_rows")
    )


# Transfer columns that may legitimately change between deliveries.
VOLATILE_TRANSFER_COLUMNS = PARTITION_PARTS + ["transaction_status"]


def repeated_rows(name: str, table: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal) and exact repeats of one table; for
    transfers also the numbers whose versions conflict."""
    counted = table.groupBy(*table.columns).agg(F.count("*").alias("c"))
    if name == "transfer_events":
        stable = [c for c in table.columns if c not in VOLATILE_TRANSFER_COLUMNS and c != "number_of_transfer"]
        per_number = counted.groupBy("number_of_transfer").agg(
            F.sum("c").alias("c"),
            F.count("*").alias("d"),
            F.count_distinct(F.struct(*stable)).alias("k"),
        )
        totals = per_number.agg(
            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("n_distinct"),
            F.count_if(F.col("k") > 1).alias("n_conflicting_keys"),
        )
    else:
        totals = counted.agg(
            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count("*").alias("n_distinct"),
        ).withColumn("n_conflicting_keys", F.lit(None).cast("bigint"))
    return totals.select(
        F.lit(name).alias("table_name"),
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
        "n_conflicting_keys",
    )
