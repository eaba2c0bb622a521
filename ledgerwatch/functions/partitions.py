"""Hour partitions: parse the text parts ``year, month, day, hour``.

Hourly event tables carry the hour a row arrived in as four strings. They are
usually zero-padded, sometimes not, and sometimes junk ("1t", "", "24"). A part
is read as a base-10 integer after trimming spaces; anything else, or parts
that do not form a real UTC date and hour, give no hour at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.schemas import PARTITION_PARTS


def part_int(name: str) -> Column:
    """A partition part as an integer, or null when it is not one."""
    text = F.trim(F.col(name))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def partition_hour() -> Column:
    """The UTC hour named by the partition parts, or null when invalid."""
    y, m, d, h = (part_int(p) for p in PARTITION_PARTS)
    return F.when(
        h.between(0, 23) & y.between(1, 9999),
        F.try_make_timestamp(y, m, d, h, F.lit(0), F.lit(0)),
    )


def hour_start(hour: dt.datetime | str) -> dt.datetime:
    """The hour containing ``hour`` (a UTC datetime or ISO text), as naive UTC."""
    if isinstance(hour, str):
        hour = dt.datetime.fromisoformat(hour)
    if hour.tzinfo is not None:
        hour = hour.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return hour.replace(minute=0, second=0, microsecond=0)


def in_hour(hour: dt.datetime | str) -> Column:
    """Rows whose partition parts name the hour containing ``hour``."""
    start = hour_start(hour)
    return (
        (part_int("year") == start.year)
        & (part_int("month") == start.month)
        & (part_int("day") == start.day)
        & (part_int("hour") == start.hour)
    )


def with_partition_hour(df, name: str = "hour_start"):
    return df.withColumn(name, partition_hour())


def sql_part_int(column: str) -> str:
    """SQL text of ``part_int`` for engines other than Spark (equivalent SQL)."""
    return (
        f"(CASE WHEN regexp_full_match(trim({column}), '[+-]?[0-9]{{1,9}}') "
        f"THEN TRY_CAST(trim({column}) AS INTEGER) END)"
    )


def sql_in_hour(hour: dt.datetime | str) -> str:
    """SQL text of ``in_hour`` for equivalent SQL."""
    start = hour_start(hour)
    values = [start.year, start.month, start.day, start.hour]
    return " AND ".join(f"{sql_part_int(p)} = {v}" for p, v in zip(PARTITION_PARTS, values))


def sql_partition_hour() -> str:
    """SQL text of ``partition_hour`` (a timestamp, or null when invalid)."""
    y, m, d, h = (sql_part_int(p) for p in PARTITION_PARTS)
    return (
        f"(CASE WHEN {h} BETWEEN 0 AND 23 AND {y} BETWEEN 1 AND 9999 THEN "
        f"try_strptime(printf('%04d-%02d-%02d %02d', {y}, {m}, {d}, {h}), '%Y-%m-%d %H') END)"
    )
