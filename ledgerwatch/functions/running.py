"""Running totals over long histories, without ordering a whole history in one task.

Many questions about a transfer ask what its account had done *before* it: how
many transfers, how much money, when last. A window ordered by time answers
them, but puts every row of one account into one task, and a single payout
account may hold a third of all rows.

``running_totals`` cuts each key's history into time buckets. The totals of
earlier buckets are summed from one small row per key and bucket, and enter the
next bucket as an opening balance, so one task orders one bucket of one key and
nothing is joined back. Frames are cumulative, which Spark evaluates in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
#: Earlier than any timestamp: for facts that hold for a key from the start.
ALWAYS = -(1 << 60)


def running_totals(
    events: DataFrame,
    key: str,
    at: str,
    sums: list[str],
    latest: list[str] = (),
    asks: str = "asks",
    width: int = HOUR_US,
) -> DataFrame:
    """The rows of ``events`` that ask, with totals over earlier rows of their ``key``.

    A row is earlier when its ``at`` (a whole number, such as epoch microseconds)
    is strictly smaller; rows of one instant do not see each other. Columns in
    ``sums`` are added up (nulls count nothing; 0 without earlier rows), those in
    ``latest`` give their greatest earlier value (null without one). Both are
    replaced by their totals. Rows whose boolean ``asks`` is not true only
    contribute and are not returned. ``width`` is the length of a bucket in units
    of ``at``; rows with a null ``key`` or ``at`` must be left out before.
    """
    bucket = "_bucket"
    placed = events.withColumn(bucket, F.col(at) - F.pmod(F.col(at), F.lit(width)))
    totals = {c: F.sum(c) for c in sums} | {c: F.max(c) for c in latest}
    per_bucket = placed.groupBy(key, bucket).agg(
        *[total.alias(c) for c, total in totals.items()], F.bool_or(asks).alias(asks)
    )
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    opening = per_bucket.select(
        key,
        bucket,
        (F.col(bucket) - 1).alias(at),
        asks,
        *[total.over(before).alias(c) for c, total in totals.items()],
    ).where(asks).withColumn(asks, F.lit(False))
    earlier = Window.partitionBy(key, bucket).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    found = placed.unionByName(opening, allowMissingColumns=True).select(
        *[c for c in events.columns if c not in totals],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in sums],
        *[F.max(c).over(earlier).alias(c) for c in latest],
    )
    return found.where(asks).select(*events.columns)
