"""How far distributions of model features move from one month to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.features import TRANSFER_FEATURES_SQL

#: Each distribution is ordered in about so many parts of equal size.
PARTS = 100


def value_counts(rows: DataFrame, at: str, features: dict[str, Column]) -> DataFrame:
    """How often each value of the named ``features`` occurs per calendar month of ``at``:
    ``feature``, ``month``, ``value`` (a double, or null) and ``n``."""
    named = F.array(*[F.struct(F.lit(name).alias("feature"), c.cast("double").alias("value")) for name, c in features.items()])
    months = rows.select(F.trunc(at, "month").alias("month"), F.explode(named).alias("one"))
    return months.groupBy("one.feature", "month", "one.value").agg(F.count("*").alias("n"))


def monthly_drift(counts: DataFrame) -> DataFrame:
    """The largest difference between a month's shares of values up to any number and those
    of the month before (Kolmogorov and Smirnov's distance), for ``counts`` of ``value_counts``.

    One row per ``feature`` and ``month`` if the preceding month has rows too, with
    ``n_values`` and ``n_previous``, the values that are not null, and ``drift``, which is
    null if one month has none. No task orders a whole month: values are cut into parts at
    quantiles, and totals of the parts before are added. Where the cuts lie changes no result.
    """
    months = counts.groupBy("feature", "month").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_values"))
    before = months.select("feature", F.add_months("month", 1).alias("month"), F.col("n_values").alias("n_previous"))
    # Joined by feature, all values of one would meet in one task. The tables joined to them have at
    # most a row per feature, month and part, so every task gets them whole.
    compared = months.join(before, ["feature", "month"])

    known = counts.where("value is not null")
    cuts = known.groupBy("feature").agg(F.percentile_approx("value", [i / PARTS for i in range(1, PARTS)]).alias("cuts"))
    part = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    both = F.array(
        F.struct("month", F.col("n").alias("now"), F.lit(0).cast("long").alias("then")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("now"), F.col("n").alias("then")),
    )
    values = (
        known.join(F.broadcast(cuts), "feature").select("feature", part.alias("part"), "value", F.explode(both).alias("one"))
        .groupBy("feature", "one.month", "part", "value").agg(F.sum("one.now").alias("now"), F.sum("one.then").alias("then"))
    )
    earlier = Window.partitionBy("feature", "month").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        values.groupBy("feature", "month", "part").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
        .select("feature", "month", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("now", "then")])
    )
    up_to = Window.partitionBy("feature", "month", "part").orderBy("value")
    shares = (
        values.withColumns({c: F.sum(c).over(up_to) for c in ("now", "then")})
        .join(F.broadcast(parts), ["feature", "month", "part"])
        .join(F.broadcast(compared.where("n_values > 0 and n_previous > 0")), ["feature", "month"])
    )
    apart = F.abs((F.col("now") + F.col("now_before")) / F.col("n_values") - (F.col("then") + F.col("then_before")) / F.col("n_previous"))
    drift = shares.groupBy("feature", "month").agg(F.max(apart).alias("drift"))
    return compared.join(drift, ["feature", "month"], "left").select("feature", "month", "n_values", "n_previous", "drift")


FEATURE_DRIFT_SQL = f"""
WITH known AS ({TRANSFER_FEATURES_SQL}),
vals AS (
  UNPIVOT (
    SELECT date_trunc('month', transaction_timestamp)::DATE AS month,
      coalesce(transaction_amount::DOUBLE, 'nan') AS transaction_amount, sent_before::DOUBLE AS sent_before,
      sent_last_day::DOUBLE AS sent_last_day, receivers_before::DOUBLE AS receivers_before,
      coalesce(round(seconds_since_last, 6), 'nan') AS seconds_since_last,
      coalesce(round(amount_ratio, 9), 'nan') AS amount_ratio,
      new_receiver::INT::DOUBLE AS new_receiver, senders_before::DOUBLE AS senders_before,
      coalesce(over_limit::INT::DOUBLE, 'nan') AS over_limit
    FROM known
  ) ON COLUMNS(* EXCLUDE month) INTO NAME feature VALUE value
),
months AS (SELECT feature, month, count(*) FILTER (NOT isnan(value)) AS n_values FROM vals GROUP BY ALL),
pairs AS (
  SELECT m.feature, m.month, m.n_values, p.n_values AS n_previous
  FROM months m JOIN months p ON p.feature = m.feature AND p.month + INTERVAL 1 MONTH = m.month
),
steps AS (
  SELECT p.feature, p.month, v.value, n_values, n_previous,
    count(*) FILTER (v.month = p.month) AS now, count(*) FILTER (v.month < p.month) AS before
  FROM pairs p JOIN vals v ON v.feature = p.feature AND v.month IN (p.month, p.month - INTERVAL 1 MONTH)
  WHERE NOT isnan(v.value) AND n_values > 0 AND n_previous > 0 GROUP BY ALL
),
shares AS (
  SELECT feature, month, abs(sum(now) OVER w / n_values - sum(before) OVER w / n_previous) AS apart
  FROM steps WINDOW w AS (PARTITION BY feature, month ORDER BY value)
)
SELECT p.feature, p.month, p.n_values, p.n_previous, max(apart) AS drift
FROM pairs p LEFT JOIN shares s ON s.feature = p.feature AND s.month = p.month GROUP BY ALL
"""
