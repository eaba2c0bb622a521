"""Events that enrichment drops because no lookup row matches their key.

An inner join loses such events silently. Here they are kept with the reason, and with
the lookup key that would match if both were written alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.partitions import partition_hour, sql_partition_hour
from ledgerwatch.operators.edges import EDGE_SPECS

# Key column of the events and of the lookup, by edge kind.
KEYS = {
    "transfer": ("source_account", "source_account_event"),
    "card": ("account_id", "account_number"),
    "email": ("email", "org_email"),
    "ip": ("IP", "IP_event"),
    "phone": ("phone_number", "phone"),
}
NO_KEY, SAVABLE, LOST = "no_key", "savable", "lost"


def clean_key(key: str, kind: str) -> Column:
    """A key without differences of spelling: outer white space and case, or all but the
    digits of a phone number, whose country code 1 is dropped."""
    if kind != "phone":
        return F.lower(F.regexp_replace(key, r"^\s+|\s+$", ""))
    return F.regexp_replace(F.regexp_replace(key, "[^0-9]", ""), "^1([0-9]{10})$", "$1")


def unmatched_events(kind: str, events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Events of valid hours without a lookup row, with the ``reason`` (``no_key``,
    ``savable`` or ``lost``) and, if savable, the ``lookup_key`` they seem to mean.

    Distinct keys are judged first, so a frequent key is compared once.
    """
    event_key, lookup_key = KEYS[kind]
    valid = events.where(partition_hour().isNotNull())
    known = lookup.select(F.col(lookup_key).alias("lookup_key")).where("lookup_key is not null").distinct()
    keys = valid.select(F.col(event_key).alias("key")).where("key is not null").distinct()
    spelled = known.groupBy(clean_key("lookup_key", kind).alias("clean")).agg(F.min("lookup_key").alias("lookup_key"))
    judged = (
        keys.join(known, F.col("key") == F.col("lookup_key"), "left_anti")
        .withColumn("clean", clean_key("key", kind))
        .join(spelled.where("clean != ''"), "clean", "left")
        .select("key", F.when(F.col("lookup_key").isNull(), LOST).otherwise(SAVABLE).alias("reason"), "lookup_key")
    )
    without = valid.where(F.col(event_key).isNull()).select("*", F.lit(NO_KEY).alias("reason"), F.lit(None).cast("string").alias("lookup_key"))
    return valid.join(judged, F.col(event_key) == F.col("key")).drop("key").unionByName(without)


def loss_summary(kind: str, events: DataFrame, unmatched: DataFrame) -> DataFrame:
    """One row for an edge kind: its events of valid hours by what became of them."""
    rows = events.where(partition_hour().isNotNull()).select(F.lit("event").alias("reason"))
    counts = rows.unionByName(unmatched.select("reason")).agg(
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in ("event", NO_KEY, SAVABLE, LOST)]
    )
    matched = F.col("n_event") - F.col("n_no_key") - F.col("n_savable") - F.col("n_lost")
    return counts.select(
        F.lit(kind).alias("edge_kind"), F.col("n_event").alias("n_events"), "n_no_key", matched.alias("n_matched"), "n_savable", "n_lost"
    )


def _clean_sql(column: str, kind: str) -> str:
    if kind != "phone":
        return rf"lower(regexp_replace({column}, '^\s+|\s+$', '', 'g'))"
    return rf"regexp_replace(regexp_replace({column}, '[^0-9]', '', 'g'), '^1([0-9]{{10}})$', '\1')"


def _loss_sql(kind: str) -> str:
    spec, (event_key, lookup_key) = EDGE_SPECS[kind], KEYS[kind]
    clean = _clean_sql("k", kind)
    return f"""
SELECT '{kind}' AS edge_kind, count(*) AS n_events,
       count(*) FILTER (WHERE k IS NULL) AS n_no_key,
       count(*) FILTER (WHERE exact) AS n_matched,
       count(*) FILTER (WHERE NOT exact AND alike) AS n_savable,
       count(*) FILTER (WHERE NOT exact AND NOT alike) AS n_lost
FROM (SELECT k, k IN (SELECT {lookup_key} FROM {spec.lookup} WHERE {lookup_key} IS NOT NULL) AS exact,
             {clean} <> '' AND {clean} IN (SELECT {_clean_sql(lookup_key, kind)} FROM {spec.lookup} WHERE {lookup_key} IS NOT NULL) AS alike
      FROM (SELECT {event_key} AS k FROM {spec.events} WHERE {sql_partition_hour()} IS NOT NULL))"""


ENRICHMENT_LOSS_SQL = "\nUNION ALL\n".join(_loss_sql(kind) for kind in KEYS)
