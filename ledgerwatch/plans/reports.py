"""Report, data-quality and analytics jobs over the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import session
from ledgerwatch.functions import calendar as cal
from ledgerwatch.functions.partitions import sql_partition_hour
from ledgerwatch.operators import analytics, graph, losses, quality, reports
from ledgerwatch.operators.edges import EDGE_SPECS, IP, EdgeSpec, address_edges, e, enrich_all_hours, lk
from ledgerwatch.schemas import HOURLY_TABLES
from ledgerwatch.sources.tables import read_table

# Defaults of the dated reports when no date is given.
DEFAULT_AS_OF = "2023-06-14"
DEFAULT_YEAR = 2023
DEFAULT_RANGE = (dt.datetime(2023, 3, 1), dt.datetime(2023, 4, 1))
DEFAULT_TERM = "linux"
DEFAULT_RECENT_AS_OF = dt.datetime(2023, 6, 14, 12, 0, 0)

QUALITY_TABLES = HOURLY_TABLES[:1] + [
    "account_info", "card_events", "card_info", "email_events", "email_info",
    "ip_events", "ip_info", "phone_events", "phone_info", "malicious_accounts",
]


def _blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_dir, "malicious_accounts")


def _transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_dir, "transfer_events")


def blocked_per_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.blocked_per_day(spark, _blocklist(spark, tables_dir), as_of)


def blocked_per_week(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.blocked_per_week(spark, _blocklist(spark, tables_dir), as_of)


def blocked_per_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.blocked_per_month(spark, _blocklist(spark, tables_dir), year)


def first_buckets(
    spark: SparkSession, tables_dir: str, report: str = "week", as_of=DEFAULT_AS_OF,
    year: int = DEFAULT_YEAR, n: int | None = None,
) -> DataFrame:
    """The first buckets of the weekly (default 4) or monthly (default 12) report."""
    if report == "week":
        return reports.first_buckets(blocked_per_week(spark, tables_dir, as_of), "week_start", n or 4)
    return reports.first_buckets(blocked_per_month(spark, tables_dir, year), "month_start", n or 12)


def blocklist_in_range(spark: SparkSession, tables_dir: str, lo=DEFAULT_RANGE[0], hi=DEFAULT_RANGE[1]) -> DataFrame:
    return reports.blocklist_in_range(_blocklist(spark, tables_dir), lo, hi)


def search_blocklist(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return reports.search_blocklist(_blocklist(spark, tables_dir), term)


def recent_activity_flags(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RECENT_AS_OF) -> DataFrame:
    return reports.recent_activity_flags(_blocklist(spark, tables_dir), as_of)


def latest_blocked_ranked(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return reports.latest_blocked_ranked(_blocklist(spark, tables_dir), k)


def blocklist_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.blocklist_row_numbers(_blocklist(spark, tables_dir))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_partition_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows with invalid partition parts to a quarantine table per
    source table; return the bad combinations with their row counts."""
    session.prepare(spark)
    root = out_dir or session.job_dir(spark, tables_dir, "quality")
    summaries = []
    for name in HOURLY_TABLES:
        table = read_table(spark, tables_dir, name)
        quality.invalid_partition_rows(table).write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
        summaries.append(quality.invalid_partition_summary(name, spark.read.parquet(f"{root}/quarantine/{name}")))
    return _union(summaries)


def enrichment_loss_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the events that enrichment drops to a repair table per edge kind; return how
    many there are, and how many of them cleaned keys would save."""
    session.prepare(spark)
    root = out_dir or session.job_dir(spark, tables_dir, "losses")
    summaries = []
    for kind in losses.KEYS:
        spec = EDGE_SPECS[kind]
        given = read_table(spark, tables_dir, spec.events)
        unmatched = losses.unmatched_events(kind, given, read_table(spark, tables_dir, spec.lookup))
        unmatched.write.mode("overwrite").parquet(f"{root}/{kind}")
        summaries.append(losses.loss_summary(kind, given, spark.read.schema(unmatched.schema).parquet(f"{root}/{kind}")))
    return _union(summaries)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return _union([quality.late_arrivals(n, read_table(spark, tables_dir, n)) for n in HOURLY_TABLES])


def repeated_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return _union([quality.repeated_rows(n, read_table(spark, tables_dir, n)) for n in QUALITY_TABLES])


def transfer_pair_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.transfer_pair_totals(_transfers(spark, tables_dir))


def transfer_flow_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.transfer_flow_by_day(_transfers(spark, tables_dir))


def top_receivers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return analytics.top_receivers(_transfers(spark, tables_dir), k)


def approx_accounts_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_accounts_per_ip(_transfers(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_amount_quantiles(_transfers(spark, tables_dir))


def approx_distinct_senders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_senders_per_day(_transfers(spark, tables_dir))


def all_edges(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """The five edge kinds over every valid hour, straight from the events, with
    equal IP edges counted instead of repeated."""
    session.prepare(spark)
    edges = []
    for s in EDGE_SPECS.values():
        events, lookup = read_table(spark, tables_dir, s.events), read_table(spark, tables_dir, s.lookup)
        edges.append(address_edges(events, lookup) if s is IP else enrich_all_hours(s, events, lookup))
    return edges


def vertex_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertex_table(all_edges(spark, tables_dir))


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return graph.identity_links(
        read_table(spark, tables_dir, "ip_info"),
        read_table(spark, tables_dir, "card_info"),
        read_table(spark, tables_dir, "account_info"),
    )


def identifier_sharing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.identifier_sharing(_links(spark, tables_dir))


def identity_components(spark: SparkSession, tables_dir: str, max_share: int = 100) -> DataFrame:
    session.job_dir(spark, tables_dir, "graph")
    return graph.identity_components(_links(spark, tables_dir), max_share)


def blocked_exposure_two_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.blocked_exposure_two_hop(_transfers(spark, tables_dir), _blocklist(spark, tables_dir))


def laundering_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.job_dir(spark, tables_dir, "graph")
    return graph.laundering_chains(_transfers(spark, tables_dir))


def risk_propagation_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.job_dir(spark, tables_dir, "graph")
    return graph.risk_propagation_rank(_transfers(spark, tables_dir), _blocklist(spark, tables_dir))


def custom_edge_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new edge kind declared in a few lines: the address a transfer was
    sent from, linked to the sending account when the login lookup confirms
    that the account used that address."""
    sent_from = EdgeSpec(
        kind="sent_from",
        events="transfer_events",
        lookup="ip_info",
        condition=lambda: (e("ip_sender") == lk("IP_event")) & (e("source_account") == lk("account_ID")),
        src=lambda: e("ip_sender"),
        dst=lambda: e("source_account"),
        timestamp=lambda: e("transaction_timestamp"),
        src_type="IP",
        dst_type="ACCOUNT",
        edge_type="SENT_FROM",
        extras=[
            ("number_of_transfer", lambda: e("number_of_transfer")),
            ("device_type", lambda: lk("Device_Type")),
            ("operating_system", lambda: lk("Operating_System")),
        ],
    )
    session.prepare(spark)
    return enrich_all_hours(
        sent_from, read_table(spark, tables_dir, "transfer_events"), read_table(spark, tables_dir, "ip_info")
    )


# Equivalent SQL of the report queries at their default parameters.
_TS = "timezone('UTC', last_activity)"
_WEEK = cal.previous_week(DEFAULT_AS_OF)
_MONTH = cal.previous_month(DEFAULT_AS_OF)


def _bucket_sql(starts: list[dt.date], step: str, lo: dt.date, hi: dt.date, name: str) -> str:
    values = ", ".join(f"(DATE '{d}')" for d in starts)
    return f"""
SELECT b.{name}, (SELECT count(*) FROM malicious_accounts m
                  WHERE {_TS} >= greatest(CAST(b.{name} AS TIMESTAMP), TIMESTAMP '{lo}')
                    AND {_TS} < least(CAST(b.{name} AS TIMESTAMP) + INTERVAL {step}, TIMESTAMP '{hi}')) AS blocked_count
FROM (VALUES {values}) b({name})
"""


BLOCKED_PER_DAY_SQL = _bucket_sql(
    [_WEEK[0] + dt.timedelta(days=i) for i in range(7)], "1 DAY", _WEEK[0], _WEEK[1], "day"
)
BLOCKED_PER_WEEK_SQL = _bucket_sql(cal.weeks_overlapping(*_MONTH), "7 DAY", _MONTH[0], _MONTH[1], "week_start")
BLOCKED_PER_MONTH_SQL = _bucket_sql(
    cal.month_starts(DEFAULT_YEAR), "1 MONTH", dt.date(DEFAULT_YEAR, 1, 1), dt.date(DEFAULT_YEAR + 1, 1, 1), "month_start"
)
FIRST_BUCKETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY week_start) AS INTEGER) AS position, week_start AS bucket_start, blocked_count
FROM ({BLOCKED_PER_WEEK_SQL}) QUALIFY position <= 4
"""
BLOCKLIST_IN_RANGE_SQL = f"""
SELECT * FROM malicious_accounts
WHERE {_TS} >= TIMESTAMP '{DEFAULT_RANGE[0]}' AND {_TS} < TIMESTAMP '{DEFAULT_RANGE[1]}'
"""
SEARCH_BLOCKLIST_SQL = f"""
SELECT * FROM malicious_accounts
WHERE coalesce(contains(lower(sender_ip), '{DEFAULT_TERM}'), false)
   OR coalesce(contains(lower(account_number), '{DEFAULT_TERM}'), false)
   OR coalesce(contains(lower(online_status), '{DEFAULT_TERM}'), false)
   OR coalesce(contains(lower(operating_system), '{DEFAULT_TERM}'), false)
   OR coalesce(contains(strftime({_TS}, '%Y-%m-%d %H:%M:%S'), '{DEFAULT_TERM}'), false)
"""
RECENT_ACTIVITY_FLAGS_SQL = f"""
SELECT *, coalesce({_TS} > TIMESTAMP '{DEFAULT_RECENT_AS_OF - dt.timedelta(days=7)}', false) AS is_recent
FROM malicious_accounts
"""
_RECENT_ORDER = (
    "last_activity DESC NULLS LAST, sender_ip ASC NULLS LAST, account_number ASC NULLS LAST, "
    "online_status ASC NULLS LAST, operating_system ASC NULLS LAST"
)
BLOCKLIST_ROW_NUMBERS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_RECENT_ORDER}) AS position,
       sender_ip, account_number, online_status, operating_system, last_activity
FROM malicious_accounts
"""
LATEST_BLOCKED_RANKED_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, sender_ip, account_number, online_status,
       operating_system, last_activity
FROM ({BLOCKLIST_ROW_NUMBERS_SQL}) WHERE position <= 50
"""

# Equivalent SQL of the data-quality queries.
_BAD = f"{sql_partition_hour()} IS NULL"
INVALID_PARTITION_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, year, month, day, hour, count(*) AS n_rows FROM {t} WHERE {_BAD} GROUP BY ALL"
    for t in HOURLY_TABLES
)
LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       CAST((epoch({sql_partition_hour()}) - epoch(date_trunc('hour', timezone('UTC', {c})))) / 3600 AS BIGINT) AS lateness_hours,
       count(*) AS n_rows
FROM {t} WHERE {sql_partition_hour()} IS NOT NULL AND {c} IS NOT NULL GROUP BY ALL"""
    for t, c in quality.EVENT_TIME.items()
)
_STABLE = [
    "source_account", "destination_account", "transaction_timestamp", "transaction_amount",
    "transaction_type", "transaction_description", "transaction_fee", "transaction_currency",
    "email", "ip_sender", "ip_receiver",
]
REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeats,
       {"(SELECT count(*) FROM (SELECT number_of_transfer FROM transfer_events GROUP BY 1 HAVING count(DISTINCT {" + ", ".join(f"'{c}': {c}" for c in _STABLE) + "}) > 1))" if t == "transfer_events" else "CAST(NULL AS BIGINT)"} AS n_conflicting_keys"""
    for t in QUALITY_TABLES
)

IDENTIFIER_SHARING_SQL = """
WITH links AS (
  SELECT 'ip' AS kind, IP_event AS identifier, account_ID AS account FROM ip_info
  UNION SELECT 'card', replace(credit_card_number, ' ', ''), account_number FROM card_info
  UNION SELECT 'email', lower(trim(profile_email)), source_account_event FROM account_info
  UNION SELECT 'phone', profile_phone, source_account_event FROM account_info
)
SELECT kind, identifier, count(DISTINCT account) AS n_accounts FROM links
WHERE identifier IS NOT NULL AND account IS NOT NULL
GROUP BY kind, identifier HAVING count(DISTINCT account) >= 2
"""
