"""Typed graph edges from hourly events joined to a lookup table.

Each edge kind is declared by an ``EdgeSpec``: which event table and lookup to
join, on what condition, which columns become ``src``, ``dst`` and
``timestamp``, the three type labels, and the extra columns carried along.
``enrich`` runs any spec; the five built-in kinds are specs like any other,
so a new edge kind is one more ``EdgeSpec`` and nothing else.

The join is an inner equi-join: events without a lookup row vanish and a
lookup key listed twice repeats the event. Lookups grow with the number of
accounts, so no broadcast is forced; adaptive execution broadcasts a lookup
only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.partitions import in_hour, partition_hour

EDGE_HEAD = ["src", "dst", "timestamp", "src_type", "dst_type", "edge_type"]


def e(name: str) -> Column:
    """A column of the event side."""
    return F.col(f"e.`{name}`")


def lk(name: str) -> Column:
    """A column of the lookup side."""
    return F.col(f"l.`{name}`")


@dataclass(frozen=True)
class EdgeSpec:
    """Declarative description of one edge kind.

    ``condition``, ``src``, ``dst``, ``timestamp`` and the extras are built
    from ``e(...)`` (event side) and ``lk(...)`` (lookup side) columns; the
    condition may be any boolean ``Column``. ``shared_key`` names the event and
    lookup column that the condition equates, if both tables may repeat a key
    very often, as they do for the address of a gateway.
    """

    kind: str
    events: str
    lookup: str
    condition: Callable[[], Column]
    src: Callable[[], Column]
    dst: Callable[[], Column]
    timestamp: Callable[[], Column]
    src_type: str
    dst_type: str
    edge_type: str
    extras: list[tuple[str, Callable[[], Column]]] = field(default_factory=list)
    shared_key: tuple[str, str] | None = None

    def columns(self) -> list[Column]:
        head = [
            self.src().cast("string").alias("src"),
            self.dst().cast("string").alias("dst"),
            self.timestamp().alias("timestamp"),
            F.lit(self.src_type).alias("src_type"),
            F.lit(self.dst_type).alias("dst_type"),
            F.lit(self.edge_type).alias("edge_type"),
        ]
        return head + [c().alias(n) for n, c in self.extras]

    @property
    def names(self) -> list[str]:
        return EDGE_HEAD + [n for n, _ in self.extras]


def _event_cols(*names: str) -> list[tuple[str, Callable[[], Column]]]:
    return [(n, (lambda n=n: e(n))) for n in names]


def _lookup_cols(*names: str) -> list[tuple[str, Callable[[], Column]]]:
    return [(n, (lambda n=n: lk(n))) for n in names]


TRANSFER = EdgeSpec(
    kind="transfer",
    events="transfer_events",
    lookup="account_info",
    condition=lambda: e("source_account") == lk("source_account_event"),
    src=lambda: e("source_account"),
    dst=lambda: e("destination_account"),
    timestamp=lambda: e("transaction_timestamp"),
    src_type="ACCOUNT",
    dst_type="ACCOUNT",
    edge_type="TRANSFER",
    extras=_event_cols(
        "source_account",
        "number_of_transfer",
        "destination_account",
        "transaction_timestamp",
        "transaction_amount",
        "transaction_type",
        "transaction_status",
        "transaction_description",
        "transaction_fee",
        "transaction_currency",
    ),
)

# The card edge points from the account to the card, the opposite way to the
# other USED_BY kinds, and takes the card number from the lookup.
CARD = EdgeSpec(
    kind="card",
    events="card_events",
    lookup="card_info",
    condition=lambda: e("account_id") == lk("account_number"),
    src=lambda: e("account_id"),
    dst=lambda: lk("credit_card_number"),
    timestamp=lambda: e("timestamp"),
    src_type="ACCOUNT",
    dst_type="CREDIT_CARD",
    edge_type="USED_BY",
    extras=[
        ("credit_card_number", lambda: lk("credit_card_number")),
        ("credit_limit", lambda: e("credit_limit")),
        ("expiration_date", lambda: e("expiration_date")),
        ("cardholder_name", lambda: e("cardholder_name")),
        ("account_number", lambda: lk("account_number")),
    ],
)

EMAIL = EdgeSpec(
    kind="email",
    events="email_events",
    lookup="email_info",
    condition=lambda: e("email") == lk("org_email"),
    src=lambda: e("email"),
    dst=lambda: e("pp_account"),
    timestamp=lambda: e("timestamp"),
    src_type="EMAIL",
    dst_type="ACCOUNT",
    edge_type="USED_BY",
    extras=_lookup_cols(
        "email_created_timestmap", "email_last_used", "backup_email", "email_owner_name"
    ),
)

IP = EdgeSpec(
    kind="ip",
    events="ip_events",
    lookup="ip_info",
    condition=lambda: e("IP") == lk("IP_event"),
    src=lambda: e("IP"),
    dst=lambda: lk("account_ID"),
    timestamp=lambda: e("IP_created_timestamp"),
    src_type="IP",
    dst_type="ACCOUNT",
    edge_type="USED_BY",
    extras=[("IP_event", lambda: lk("IP_event"))]
    + _event_cols("IP_created_timestamp", "IP_last_used", "IP_owner_name", "IP_location"),
    shared_key=("IP", "IP_event"),
)

# The phone edge is timed by the lookup's creation time, not the event time.
PHONE = EdgeSpec(
    kind="phone",
    events="phone_events",
    lookup="phone_info",
    condition=lambda: e("phone_number") == lk("phone"),
    src=lambda: e("phone_number"),
    dst=lambda: e("account_id"),
    timestamp=lambda: lk("phone_created_timestamp"),
    src_type="PHONE",
    dst_type="ACCOUNT",
    edge_type="USED_BY",
    extras=[("phone_created_timestamp", lambda: lk("phone_created_timestamp"))]
    + _event_cols(
        "account_id", "phone_number", "phone_type", "phone_last_used", "phone_owner_name"
    ),
)

EDGE_SPECS: dict[str, EdgeSpec] = {s.kind: s for s in (TRANSFER, CARD, EMAIL, IP, PHONE)}


#: A shared key's events and lookup rows meet in blocks of so many of each.
BLOCK_ROWS = 1_000


def in_blocks(spec: EdgeSpec, events: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``block`` to join on besides ``spec.shared_key``.

    A key with many rows on both sides makes their product of edges, far more than
    one task should. Its events and lookup rows are cut into groups of about
    ``BLOCK_ROWS``, and each pair of groups is a block, so that every event still
    meets every lookup row once. Other keys have one block.
    """
    event_key, lookup_key = spec.shared_key
    groups = [
        df.groupBy(F.col(key).alias("shared")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
        for df, key, name in ((events, event_key, "event_groups"), (lookup, lookup_key, "lookup_groups"))
    ]
    # So few keys are this frequent on both sides that they fit into every task.
    busy = F.broadcast(groups[0].join(groups[1], "shared").where("event_groups * lookup_groups > 1"))

    def placed(df: DataFrame, key: str, block: Column) -> DataFrame:
        found = df.join(busy, df[key] == busy["shared"], "left").withColumn("_row", F.monotonically_increasing_id())
        blocks = F.when(F.col("shared").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(block)
        return found.select(*[df[c] for c in df.columns], F.explode(blocks).alias("block"))

    own_event = F.pmod("_row", F.col("event_groups")) * F.col("lookup_groups")
    own_lookup = F.pmod("_row", F.col("lookup_groups"))
    events = placed(events, event_key, F.transform(F.sequence(F.lit(0), F.col("lookup_groups") - 1), lambda i: own_event + i))
    lookup = placed(
        lookup, lookup_key,
        F.transform(F.sequence(F.lit(0), F.col("event_groups") - 1), lambda i: i * F.col("lookup_groups") + own_lookup),
    )
    # With a number given, small inputs that make many edges stay spread over the tasks,
    # whichever side the join sends to the other.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(tasks, event_key, "block"), lookup.repartition(tasks, lookup_key, "block")


def enrich(spec: EdgeSpec, events: DataFrame, lookup: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Join events to the lookup and project the edge columns.

    ``keep`` names event-side columns (such as ``hour_start``) to carry
    after the edge columns.
    """
    joined = events.alias("e").join(lookup.alias("l"), spec.condition(), "inner")
    return joined.select(*spec.columns(), *[e(k).alias(k) for k in keep])


def enrich_hours(spec: EdgeSpec, events: DataFrame, lookup: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``enrich`` for events of many hours, where one key may make very many edges."""
    if spec.shared_key is None:
        return enrich(spec, events, lookup, keep)
    events, lookup = in_blocks(spec, events, lookup)
    blocked = replace(spec, condition=lambda: spec.condition() & (e("block") == lk("block")))
    return enrich(blocked, events, lookup, keep)


def enrich_hour(
    spec: EdgeSpec, events: DataFrame, lookup: DataFrame, hour: dt.datetime | str
) -> DataFrame:
    """Edges of one hour, chosen by the partition parts (not the event time)."""
    return enrich(spec, events.where(in_hour(hour)), lookup)


def enrich_all_hours(spec: EdgeSpec, events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Edges of every valid hour at once, with their ``hour_start``.

    Equal to the union of ``enrich_hour`` over every hour whose partition
    parts parse, in one join instead of one job per hour.
    """
    hourly = events.withColumn("hour_start", partition_hour()).where(
        F.col("hour_start").isNotNull()
    )
    return enrich_hours(spec, hourly, lookup, keep=["hour_start"])


def address_edges(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """The IP edges of every valid hour, equal ends once: ``edge_rows`` counts them,
    ``timestamp`` is their earliest time and ``last_timestamp`` their latest.

    Sightings of an address are counted before they meet its accounts, so an address
    that is frequent on both sides makes one row per account.
    """
    seen = events.where(partition_hour().isNotNull()).groupBy("IP").agg(
        F.count("*").alias("edge_rows"),
        F.min("IP_created_timestamp").alias("IP_created_timestamp"),
        F.max("IP_created_timestamp").alias("last_timestamp"),
    )
    return enrich(replace(IP, extras=[]), seen, lookup, keep=["edge_rows", "last_timestamp"])
