"""Events of the events topic: classify, quarantine, land and extract.

Records arrive as bytes holding JSON objects told apart by ``event_type``.
The value is decoded and parsed once into a VARIANT column, and every later
step reads fields from it by path, so no record is parsed twice.

A record is accepted when its normalised type (lower case, ASCII spaces
removed) names one of the known event kinds; otherwise it gets a reason and
goes to quarantine instead of stopping the job.

Relationship extraction is driven by ``EventSpec`` declarations: for each
event kind, the ordered list of two-field messages it emits. Adding an event
type is adding a spec; extraction is one ``posexplode`` over all specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import json as js

EVENTS_TOPIC = "fraud.events"
RECORD_KEY = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class Message:
    """One two-field relationship message: ``relation`` and its two keys,
    each with the JSON path it is read from."""

    relation: str
    first: tuple[str, str]
    second: tuple[str, str]


@dataclass(frozen=True)
class EventSpec:
    """An event kind (its normalised type) and the messages it emits, in order."""

    kind: str
    messages: tuple[Message, ...]


def _m(relation: str, first: str, second: str, second_path: str | None = None) -> Message:
    return Message(relation, (first, first), (second, second_path or second))


# Known event kinds and the relationship messages each emits, in order.
TRANSACTION = EventSpec(
    "transaction",
    (
        _m("account_ip", "account", "ip", "ip_sender"),
        _m("account_email", "account", "email"),
        Message("transfer_ip_sender", ("number_of_transfer", "number_of_transfer"), ("ip_sender", "ip_sender")),
        Message("transfer_ip_receiver", ("number_of_transfer", "number_of_transfer"), ("ip_receiver", "ip_receiver")),
        _m("account_region", "account", "region", "props.region"),
    ),
)
EMAIL_UPDATE = EventSpec("emailupdate", (_m("account_email", "account", "email"),))
CARD_UPDATE = EventSpec("creditcardupdate", (_m("account_credit_card", "account", "credit_card"),))
IP_UPDATE = EventSpec("ipaddressupdate", (_m("account_IP", "account", "IP"),))
PHONE_UPDATE = EventSpec("phonenumberupdate", (_m("account_phone", "account", "phone"),))

EVENT_SPECS: tuple[EventSpec, ...] = (TRANSACTION, EMAIL_UPDATE, CARD_UPDATE, IP_UPDATE, PHONE_UPDATE)
UPDATE_RELATIONS = ["account_email", "account_credit_card", "account_IP", "account_phone"]


def normalise_type(t: Column) -> Column:
    """Lower-case the type and remove ASCII spaces; tabs and underscores stay."""
    return F.replace(F.lower(t), F.lit(" "), F.lit(""))


def parsed_events(records: DataFrame, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Records of the events topic with ``v``, the value parsed as a JSON object."""
    return records.where(F.col("topic") == topic).withColumn(
        "v", js.parse_object(js.utf8_text(F.col("value")))
    )


def classify(parsed: DataFrame, specs: tuple[EventSpec, ...] = EVENT_SPECS) -> DataFrame:
    """Add ``event_type`` (raw), ``kind`` (accepted kind or null) and ``reason``."""
    raw_type = js.field_text(F.col("v"), "event_type")
    norm = normalise_type(raw_type)
    kind = F.when(norm.isin(*[s.kind for s in specs]), norm)
    reason = (
        F.when(F.col("v").isNull(), F.lit("malformed_json"))
        .when(raw_type.isNull(), F.lit("missing_type"))
        .when(kind.isNull(), F.lit("unknown_type"))
    )
    return parsed.withColumn("event_type", raw_type).withColumn("kind", kind).withColumn(
        "reason", reason
    )


def classify_events(records: DataFrame, specs: tuple[EventSpec, ...] = EVENT_SPECS) -> DataFrame:
    """One row per events-topic record: its kind, or the reason it is rejected."""
    return classify(parsed_events(records), specs).select(*RECORD_KEY, "kind", "reason")


def rejected_events(records: DataFrame, specs: tuple[EventSpec, ...] = EVENT_SPECS) -> DataFrame:
    """Records that cannot be processed, with the reason and the raw text."""
    c = classify(parsed_events(records), specs)
    return c.where(F.col("reason").isNotNull()).select(
        *RECORD_KEY,
        "reason",
        js.lenient_text(F.col("value")).alias("raw_value"),
        "event_type",
    )


def _message_struct(msg: Message) -> Column:
    v = F.col("v")
    (k1, p1), (k2, p2) = msg.first, msg.second
    value = F.to_json(
        F.struct(js.field(v, p1).alias(k1), js.field(v, p2).alias(k2)),
        {"ignoreNullFields": "false"},
    )
    return F.struct(
        F.lit(msg.relation).alias("relation"),
        js.field_text(v, p1).alias("first"),
        js.field_text(v, p2).alias("second"),
        value.alias("value"),
    )


def relationships(classified: DataFrame, specs: tuple[EventSpec, ...] = EVENT_SPECS) -> DataFrame:
    """Relationship messages of accepted records: one row per message, with
    its position in the record's list; duplicates kept."""
    choose = None
    for spec in specs:
        arr = F.array(*[_message_struct(m) for m in spec.messages])
        cond = F.col("kind") == spec.kind
        choose = F.when(cond, arr) if choose is None else choose.when(cond, arr)
    out = classified.where(F.col("kind").isNotNull()).select(
        *[c for c in classified.columns if c != "v"],
        F.posexplode(choose).alias("position", "m"),
    )
    return out.select(
        "*",
        F.col("m.relation").alias("relation"),
        F.col("m.first").alias("first"),
        F.col("m.second").alias("second"),
        F.col("m.value").alias("value_json"),
    ).drop("m")


MESSAGE_COLUMNS = ["topic", "partition", "offset", "position", "relation", "first", "second", "value"]


def extract_relationships(records: DataFrame, specs: tuple[EventSpec, ...] = EVENT_SPECS) -> DataFrame:
    """Two-field relationship messages: five per transaction, one per update."""
    rel = relationships(classify(parsed_events(records), specs), specs)
    return rel.select(
        *RECORD_KEY,
        F.col("position").cast("int").alias("position"),
        "relation",
        "first",
        "second",
        F.col("value_json").alias("value"),
    )


TRANSACTION_FIELDS = [
    "number_of_transfer", "account", "ip_sender", "ip_receiver", "amount_of_transfer",
    "email", "os", "browser", "region", "event_time", "arrival_time",
]


def transaction_rows(classified: DataFrame) -> DataFrame:
    """Typed transaction fields of every accepted transaction record with an
    integer transfer number (redelivered copies still separate)."""
    v = F.col("v")
    props = js.object_field(v, "props")
    t = classified.where(F.col("kind") == "transaction")
    return t.select(
        *RECORD_KEY,
        js.integer_field(v, "number_of_transfer").alias("number_of_transfer"),
        js.string_field(v, "account").alias("account"),
        js.string_field(v, "ip_sender").alias("ip_sender"),
        js.string_field(v, "ip_receiver").alias("ip_receiver"),
        js.number_field(v, "amount_of_transfer", "decimal(18,2)").alias("amount_of_transfer"),
        js.string_field(v, "email").alias("email"),
        js.field_text(props, "os").alias("os"),
        js.field_text(props, "browser").alias("browser"),
        js.field_text(props, "region").alias("region"),
        F.timestamp_seconds(js.field_as(props, "time", "decimal(20,6)")).alias("event_time"),
        F.col("timestamp").alias("arrival_time"),
    ).where(F.col("number_of_transfer").isNotNull())


def first_delivery(rows: DataFrame) -> DataFrame:
    """One row per transfer number: the delivery with the smallest (partition, offset)."""
    payload = [c for c in TRANSACTION_FIELDS if c != "number_of_transfer"]
    picked = rows.groupBy("number_of_transfer").agg(
        F.min(F.struct("partition", "offset", *payload)).alias("r")
    )
    return picked.select(
        "number_of_transfer",
        *[F.col(f"r.{c}").alias(c) for c in payload],
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
    )


def land_transaction_events(records: DataFrame) -> DataFrame:
    """Transaction events as a typed table, one row per transfer number."""
    rows = transaction_rows(classify(parsed_events(records)))
    return first_delivery(rows).select(*TRANSACTION_FIELDS)


_KINDS_SQL = ", ".join(f"'{s.kind}'" for s in EVENT_SPECS)

# Equivalent SQL of classify_events (DuckDB JSON functions).
CLASSIFY_EVENTS_SQL = f"""
WITH r AS (
  SELECT topic, "partition", "offset", try(decode(value)) AS t
  FROM topic_records WHERE topic = '{EVENTS_TOPIC}'
), p AS (
  SELECT *, CASE WHEN coalesce(try(json_type(t)) = 'OBJECT', false) THEN t END AS j FROM r
), c AS (
  SELECT *, json_extract_string(j, '$.event_type') AS et,
         replace(lower(json_extract_string(j, '$.event_type')), ' ', '') AS norm
  FROM p
)
SELECT topic, "partition", "offset",
       CASE WHEN norm IN ({_KINDS_SQL}) THEN norm END AS kind,
       CASE WHEN j IS NULL THEN 'malformed_json'
            WHEN et IS NULL THEN 'missing_type'
            WHEN norm NOT IN ({_KINDS_SQL}) THEN 'unknown_type' END AS reason
FROM c
"""


def _jpath(path: str) -> str:
    return "$." + path


def _message_sql(spec: EventSpec, position: int, msg: Message) -> str:
    (k1, p1), (k2, p2) = msg.first, msg.second
    return (
        f"SELECT topic, \"partition\", \"offset\", {position} AS position, '{msg.relation}' AS relation, "
        f"json_extract_string(j, '{_jpath(p1)}') AS first, json_extract_string(j, '{_jpath(p2)}') AS second, "
        f"CAST(json_object('{k1}', json_extract(j, '{_jpath(p1)}'), '{k2}', json_extract(j, '{_jpath(p2)}')) AS VARCHAR) AS value "
        f"FROM classified WHERE kind = '{spec.kind}'"
    )


# Equivalent SQL of extract_relationships, generated from the event specs.
EXTRACT_RELATIONSHIPS_SQL = (
    "WITH classified AS ("
    + CLASSIFY_EVENTS_SQL.replace(
        'SELECT topic, "partition", "offset",\n       CASE WHEN norm', 'SELECT topic, "partition", "offset", j,\n       CASE WHEN norm'
    )
    + ")\n"
    + "\nUNION ALL\n".join(
        _message_sql(spec, i, m) for spec in EVENT_SPECS for i, m in enumerate(spec.messages)
    )
)
