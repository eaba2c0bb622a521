"""Declared schemas of the input tables; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
PARTITION_PARTS = ["year", "month", "day", "hour"]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _hourly(*fields: tuple[str, object]) -> StructType:
    return _schema(*fields, *[(p, StringType()) for p in PARTITION_PARTS])


S, L, TS = StringType(), LongType(), TimestampType()

TRANSFER_EVENTS = _hourly(
    ("source_account", S),
    ("number_of_transfer", L),
    ("destination_account", S),
    ("transaction_timestamp", TS),
    ("transaction_amount", MONEY),
    ("transaction_type", S),
    ("transaction_status", S),
    ("transaction_description", S),
    ("transaction_fee", S),
    ("transaction_currency", S),
    ("email", S),
    ("ip_sender", S),
    ("ip_receiver", S),
)
ACCOUNT_INFO = _schema(
    ("source_account_event", S),
    ("profile_email", S),
    ("profile_phone", S),
    ("weekly_transfer_amount", L),
    ("transfer_limit", L),
    ("blocked_status", S),
)
CARD_EVENTS = _hourly(
    ("timestamp", TS),
    ("credit_limit", L),
    ("expiration_date", S),
    ("cardholder_name", S),
    ("account_id", S),
)
CARD_INFO = _schema(
    ("account_number", S),
    ("last_transfer_time", S),
    ("Bank", S),
    ("phone_num", S),
    ("credit_card_number", S),
)
EMAIL_EVENTS = _hourly(("timestamp", TS), ("email", S), ("pp_account", S))
EMAIL_INFO = _schema(
    ("org_email", S),
    ("email_created_timestmap", S),
    ("email_last_used", S),
    ("backup_email", S),
    ("email_owner_name", S),
)
IP_EVENTS = _hourly(
    ("IP", S),
    ("IP_created_timestamp", TS),
    ("IP_last_used", S),
    ("IP_owner_name", S),
    ("IP_location", S),
)
IP_INFO = _schema(
    ("account_ID", S),
    ("IP_event", S),
    ("Device_Type", S),
    ("Operating_System", S),
    ("Action_Type", S),
    ("Login_Time", S),
    ("Logout_Time", S),
)
PHONE_EVENTS = _hourly(
    ("timestamp", TS),
    ("account_id", S),
    ("phone_number", S),
    ("phone_type", S),
    ("phone_last_used", S),
    ("phone_owner_name", S),
)
PHONE_INFO = _schema(
    ("phone", S),
    ("phone_created_timestamp", TS),
    ("backup_phone_number", S),
    ("last_app_login_time", S),
    ("last_security_alert_time", S),
    ("last_purchase_time", S),
)
TOPIC_RECORDS = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", S),
    ("partition", IntegerType()),
    ("offset", L),
    ("timestamp", TS),
    ("timestampType", IntegerType()),
)
MALICIOUS_ACCOUNTS = _schema(
    ("sender_ip", S),
    ("account_number", S),
    ("online_status", S),
    ("operating_system", S),
    ("last_activity", TS),
)
ACCOUNT_IDENTIFIERS = _schema(
    ("account", S),
    ("kind", S),
    ("identifier", S),
    ("recorded_at", TS),
)

TABLES: dict[str, StructType] = {
    "transfer_events": TRANSFER_EVENTS,
    "account_info": ACCOUNT_INFO,
    "card_events": CARD_EVENTS,
    "card_info": CARD_INFO,
    "email_events": EMAIL_EVENTS,
    "email_info": EMAIL_INFO,
    "ip_events": IP_EVENTS,
    "ip_info": IP_INFO,
    "phone_events": PHONE_EVENTS,
    "phone_info": PHONE_INFO,
    "topic_records": TOPIC_RECORDS,
    "malicious_accounts": MALICIOUS_ACCOUNTS,
    "account_identifiers": ACCOUNT_IDENTIFIERS,
}

HOURLY_TABLES = [
    "transfer_events",
    "card_events",
    "email_events",
    "ip_events",
    "phone_events",
]

# The columns the risk rules read from a transfer.
TRANSFER_COLUMNS = [
    "number_of_transfer",
    "source_account",
    "destination_account",
    "transaction_timestamp",
    "transaction_amount",
    "email",
    "ip_sender",
    "ip_receiver",
]
