"""Declared schemas of every table the engine reads or writes.

Readers always pass one of these to ``spark.read.schema(...)`` so that no job
depends on schema inference, and partition columns keep fixed types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _TS, _B, _L = T.StringType(), T.TimestampType(), T.BooleanType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TENANTS = _struct(
    ("tenant_id", _S), ("name", _S), ("slug", _S), ("plan_type", _S),
    ("is_active", _B), ("created_at", _TS), ("updated_at", _TS),
)

TENANT_CHANGES = _struct(
    ("change_id", _L), ("tenant_id", _S), ("op", _S), ("name", _S), ("slug", _S),
    ("plan_type", _S), ("is_active", _B), ("changed_at", _TS),
)

PLAN_HISTORY = _struct(("tenant_id", _S), ("plan_type", _S), ("valid_from", _TS), ("valid_to", _TS))

USERS = _struct(
    ("tenant_id", _S), ("user_id", _S), ("email", _S), ("display_name", _S),
    ("metadata", _S), ("first_seen_at", _TS), ("last_seen_at", _TS), ("created_at", _TS),
)

EVENT_COLUMNS = [
    "event_id", "tenant_id", "user_id", "event_name", "event_time",
    "properties", "session_id", "ingested_at",
]

EVENTS = _struct(
    ("event_id", _S), ("tenant_id", _S), ("user_id", _S), ("event_name", _S),
    ("event_time", _TS), ("properties", _S), ("session_id", _S), ("ingested_at", _TS),
)

ARCHIVED_EVENTS = T.StructType(EVENTS.fields + [T.StructField("archived_at", _TS, True)])

LEDGER = _struct(("event_id", _S), ("tenant_id", _S), ("received_at", _TS))

ENVELOPES = _struct(("batch_id", _L), ("received_at", _TS), ("payload", _S))

# Stored layout: events and the archive are partitioned by calendar month and load.
STORED_EVENTS = T.StructType(
    EVENTS.fields + [T.StructField("event_month", T.DateType(), True),
                     T.StructField("batch_id", _S, True)]
)
STORED_ARCHIVE = T.StructType(
    ARCHIVED_EVENTS.fields + [T.StructField("event_month", T.DateType(), True),
                              T.StructField("batch_id", _S, True)]
)
# The ledger remembers which load recorded each id, so a retried load can ignore its own rows.
STORED_LEDGER = T.StructType(LEDGER.fields + [T.StructField("batch_id", _S, True)])

# JSON envelope as sent by clients. properties keeps any JSON value exactly (variant).
ENVELOPE_PAYLOAD = T.StructType([
    T.StructField("event_id", _S, True),
    T.StructField("tenant_id", _S, True),
    T.StructField("user_id", _S, True),
    T.StructField("event_name", _S, True),
    T.StructField("event_time", _S, True),
    T.StructField("properties", T.VariantType(), True),
    T.StructField("session_id", _S, True),
])

DECODED_ENVELOPES = _struct(
    ("batch_id", _L), ("received_at", _TS), ("event_id", _S), ("tenant_id", _S),
    ("user_id", _S), ("event_name", _S), ("event_time", _TS), ("properties", _S),
    ("session_id", _S), ("ingested_at", _TS), ("malformed", _B),
)

SOURCE_TABLES = {
    "tenants": TENANTS,
    "tenant_changes": TENANT_CHANGES,
    "user_profiles": USERS,
    "event_log": EVENTS,
    "event_archive": ARCHIVED_EVENTS,
    "dedup_ledger": LEDGER,
    "event_envelopes": ENVELOPES,
}
