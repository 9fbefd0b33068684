"""Decoding, validation and deduplication of raw ingest envelopes.

An envelope is one JSON object per event as a client sent it. These steps are pure
DataFrame transformations; the ingest job composes them over all pending delivery
batches in one plan and then writes the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold import schemas
from eventfold.functions.columns import UUID_PATTERN, iso_instant

# Reject reasons, in the order the rules are tested.
MALFORMED = "malformed envelope"
BLANK_NAME = "event_name blank"
FUTURE = "future event"
TOO_OLD = "event too old"
INVALID_TENANT = "invalid tenant"
MISSING_FIELD = "missing required field"

# Strict JSON: no single-quoted text and no NaN or Infinity.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of envelope"


def decode_envelopes(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per envelope row, repeats kept.

    ``malformed`` is true for a NULL payload, text that is not a JSON object, an
    event_id that is not a UUID, or an event_time that is present but not a valid
    ISO-8601 instant; every decoded field is then NULL. Ids are lower-cased; other
    text is kept as sent. Missing or JSON-null properties become ``{}``. Columns of ``raw``
    named in ``keep`` are kept too, such as the payload for quarantining rejected envelopes.

    The JSON reader stops at the end of the first value and ignores what follows. So the
    payload is read as the first element of an array that we close ourselves: only if it is
    exactly one value does our own mark come second and last.
    """
    array = F.concat(F.lit("["), F.col("payload"), F.lit(f',{{"event_id":"{_END}"}}]'))
    kept = dict.fromkeys(["batch_id", "received_at", "payload", *keep])
    parsed = raw.select(*kept, F.from_json(array, T.ArrayType(schemas.ENVELOPE_PAYLOAD), _STRICT_JSON).alias("a"))
    whole = (F.size("a") == 2) & (F.try_element_at("a", F.lit(2))["event_id"] == _END)
    parsed = parsed.select(*kept, F.when(whole, F.try_element_at("a", F.lit(1))).alias("j"))
    event_id = F.lower(F.col("j.event_id"))
    event_time = iso_instant(F.col("j.event_time"))
    malformed = (
        F.col("payload").isNull()
        | ~F.col("payload").rlike(r"^\s*\{")
        | F.col("j").isNull()
        | (event_id.isNotNull() & ~event_id.rlike(UUID_PATTERN))
        | (F.col("j.event_time").isNotNull() & event_time.isNull())
    )
    props = F.col("j.properties")
    properties = F.when(props.isNull() | F.is_variant_null(props), F.lit("{}")).otherwise(F.to_json(props))
    decoded = {
        "event_id": event_id,
        "tenant_id": F.lower(F.col("j.tenant_id")),
        "user_id": F.col("j.user_id"),
        "event_name": F.col("j.event_name"),
        "event_time": event_time,
        "properties": properties,
        "session_id": F.col("j.session_id"),
    }
    m = F.coalesce(malformed, F.lit(True))
    return parsed.select(
        "batch_id", "received_at",
        *[F.when(~m, expr).alias(name) for name, expr in decoded.items()],
        F.col("received_at").alias("ingested_at"),
        m.alias("malformed"),
        *keep,
    )


def reject_reason(tenant_ok: F.Column, now: F.Column,
                  max_future: str = "1 HOUR", max_age: str = "90 DAYS") -> F.Column:
    """First failing rule, or NULL when the envelope may be stored. A rule on a NULL
    value does not apply; bounds are inclusive."""
    name, ts = F.col("event_name"), F.col("event_time")
    return (
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .when(F.btrim(name, F.lit(" ")) == "", F.lit(BLANK_NAME))
        .when(ts > now + F.expr(f"INTERVAL {max_future}"), F.lit(FUTURE))
        .when(ts < now - F.expr(f"INTERVAL {max_age}"), F.lit(TOO_OLD))
        .when(~F.coalesce(tenant_ok, F.lit(False)), F.lit(INVALID_TENANT))
        .when(F.col("event_id").isNull() | F.col("user_id").isNull() | name.isNull() | ts.isNull(),
              F.lit(MISSING_FIELD))
    )


def validate_envelopes(decoded: DataFrame, tenants: DataFrame,
                       max_future: str = "1 HOUR", max_age: str = "90 DAYS") -> DataFrame:
    """Decoded envelopes with ``reject_reason``; the clock is each row's arrival time.
    Only active tenants that exist may receive events."""
    active = tenants.where(F.col("is_active")).select("tenant_id").distinct().withColumn("_tenant_ok", F.lit(True))
    return decoded.join(active, "tenant_id", "left").withColumn(
        "reject_reason", reject_reason(F.col("_tenant_ok"), F.col("received_at"), max_future, max_age)
    ).drop("_tenant_ok")


def _first_copy(rows: DataFrame, keys: list[str], fields: list[str], copies: F.Column | None = None) -> DataFrame:
    """The first copy per ``keys`` in dedup order, with the number of copies: of rows, or
    the given sum if each row stands for several.

    A minimum over a struct whose leading fields are the dedup order is an
    aggregate, so partial aggregation collapses copies before the shuffle: an id
    replayed millions of times costs one row per task, not one task."""
    order = [
        F.col("event_time").isNull().alias("k1"), F.col("event_time").alias("k2"),
        *([] if "batch_id" in keys else [F.col("batch_id").alias("k3")]),
        F.col("tenant_id").isNull().alias("k4"), F.col("tenant_id").alias("k5"),
        F.col("user_id").isNull().alias("k6"), F.col("user_id").alias("k7"),
        F.col("event_name").isNull().alias("k8"), F.col("event_name").alias("k9"),
    ]
    first = F.min(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in fields])).alias("_first")
    copies = F.count(F.lit(1)) if copies is None else copies
    agg = rows.groupBy(*keys).agg(first, copies.alias("copies"), F.count(keys[0]).alias("_keyed"))
    return agg.select(*keys, *[F.col(f"_first.v_{c}").alias(c) for c in fields], "copies", "_keyed")


def dedup_envelopes(decoded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Well-formed envelopes with an id not in the ledger (whatever their tenant), one
    copy per id: the earliest time, then lowest batch, tenant, user, name."""
    # Malformed envelopes and those without an id have a NULL event_id and form one
    # group, dropped after the aggregate. A filter before it would be pushed below
    # the decoding projection and parse every payload twice. The ledger comes after the
    # aggregate too: it then meets one row per id, not every copy of a replayed one.
    fields = ["batch_id", "tenant_id", "user_id", "event_name", "event_time"]
    kept = _first_copy(decoded, ["event_id"], fields).where(F.col("_keyed") > 0)
    return kept.join(ledger.select("event_id"), "event_id", "left_anti").select("event_id", *fields)


# Outcomes of ingestion, one per envelope row.
INSERTED, SKIPPED, REJECTED = "inserted", "skipped", "rejected"


def classify_envelopes(validated: DataFrame, ledger_ids: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Outcome of every envelope when delivery batches are ingested one at a time in
    batch_id order, computed for all batches at once.

    * malformed or without event_id: rejected;
    * event_id in the ledger, or (event_id, event_time) already stored: skipped;
    * otherwise, per batch the first copy of an id (dedup order) is kept and the other
      copies are skipped. The first batch whose kept copy passes validation inserts
      the id; earlier batches' kept copies are rejected with their reason, and every
      copy in later batches is skipped because the id is then in the ledger.

    A batch's outcome depends on earlier batches only through which ids they
    inserted, which is the minimum accepting batch per id: one window over the
    per-(id, batch) first copies replaces a sequential loop over batches. Copies are
    collapsed by an aggregate before the joins and that window, so a replay storm of one
    id does not gather in one task.

    One row per malformed envelope or one without an id, one per (id, time, batch) that is
    known already, whose ``copies`` were all skipped, and one per (id, batch) for the rest,
    carrying the kept copy and its outcome (the other ``copies - 1`` were skipped).
    """
    v = validated.withColumn("_bad", F.col("malformed") | F.col("event_id").isNull())
    cols = validated.columns
    bad = v.where(F.col("_bad")).select(*cols, F.lit(REJECTED).alias("outcome"), F.lit(1).cast("long").alias("copies"))
    seen = (ledger_ids.select("event_id", F.lit(True).alias("_in_ledger"), F.lit(None).cast("timestamp").alias("_time"))
            .union(stored_keys.select("event_id", F.lit(False), "event_time"))
            .groupBy("event_id").agg(F.max("_in_ledger").alias("_in_ledger"), F.collect_set("_time").alias("_times")))
    same = ["event_id", "event_time", "batch_id"]
    # Dealt by id once; the join, the copies per batch and the window all keep to that.
    ok = (_first_copy(v.where(~F.col("_bad")), same, [c for c in cols if c not in same]).repartition("event_id")
          .join(seen, "event_id", "left"))
    is_known = F.coalesce(F.col("_in_ledger") | F.array_contains("_times", F.col("event_time")), F.lit(False))
    known = ok.where(is_known).select(*cols, F.lit(SKIPPED).alias("outcome"), "copies")
    new = ok.where(~is_known)

    kept = _first_copy(new, ["event_id", "batch_id"], [c for c in cols if c not in ("event_id", "batch_id")],
                       F.sum("copies"))
    valid = F.col("reject_reason").isNull()
    accepting = F.min(F.when(valid, F.col("batch_id"))).over(Window.partitionBy("event_id"))
    outcome = (
        F.when(F.col("_accepting").isNotNull() & (F.col("batch_id") > F.col("_accepting")), F.lit(SKIPPED))
        .when(valid, F.lit(INSERTED))
        .otherwise(F.lit(REJECTED))
    )
    ranked = kept.drop("_keyed").withColumn("_accepting", accepting).withColumn("outcome", outcome)
    return bad.unionByName(known).unionByName(ranked.select(*cols, "outcome", "copies"))


def batch_counts(classified: DataFrame) -> DataFrame:
    """:func:`outcome_counts` per delivery batch."""
    return outcome_counts(classified, "batch_id")


def outcome_counts(classified: DataFrame, key: str) -> DataFrame:
    """inserted, skipped and rejected per ``key``; the extra copies of a kept envelope
    count as skipped."""
    one = F.col("outcome")
    return classified.groupBy(key).agg(
        F.count_if(one == INSERTED).cast("bigint").alias("inserted"),
        (F.sum(F.when(one == SKIPPED, F.col("copies")).otherwise(F.col("copies") - 1))).cast("bigint")
        .alias("skipped"),
        F.count_if(one == REJECTED).cast("bigint").alias("rejected"),
    )


def rejection_summary(validated: DataFrame) -> DataFrame:
    """Envelopes and distinct batches per tenant and outcome ('accepted' or the reason)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return validated.groupBy("tenant_id", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("envelopes"), F.count_distinct("batch_id").alias("batches")
    )


def hourly_outcomes(validated: DataFrame) -> DataFrame:
    """Envelopes per tenant, UTC hour of arrival and outcome ('accepted' or the reason)."""
    return validated.groupBy(
        "tenant_id", F.date_trunc("hour", "received_at").alias("received_hour"),
        F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome")
    ).agg(F.count("*").alias("envelopes"))


def as_events(rows: DataFrame) -> DataFrame:
    """Decoded rows in the event table's column order."""
    return rows.select(*schemas.EVENT_COLUMNS)


# The same results stated in SQL (DuckDB dialect) over the source tables, for tests.
_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}(:?\d{2})?)?"

DECODE_ENVELOPES_SQL = f"""
WITH r AS (
  SELECT batch_id, received_at,
         CASE WHEN json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
              THEN CAST(payload AS JSON) END AS j
  FROM event_envelopes
), f AS (
  SELECT batch_id, received_at, j,
         lower(j->>'event_id') AS eid, lower(j->>'tenant_id') AS tid, j->>'user_id' AS uid,
         j->>'event_name' AS name, j->>'event_time' AS ts_text, j->'properties' AS props,
         j->>'session_id' AS sid
  FROM r
), t AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '{_ISO}') THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS ts FROM f
), m AS (
  SELECT *, (j IS NULL OR (eid IS NOT NULL AND NOT regexp_full_match(eid, '{_UUID}'))
             OR (ts_text IS NOT NULL AND ts IS NULL)) AS malformed
  FROM t
)
SELECT batch_id, received_at,
  CASE WHEN NOT malformed THEN eid END AS event_id,
  CASE WHEN NOT malformed THEN tid END AS tenant_id,
  CASE WHEN NOT malformed THEN uid END AS user_id,
  CASE WHEN NOT malformed THEN name END AS event_name,
  CASE WHEN NOT malformed THEN ts END AS event_time,
  CASE WHEN NOT malformed THEN
    CASE WHEN props IS NULL OR json_type(props) = 'NULL' THEN '{{}}' ELSE CAST(props AS VARCHAR) END END AS properties,
  CASE WHEN NOT malformed THEN sid END AS session_id,
  received_at AS ingested_at,
  malformed
FROM m
"""

VALIDATE_ENVELOPES_SQL = f"""
WITH d AS ({DECODE_ENVELOPES_SQL}),
v AS (
  SELECT d.*, t.tenant_id IS NOT NULL AS tenant_ok
  FROM d LEFT JOIN (SELECT DISTINCT tenant_id FROM tenants WHERE is_active) t ON d.tenant_id = t.tenant_id
)
SELECT batch_id, event_id, tenant_id, user_id, event_name, event_time,
  CASE WHEN malformed THEN 'malformed envelope'
       WHEN trim(event_name, ' ') = '' THEN 'event_name blank'
       WHEN event_time > received_at + INTERVAL 1 HOUR THEN 'future event'
       WHEN event_time < received_at - INTERVAL 90 DAY THEN 'event too old'
       WHEN NOT tenant_ok THEN 'invalid tenant'
       WHEN event_id IS NULL OR user_id IS NULL OR event_name IS NULL OR event_time IS NULL
         THEN 'missing required field'
  END AS reject_reason
FROM v
"""

DEDUP_ENVELOPES_SQL = f"""
WITH d AS ({DECODE_ENVELOPES_SQL}),
c AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY event_time ASC NULLS LAST, batch_id,
            tenant_id ASC NULLS LAST, user_id ASC NULLS LAST, event_name ASC NULLS LAST) AS k
  FROM d WHERE NOT malformed AND event_id IS NOT NULL
    AND event_id NOT IN (SELECT event_id FROM dedup_ledger)
)
SELECT event_id, batch_id, tenant_id, user_id, event_name, event_time FROM c WHERE k = 1
"""

CHECK_TENANT_WRITES_SQL = f"""
WITH d AS ({DECODE_ENVELOPES_SQL})
SELECT batch_id, event_id, tenant_id FROM d
WHERE tenant_id IS DISTINCT FROM (SELECT min(tenant_id) FROM user_profiles WHERE user_id = 'svc-batch-sync')
"""

HOURLY_OUTCOMES_SQL = f"""
WITH v AS ({VALIDATE_ENVELOPES_SQL.replace("SELECT batch_id, event_id,", "SELECT received_at, event_id,", 1)})
SELECT tenant_id, date_trunc('hour', received_at) AS received_hour, COALESCE(reject_reason, 'accepted') AS outcome,
       COUNT(*) AS envelopes
FROM v GROUP BY ALL
"""

REJECTION_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_ENVELOPES_SQL.replace("SELECT batch_id, event_id, tenant_id, user_id, event_name, event_time,", "SELECT batch_id, tenant_id,", 1)})
SELECT tenant_id, COALESCE(reject_reason, 'accepted') AS outcome, COUNT(*) AS envelopes,
       COUNT(DISTINCT batch_id) AS batches
FROM v GROUP BY 1, 2
"""
