"""Envelope ingest and its parts as Structured Streaming jobs.

Envelopes arrive as Parquet files of (batch_id, received_at, payload), read with a
declared schema. Each delivery batch keeps its own arrival time as the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventfold import schemas
from eventfold.operators import envelopes as E
from eventfold.operators.users import sync_user_activity
from eventfold.plans.ingest import ingest_envelopes
from eventfold.sources.warehouse import Warehouse
from eventfold.streaming.stateful import latest, start_update_query

UTC = dt.timezone.utc


HELD = T.StructType([*schemas.ENVELOPES.fields, T.StructField("load_id", T.StringType())])
_HELD_TABLE = "held_envelopes"


def _load_of(query_id: str, epoch_id: int) -> str:
    return f"stream-{query_id}-{epoch_id:012d}"


def _last_load(load_id: str) -> str:
    """The load that ingests what ``load_id`` held back when the input ended."""
    return f"{load_id}-last"


def _held(wh: Warehouse, load_id: str) -> DataFrame:
    """The envelopes that the micro-batch of ``load_id`` held back and nothing has ingested yet."""
    held = wh.read_by_load(_HELD_TABLE, HELD, load_id).drop("load_id")
    ended = not wh.ingest_log().where(F.col("load_id") == _last_load(load_id)).isEmpty()
    return held.limit(0) if ended else held


def start_ingest(envelopes: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True
                 ) -> StreamingQuery:
    """Run the batch ingest on every micro-batch, as one load named after the query and the
    micro-batch. The query's id belongs to the checkpoint: it survives restarts, and a new
    checkpoint, which counts its micro-batches from zero again, has a new one.

    Which copy of an event a delivery batch keeps depends on the whole batch, and its files may
    reach several micro-batches. The newest delivery batch is therefore held back until a later
    one arrives, or until :func:`finish_ingest` says that the input has ended. So each
    delivery batch is ingested once and whole, as by the batch ingest. Envelopes that arrive
    after a later delivery batch did are ingested at once, and the batch's counts are then the
    sum over both loads (:func:`eventfold.plans.ingest.batch_totals`).

    The checkpoint hands every file to exactly one micro-batch; one that is replayed after a
    failure reads what its predecessor held back again, and completes or skips its own load.
    Rejected envelopes go to quarantine and never stop the stream."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_id = _load_of(query, epoch_id)
        arrived = _held(wh, _load_of(query, epoch_id - 1)).unionByName(batch.select(*schemas.ENVELOPES.fieldNames()))
        newest = arrived.agg(F.max("batch_id")).first()[0]
        if newest is None:
            return
        wh.write_by_load(_HELD_TABLE, arrived.where(F.col("batch_id") == newest).withColumn("load_id", F.lit(load_id)))
        complete = arrived.where(F.col("batch_id") < newest)
        if not complete.isEmpty():
            ingest_envelopes(wh, complete, dt.datetime.now(UTC), load_id=load_id).collect()

    writer = (envelopes.writeStream.option("checkpointLocation", checkpoint)
              .queryName("ingest_envelopes").foreachBatch(handle))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish_ingest(wh: Warehouse, query: StreamingQuery) -> None:
    """Wait for ``query``, started by :func:`start_ingest`, to stop, and ingest the delivery batch
    that it still holds back. Call it when no more of that batch will come; without it, a restart
    from the checkpoint goes on with the batch."""
    query.awaitTermination()
    prefix = f"load_id=stream-{query.id}-"
    loads = [folder for folder in wh.list_dirs(wh.path(_HELD_TABLE)) if folder.startswith(prefix)]
    if loads:
        load_id = loads[-1].removeprefix("load_id=")
        held = _held(wh, load_id)
        if not held.isEmpty():
            ingest_envelopes(wh, held, dt.datetime.now(UTC), load_id=_last_load(load_id)).collect()


def start_user_activity(envelopes: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True
                        ) -> StreamingQuery:
    """Merge the first/last seen times of every accepted envelope into the users
    table, publishing a new users version per micro-batch. The merge takes minima and
    maxima, so replaying a micro-batch gives the same table."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        validated = E.validate_envelopes(E.decode_envelopes(batch), wh.tenants())
        accepted = E.as_events(validated.where(F.col("reject_reason").isNull()))
        wh.publish("users", sync_user_activity(wh.users(), accepted, dt.datetime.now(UTC)))

    writer = (envelopes.writeStream.option("checkpointLocation", checkpoint)
              .queryName("user_activity").foreachBatch(handle))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


KEPT = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("tenant_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("event_name", T.StringType()), T.StructField("event_time", T.TimestampType()),
])


def start_dedup(envelopes: DataFrame, ledger: DataFrame, sink: str, checkpoint: str, available_now: bool = True
                ) -> StreamingQuery:
    """Keep one copy per new event id for the whole stream.

    The state store holds, per id, the best copy seen so far in dedup order
    (earliest time, then batch, tenant, user, name; NULLs last), so a copy that
    arrives later but sorts first replaces the kept one. Ids in the ledger are
    dropped with a stream-static anti join. State is never expired: ids are
    remembered for the life of the stream (use the RocksDB state store at scale).
    """
    decoded = E.decode_envelopes(envelopes)
    # Malformed envelopes and those without an id share the NULL event_id group,
    # dropped after the aggregate (a filter before it would parse payloads twice).
    fresh = decoded.join(ledger.select("event_id").distinct(), "event_id", "left_anti")
    order = F.struct(
        F.col("event_time").isNull().alias("k1"), F.col("event_time").alias("event_time"),
        F.col("batch_id").alias("batch_id"),
        F.col("tenant_id").isNull().alias("k2"), F.col("tenant_id").alias("tenant_id"),
        F.col("user_id").isNull().alias("k3"), F.col("user_id").alias("user_id"),
        F.col("event_name").isNull().alias("k4"), F.col("event_name").alias("event_name"),
    )
    best = (fresh.groupBy("event_id").agg(F.min(order).alias("b"), F.count("event_id").alias("_keyed"))
            .where(F.col("_keyed") > 0)
            .select("event_id", "b.batch_id", "b.tenant_id", "b.user_id", "b.event_name", "b.event_time"))
    return start_update_query(best, sink, checkpoint, "dedup_envelopes", available_now,
                              compact_schema=KEPT, compact_keys=["event_id"])


def dedup_view(spark: SparkSession, sink: str) -> DataFrame:
    """The kept copy of every new event id seen by the dedup stream."""
    return latest(spark, sink, KEPT, ["event_id"])


OUTCOME_HOUR = T.StructType([
    T.StructField("tenant_id", T.StringType()), T.StructField("received_hour", T.TimestampType()),
    T.StructField("outcome", T.StringType()), T.StructField("envelopes", T.LongType()),
])
_OUTCOME_KEYS = ["tenant_id", "received_hour", "outcome"]


def start_rejection_summary(envelopes: DataFrame, tenants: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the number of envelopes per tenant, hour of arrival and outcome, for alerts on
    tenants whose rejections rise. An hour stays open however late an envelope comes: the
    state has one count for each tenant, hour and outcome, not for each envelope."""
    outcomes = E.hourly_outcomes(E.validate_envelopes(E.decode_envelopes(envelopes), tenants))
    return start_update_query(outcomes, sink, checkpoint, "rejection_summary", available_now,
                              compact_schema=OUTCOME_HOUR, compact_keys=_OUTCOME_KEYS)


def rejection_summary_view(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of each tenant, hour and outcome."""
    return latest(spark, sink, OUTCOME_HOUR, _OUTCOME_KEYS)
