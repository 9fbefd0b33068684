"""Session-start flags kept up to date from an event stream, late events included.

An event's flag depends on two facts only: whether it is its user's first event,
and whether another event of the user precedes it (by time, then event_id) within
the gap before it. It is 'new_session' when it is not the first event and no such
event exists. Hence a newly arrived event ``x`` can change the flags of

* the events of its user in ``[x.time, x.time + gap]`` (``x`` included), and
* the user's previous first event, when ``x`` becomes the first one.

Each micro-batch therefore recomputes flags only for those events. Its work is
bounded by the micro-batch and the partitions around it, however long the stream
has run:

* arrived events are appended to ``<root>/arrived`` partitioned by event_date,
  with files sorted by a hash bucket of the user; only the day folders around the
  micro-batch (day +/- 1) are opened, by path, so the rest of the table is never
  listed, and the bucket predicate skips row groups of other users;
* each event's predecessor is found with a window over its user's time slot, a few gaps
  long, and the last gap before it, so a user with very many events is spread over many
  groups, few events are in two of them, and events are never paired;
* each user's first event is kept as per-epoch minima in ``<root>/firsts``;
* flags and first-event minima are compacted every ``compact_every`` micro-batches,
  and reads open only the newest base and the epoch folders after it.

A replayed micro-batch may append its arrivals a second time; arrivals are read
de-duplicated, so flags do not change. First-event minima and flags are written
per micro-batch id and rewritten on replay; state before a micro-batch is read from
earlier micro-batch ids only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventfold.operators.common import USER_KEY
from eventfold.sources.warehouse import Warehouse
from eventfold.streaming.stateful import compact, latest, write_updates

ARRIVED = T.StructType([
    T.StructField("tenant_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("event_id", T.StringType()),
    T.StructField("user_bucket", T.IntegerType()), T.StructField("epoch", T.LongType()),
    T.StructField("event_date", T.DateType()),
])
# Length of a time slot in gaps. One event in so many is also needed in the slot after its own.
SLOT_GAPS = 8
FIRSTS = T.StructType([
    T.StructField("tenant_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("first", T.StructType([T.StructField("event_time", T.TimestampType()),
                                         T.StructField("event_id", T.StringType())])),
    T.StructField("epoch", T.LongType()),
])
FLAGS = T.StructType([
    T.StructField("tenant_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("event_id", T.StringType()),
    T.StructField("session_flag", T.StringType()),
])


class SessionFlagStream:
    """Session-start flags maintained from an event stream under ``root``; see the
    module docstring for the rule and the storage layout."""

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30, buckets: int = 32,
                 compact_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.gap_us = gap_minutes * 60 * 1_000_000
        self.gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
        self.buckets = buckets
        self.compact_every = compact_every

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _slot(self, ts: F.Column) -> F.Column:
        return F.floor(F.unix_micros(ts) / F.lit(SLOT_GAPS * self.gap_us)).cast("long")

    def _arrived(self, pairs: set[tuple[dt.date, int]]) -> DataFrame:
        """Arrivals of the given (day, bucket) pairs: day folders read by path, then
        the bucket predicate (pushed to Parquet) and the exact pair filter."""
        wh = Warehouse(self.spark, self.root)
        base = self._path("arrived")
        present = set(wh.list_dirs(base))
        days = sorted({d for d, _ in pairs})
        paths = [f"{base}/event_date={d.isoformat()}" for d in days if f"event_date={d.isoformat()}" in present]
        if not paths:
            return self.spark.createDataFrame([], ARRIVED)
        buckets = sorted({b for _, b in pairs})
        tags = sorted(f"{d.isoformat()}|{b}" for d, b in pairs)
        tag = F.concat_ws("|", F.col("event_date").cast("string"), F.col("user_bucket").cast("string"))
        return (self.spark.read.schema(ARRIVED).option("basePath", base).parquet(*paths)
                .where(F.col("user_bucket").isin(buckets)).where(tag.isin(tags)))

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        """Process one micro-batch (``foreachBatch`` callback)."""
        epoch = int(epoch_id)
        bucket = F.pmod(F.xxhash64("tenant_id", "user_id"), F.lit(self.buckets)).cast("int")
        m = batch.select(*USER_KEY, "event_time", "event_id").select(
            "*", F.to_date("event_time").alias("event_date"), bucket.alias("user_bucket"))
        staged = m.withColumn("epoch", F.lit(epoch).cast("long")).cache()
        try:
            self._flag_batch(staged, epoch, bucket)
        finally:
            staged.unpersist()

    def _flag_batch(self, staged: DataFrame, epoch: int, bucket: F.Column) -> None:
        # By ranges, so that a large day or user is written by several tasks.
        (staged.repartitionByRange("event_date", "user_bucket", *USER_KEY, "event_time")
         .sortWithinPartitions("event_date", "user_bucket", *USER_KEY, "event_time")
         .write.mode("append").partitionBy("event_date").parquet(self._path("arrived")))
        new = staged.select(*[f.name for f in ARRIVED.fields])

        # First events: minima up to the previous epoch, and including this one.
        mins = new.groupBy(*USER_KEY).agg(F.min(F.struct("event_time", "event_id")).alias("first"))
        write_updates(mins, self._path("firsts"), epoch)
        firsts = self._firsts(epoch).join(mins.select(*USER_KEY), USER_KEY, "left_semi")
        before = firsts.where(F.col("epoch") < epoch).groupBy(*USER_KEY).agg(F.min("first").alias("old"))
        now = firsts.where(F.col("epoch") <= epoch).groupBy(*USER_KEY).agg(F.min("first").alias("first"))
        demoted = before.join(now, USER_KEY).where(F.col("old") != F.col("first")).select(
            *USER_KEY, F.col("old.event_time").alias("event_time"), F.col("old.event_id").alias("event_id"))

        # Partitions to read: every (day +/- 1, bucket) of the new and demoted events.
        touched = new.select("event_date", "user_bucket").unionByName(
            demoted.select(F.to_date("event_time").alias("event_date"), bucket.alias("user_bucket"))
        ).distinct().collect()
        pairs = {(r["event_date"] + dt.timedelta(days=d), r["user_bucket"]) for r in touched for d in (-1, 0, 1)}
        near = self._arrived(pairs).select(*USER_KEY, "event_time", "event_id", "epoch").unionByName(
            demoted.withColumn("epoch", F.lit(epoch).cast("long")))

        # An event less than the gap before the next slot also visits that one. A slot then
        # holds every event that precedes one of its own within the gap.
        slots = F.array_distinct(F.array(self._slot(F.col("event_time")), self._slot(F.col("event_time") + self.gap)))
        # Dealt by user and slot once, for both the repeats and the order of events: one row per
        # event and slot, with the last epoch that brought or demoted the event.
        visits = (near.select("*", F.posexplode(slots).alias("visit", "slot")).repartition(*USER_KEY, "slot")
                  .groupBy(*USER_KEY, "slot", "visit", "event_time", "event_id").agg(F.max("epoch").alias("epoch")))
        in_order = Window.partitionBy(*USER_KEY, "slot").orderBy("event_time", "event_id")
        changed = F.when(F.col("epoch") == epoch, F.col("event_time"))
        earliest = F.col("event_time") - self.gap
        affected = visits.select(
            *USER_KEY, "event_time", "event_id", "visit",
            F.coalesce(F.lag("event_time").over(in_order) >= earliest, F.lit(False)).alias("preceded"),
            F.max(changed).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("last_change"),
        ).where((F.col("visit") == 0) & (F.col("last_change") >= earliest))
        flagged = affected.join(now, USER_KEY, "left").select(
            *USER_KEY, "event_time", "event_id",
            F.when(~F.col("preceded") & (F.struct("event_time", "event_id") != F.col("first")), F.lit("new_session"))
            .otherwise(F.lit("same_session")).alias("session_flag"))
        write_updates(flagged, self._path("flags"), epoch)
        if epoch > 0 and epoch % self.compact_every == 0:
            compact(self.spark, self._path("flags"), FLAGS, [*USER_KEY, "event_time", "event_id"])
            self._compact_firsts(epoch)

    def _first_bases(self) -> list[tuple[int, str]]:
        base = self._path("firsts_compacted")
        wh = Warehouse(self.spark, base)
        return sorted((int(d.split("=", 1)[1].split("-", 1)[0]), f"{base}/{d}") for d in wh.list_dirs(base)
                      if d.startswith("through=") and wh.exists(f"{base}/{d}/_SUCCESS"))

    def _firsts(self, upto: int) -> DataFrame:
        """Per-user first-event minima by epoch, for epochs up to ``upto``: the newest
        compacted base that ends before ``upto`` (as one epoch) plus the epoch folders
        after it, opened by path."""
        bases = [b for b in self._first_bases() if b[0] < upto]
        through = bases[-1][0] if bases else -1
        root = self._path("firsts")
        epochs = [int(d.split("=", 1)[1]) for d in Warehouse(self.spark, root).list_dirs(root)
                  if d.startswith("epoch=")]
        paths = [f"{root}/epoch={e}" for e in sorted(epochs) if through < e <= upto]
        parts = []
        if bases:
            parts.append(self.spark.read.schema(FIRSTS).parquet(bases[-1][1]).withColumn(
                "epoch", F.lit(through).cast("long")))
        if paths:
            parts.append(self.spark.read.schema(FIRSTS).option("basePath", root).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], FIRSTS)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def _compact_firsts(self, through: int) -> None:
        """Fold the minima up to ``through`` into one row per user."""
        folded = self._firsts(through).groupBy(*USER_KEY).agg(F.min("first").alias("first"))
        target = self._path(f"firsts_compacted/through={through}-{uuid.uuid4().hex[:8]}")
        folded.write.mode("errorifexists").parquet(target)

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = (events.writeStream.option("checkpointLocation", checkpoint)
                  .queryName("session_flags").foreachBatch(self.handle))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def view(self) -> DataFrame:
        """Current flag of every arrived event: tenant_id, user_id, event_time, session_flag."""
        flags = latest(self.spark, self._path("flags"), FLAGS, [*USER_KEY, "event_time", "event_id"])
        return flags.select(*USER_KEY, "event_time", "session_flag")
