"""The writable warehouse: where jobs keep the event store and the mutable tables.

Layout under ``root``::

    events/event_month=YYYY-MM-01/batch_id=<load>/part-*.parquet   hot events
    archive/event_month=YYYY-MM-01/batch_id=<run>/part-*.parquet   archived events
    events_removed/run=<run>/                                       months taken out of the hot store
    users/v=NNNNNNNN/, tenants/v=..., ledger/v=...                   versioned tables
    ledger_added/after=NNNNNNNN/load_id=<load>/                     ids added since that ledger version
    rollups/<name>/v=NNNNNNNN/                                      published rollups
    ingest_intents/load_id=<load>/                                  the envelopes a load is about to ingest
    quarantine/v=..., quarantine_added/after=NNNNNNNN/load_id=<load>/  rejected envelopes with reasons
    ingest_log/load_id=<load>/                                      per-batch counts, written last
    held_envelopes/load_id=<load>/                                  what a stream's micro-batch held back

A load is one ingest run over many delivery batches, so the number of partitions
grows with runs, not with deliveries, and files stay large.

Events are appended per load with dynamic partition overwrite, so writing a load
again replaces exactly that load's files in each month and nothing else. Mutable
tables are never rewritten in place: a job writes the next version directory and
the version becomes current when Spark's commit marker (``_SUCCESS``) appears, so
readers see the old or the new version, never a mix, and are never blocked.

Nothing here deletes data. Removing a month from the hot store records the month's
(month, load) partitions in ``events_removed``; every reader of the hot store
excludes them with a partition predicate, so their files are never listed or read.
Reclaiming the space of removed partitions and superseded versions is left to the
storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold import schemas
from eventfold.functions.columns import month_start
from eventfold.session import checkpoint_root, configure

REMOVED = T.StructType([
    T.StructField("event_month", T.DateType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("removed_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("run", T.StringType()),
])

# Action of a record that makes a removed partition visible again.
REWRITTEN = "REWRITTEN"
# Actions that hide a copy while it is written, and the loads that it then replaces.
IN_PROGRESS, COMPACTED = "IN PROGRESS", "COMPACTED"
# Records of removed archive partitions have this before the load id.
ARCHIVE_RECORD = "archive/"

LEDGER_ADDED = T.StructType(schemas.LEDGER.fields + [T.StructField("load_id", T.StringType())])

INGEST_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("load_id", T.StringType()),
])

INGEST_INTENTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("planned_at", T.TimestampType()),
    T.StructField("load_id", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("load_id", T.StringType()),
])

ROLLUP_NAMES = ("daily_active_users", "daily_revenue", "daily_event_counts", "weekly_cohort_retention")


def run_id(at: dt.datetime) -> str:
    """Sortable text form of an instant, used in load and staging names."""
    return at.strftime("%Y%m%dT%H%M%S%f")


class Warehouse:
    """A warehouse rooted at ``root`` (any Hadoop file system path): hot event store,
    archive, removal records, versioned tables and ingest bookkeeping, laid out as
    the module docstring describes. All reads pass declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    # --- paths and file system ---------------------------------------------------

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *[p for p in parts if p]])

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def make_folder(self, *parts: str) -> None:
        fs, p = self._fs(self.path(*parts))
        fs.mkdirs(p)

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def staging_path(self, name: str) -> str:
        """A scratch table for one job step: under the shared checkpoint folder the
        session names, or under the warehouse when it names none. Jobs write
        intermediate results there to cut lineage and read them back."""
        base = checkpoint_root(self.spark) or self.path("_staging")
        return f"{base.rstrip('/')}/eventfold-staging/{name}-{uuid.uuid4().hex[:12]}"

    def remove_own(self, path: str) -> None:
        """Delete a scratch folder this job created earlier in the same run."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def _empty(self, schema: T.StructType) -> DataFrame:
        """A table without rows. The limit lets Spark plan with that: it takes local rows to be of
        unknown size, and would shuffle a large table only to join it with nothing."""
        return self.spark.createDataFrame([], schema).limit(0)

    def _read(self, schema: T.StructType, path: str) -> DataFrame:
        if not self.exists(path):
            return self._empty(schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    # --- versioned tables --------------------------------------------------------

    def versions(self, table_path: str) -> list[int]:
        """Version numbers present under a versioned table folder, committed or not."""
        return sorted(int(d[2:]) for d in self.list_dirs(table_path) if d.startswith("v="))

    def current_version(self, name: str) -> int | None:
        base = self.path(name)
        done = [v for v in self.versions(base) if self.exists(f"{base}/v={v:08d}/_SUCCESS")]
        return done[-1] if done else None

    def read_version(self, name: str, schema: T.StructType) -> DataFrame:
        v = self.current_version(name)
        if v is None:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(self.path(name, f"v={v:08d}"))

    def publish(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of ``name``; it becomes current when the
        write commits. A version directory left by a failed attempt is skipped, never
        overwritten."""
        existing = self.versions(self.path(name))
        v = (existing[-1] + 1) if existing else 1
        df.write.mode("errorifexists").parquet(self.path(name, f"v={v:08d}"))
        return v

    # --- mutable tables -------------------------------------------------------------

    def users(self) -> DataFrame:
        return self.read_version("users", schemas.USERS)

    def tenants(self) -> DataFrame:
        return self.read_version("tenants", schemas.TENANTS)

    def _additions(self, name: str) -> str:
        """Where loads add rows to a versioned table until its next version takes them in."""
        return f"{name}_added/after={self.current_version(name) or 0:08d}"

    def ledger(self) -> DataFrame:
        """Accepted ids: the current version of the table and what loads added since."""
        added = self._read(LEDGER_ADDED, self.path(self._additions("ledger")))
        return self.read_version("ledger", schemas.STORED_LEDGER).unionByName(
            added.withColumnRenamed("load_id", "batch_id"))

    def add_to_ledger(self, ids: DataFrame) -> None:
        """Add a load's ids (event_id, tenant_id, received_at, load_id) without rewriting the
        table; the next published version takes them in. Adding a load again replaces it."""
        self.write_by_load(self._additions("ledger"), ids)

    def rollup(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        v = self.current_version(f"rollups/{name}")
        if v is None:
            raise FileNotFoundError(f"rollup {name} has not been published")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path("rollups", name, f"v={v:08d}"))

    # --- event store ------------------------------------------------------------

    def removals(self) -> DataFrame:
        """Every record of a (month, load) partition being removed or written again."""
        return self._read(REMOVED, self.path("events_removed"))

    def removed_partitions(self) -> list[tuple[dt.date, str]]:
        """(month, load) partitions whose newest record takes them out of the hot store.
        Bounded by months times loads, small enough to hold on the driver."""
        newest = self.removals().groupBy("event_month", "batch_id").agg(F.max_by("action", "run").alias("action"))
        rows = newest.where(F.col("action") != REWRITTEN).collect()
        return [(r["event_month"], r["batch_id"]) for r in rows]

    def _live(self, df: DataFrame, store: str = "") -> DataFrame:
        removed = self.removed_partitions()
        if not removed:
            return df
        keys = [f"{m.isoformat()}|{b}" for m, b in removed]
        tag = F.concat(F.col("event_month").cast("string"), F.lit(f"|{store}"), F.col("batch_id"))
        return df.where(~tag.isin(keys))

    def stored_events(self) -> DataFrame:
        """Hot events with their partition columns (event_month, batch_id)."""
        return self._live(self._read(schemas.STORED_EVENTS, self.path("events")))

    def events(self) -> DataFrame:
        """Hot events in the event table's columns."""
        return self.stored_events().select(*schemas.EVENT_COLUMNS)

    def stored_archive(self) -> DataFrame:
        return self._live(self._read(schemas.STORED_ARCHIVE, self.path("archive")), ARCHIVE_RECORD)

    def archive(self) -> DataFrame:
        return self.stored_archive().select(*[f.name for f in schemas.ARCHIVED_EVENTS.fields])

    def has_event_store(self) -> bool:
        return self.exists(self.path("events"))

    @staticmethod
    def _partitioned_write(df: DataFrame, path: str, sort_cols: list[str]) -> None:
        """Dynamic-overwrite write by (event_month, batch_id).

        Rows are range-partitioned on the partition columns plus tenant and time, so a
        large month is spread over many tasks (no single task writes a whole month)
        and every file holds a sorted run of tenants and times, which gives tight
        row-group statistics for tenant and time filters. The number of ranges follows
        the session's shuffle partitions, and adaptive execution may merge small ones.
        """
        (
            df.repartitionByRange("event_month", "batch_id", *sort_cols)
            .sortWithinPartitions("event_month", "batch_id", *sort_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_month", "batch_id")
            .parquet(path)
        )

    def write_events(self, events: DataFrame, batch_id: F.Column | str) -> None:
        """Store events under their UTC month and the given load id (a literal or a
        column). Writing the same load again replaces only that load's files."""
        load = F.lit(batch_id) if isinstance(batch_id, str) else batch_id
        out = events.select(*schemas.EVENT_COLUMNS, load.cast("string").alias("batch_id")).withColumn(
            "event_month", month_start("event_time"))
        self._partitioned_write(out, self.path("events"), ["tenant_id", "event_time"])
        removed = set(self.removed_partitions())
        if removed:  # a partition that was removed and is written again is live again
            written = {(r["event_month"], r["batch_id"]) for r in out.select("event_month", "batch_id").distinct().collect()}
            self._record({REWRITTEN: sorted(removed & written)}, dt.datetime.now(dt.timezone.utc))

    def write_archive(self, archived: DataFrame, batch_id: F.Column | str) -> None:
        load = F.lit(batch_id) if isinstance(batch_id, str) else batch_id
        out = archived.select(*[f.name for f in schemas.ARCHIVED_EVENTS.fields]).withColumn(
            "event_month", month_start("event_time")).withColumn("batch_id", load)
        self._partitioned_write(out, self.path("archive"), ["tenant_id", "event_time"])

    def live_partitions(self, months: list[dt.date]) -> list[tuple[dt.date, str]]:
        """(month, load) partitions currently in the hot store for ``months``."""
        if not months:
            return []
        rows = (
            self.stored_events().where(F.col("event_month").isin(months))
            .select("event_month", "batch_id").distinct().collect()
        )
        return [(r["event_month"], r["batch_id"]) for r in rows]

    def remove_months(self, months: list[dt.date], action: str, at: dt.datetime) -> int:
        """Take every current partition of ``months`` out of the hot store."""
        return self.remove_partitions(self.live_partitions(months), action, at)

    def remove_partitions(self, parts: list[tuple[dt.date, str]], action: str, at: dt.datetime) -> int:
        """Take the given (month, load) partitions out of the hot store."""
        self._record({action: parts}, at)
        return len(parts)

    def compact_month(self, month: dt.date) -> int:
        """Rewrite the loads of a month as one, so that many small files become few large
        ones, and return how many loads it replaced. Unfinished loads stay apart: their retry
        replaces their rows."""
        unfinished = {*self.unfinished_loads(), self.replay_load()}
        parts = [(m, b) for m, b in self.live_partitions([month]) if b not in unfinished]
        if len(parts) < 2:
            return 0
        rows = self.stored_events().where(
            (F.col("event_month") == F.lit(month)) & F.col("batch_id").isin([b for _, b in parts]))
        self.replace_partitions("events", parts, rows, [month], COMPACTED)
        return len(parts)

    def replace_partitions(self, store: str, parts: list[tuple[dt.date, str]], rows: DataFrame,
                           months: list[dt.date], action: str) -> None:
        """Put ``rows``, all of ``months``, in the place of the (month, load) partitions
        ``parts`` of ``store`` ('events' or 'archive').

        The rows are a new load, hidden while it is written. One record then shows it and hides
        ``parts``, so readers never see a row twice or miss one, and a failed attempt leaves
        nothing visible."""
        now = dt.datetime.now(dt.timezone.utc)
        load = f"{action.lower()}-{run_id(now)}-{uuid.uuid4().hex[:12]}"
        prefix = ARCHIVE_RECORD if store == "archive" else ""
        new = [(m, prefix + load) for m in months]
        self._record({IN_PROGRESS: new}, now)
        self._partitioned_write(rows.withColumn("batch_id", F.lit(load)), self.path(store), ["tenant_id", "event_time"])
        self._record({REWRITTEN: new, action: [(m, prefix + b) for m, b in parts]}, now)

    def _record(self, actions: dict[str, list[tuple[dt.date, str]]], at: dt.datetime) -> None:
        """Append a record for each partition. Each call writes one file in its own folder,
        named by the clock, so its records appear together, are never replaced, and the
        newest one of a partition is known."""
        run = f"{run_id(dt.datetime.now(dt.timezone.utc))}-{uuid.uuid4().hex[:8]}"
        rows = [(m, b, at, action, run) for action, parts in actions.items() for m, b in parts]
        if not rows:
            return
        self.spark.createDataFrame(rows, REMOVED).coalesce(1).write.mode("append").partitionBy("run").parquet(
            self.path("events_removed"))

    # --- ingest bookkeeping ---------------------------------------------------------

    def ingest_log(self) -> DataFrame:
        return self._read(INGEST_LOG, self.path("ingest_log"))

    def ingest_intents(self) -> DataFrame:
        return self._read(INGEST_INTENTS, self.path("ingest_intents"))

    def unfinished_loads(self) -> list[str]:
        """Loads with an intent record but no commit record (one row per load)."""
        open_ = self.ingest_intents().select("load_id").distinct().join(
            self.ingest_log().select("load_id").distinct(), "load_id", "left_anti")
        return sorted(r["load_id"] for r in open_.collect())

    def write_by_load(self, name: str, df: DataFrame) -> None:
        """Replace this load's partition of a bookkeeping table (idempotent per load)."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(self.path(name)))

    def read_by_load(self, name: str, schema: T.StructType, load_id: str) -> DataFrame:
        """One load's partition of a bookkeeping table."""
        return self._read(schema, self.path(name)).where(F.col("load_id") == load_id)

    def quarantine(self) -> DataFrame:
        """Rejected envelopes: what the last replay left and what loads added since."""
        added = self._read(QUARANTINE, self.path(self._additions("quarantine")))
        return self.read_version("quarantine", QUARANTINE).unionByName(added)

    def add_to_quarantine(self, rejected: DataFrame) -> None:
        """Set a load's rejected envelopes aside. Adding a load again replaces it."""
        self.write_by_load(self._additions("quarantine"), rejected)

    def replay_load(self) -> str:
        """The load id of the next quarantine replay, the same until one has finished."""
        return f"replay-{self.current_version('quarantine') or 0:08d}"

    # --- loading a folder of source tables -------------------------------------------

    def load_source_tables(self, tables, batch_id: str = "initial") -> None:
        """Import a folder of source tables (a snapshot or an initial export) into
        this warehouse: events and archive by month, the other tables as version 1."""
        self.write_events(tables.events, batch_id)
        self.write_archive(tables.archive, batch_id)
        self.publish("users", tables.users)
        self.publish("tenants", tables.tenants)
        self.publish("ledger", tables.ledger.withColumn("batch_id", F.lit(batch_id)))
