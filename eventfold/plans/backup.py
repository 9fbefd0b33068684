"""Snapshots, restores, integrity checks and tenant exports.

A snapshot is a folder of source tables (``<name>.parquet`` each), the same format
bulk loads read. Copies are reconciled by row count and an order-independent
fingerprint of every row, computed by executors in one pass per table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold import schemas
from eventfold.functions.columns import month_start
from eventfold.operators.common import USER_KEY
from eventfold.plans.publish import refresh_rollups
from eventfold.sources.tables import SourceTables, read_table
from eventfold.sources.warehouse import ROLLUP_NAMES, Warehouse

RECONCILE = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("src_rows", T.LongType()),
    T.StructField("dst_rows", T.LongType()), T.StructField("matches", T.BooleanType()),
])


def row_fingerprint(df: DataFrame, *by: str) -> DataFrame:
    """Row count and two order-independent sums of 64-bit row hashes, of all rows or for each
    value of the columns ``by``.

    Each row is rendered as JSON with its columns in name order and timestamps to the
    microsecond (NULL fields are omitted, so a NULL moving between columns changes
    the text), hashed twice, and the hashes are summed as exact decimals, which never
    overflow. Equal multisets of rows give equal fingerprints; repeated rows count.
    """
    cols = sorted(df.columns)
    text = F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return df.select(*by, text.alias("_j")).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64("_j").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(F.concat(F.lit("#"), "_j")).cast("decimal(38,0)")).alias("h2"),
    )


def reconcile(name: str, src: DataFrame, dst: DataFrame) -> tuple[str, int, int, bool]:
    """(table name, source rows, copy rows, whether the fingerprints agree)."""
    a, b = row_fingerprint(src).first(), row_fingerprint(dst).first()
    same = a["rows"] == b["rows"] and (a["h1"] or 0) == (b["h1"] or 0) and (a["h2"] or 0) == (b["h2"] or 0)
    return (name, int(a["rows"]), int(b["rows"]), bool(same))


def changed_months(before: DataFrame, after: DataFrame) -> list[dt.date]:
    """UTC months of event_time whose rows differ between two tables of events. Only one
    fingerprint for each month is shuffled."""
    months = [row_fingerprint(df.withColumn("event_month", month_start("event_time")), "event_month")
              for df in (before, after.select(*before.columns))]
    both = months[0].unionByName(months[1])
    rows = both.groupBy(*both.columns).count().where("count = 1").select("event_month").distinct().collect()
    return sorted(r["event_month"] for r in rows)


def differences(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Rows present more often on one side than the other (multiset difference),
    tagged with the side. Costs a shuffle of both tables, so it is only run to
    explain a failed fingerprint."""
    cols = sorted(src.columns)
    only_src = src.select(*cols).exceptAll(dst.select(*cols)).withColumn("side", F.lit("source"))
    only_dst = dst.select(*cols).exceptAll(src.select(*cols)).withColumn("side", F.lit("copy"))
    return only_src.unionByName(only_dst)


def _mismatch_message(what: str, pairs: list[tuple[str, DataFrame, DataFrame]]) -> str:
    parts = []
    for name, a, b in pairs:
        n = differences(a, b).count()
        parts.append(f"{name} ({n} differing rows)")
    return f"{what}: {', '.join(parts)}"


def snapshot_tables(spark: SparkSession, src_root: str, dst_root: str) -> DataFrame:
    """Copy every source table unchanged to ``dst_root`` (a new folder) and reconcile
    each copy with its source. Fails when any table does not match."""
    src = SourceTables(spark, src_root)
    rows = []
    for name in schemas.SOURCE_TABLES:
        src.table(name).write.mode("errorifexists").parquet(f"{dst_root.rstrip('/')}/{name}.parquet")
        rows.append(reconcile(name, src.table(name), read_table(spark, dst_root, name)))
    report = spark.createDataFrame(rows, RECONCILE)
    bad = [r[0] for r in rows if not r[3]]
    if bad:
        raise RuntimeError(_mismatch_message("snapshot does not match its source",
                                             [(n, src.table(n), read_table(spark, dst_root, n)) for n in bad]))
    return report


def restore_snapshot(spark: SparkSession, snapshot_root: str, target_root: str, verify_only: bool = False,
                     run_time: dt.datetime | None = None) -> DataFrame:
    """Restore a snapshot into ``target_root`` (a fresh location; live tables are never
    overwritten): the tables are copied to ``<target>/tables`` and reconciled with
    the snapshot, then loaded into a warehouse at ``<target>/warehouse`` whose rollups
    are rebuilt and whose integrity is checked. ``verify_only`` compares an existing
    restore without copying. Fails on any mismatch."""
    target = target_root.rstrip("/")
    tables_root = f"{target}/tables"
    snap = SourceTables(spark, snapshot_root)
    if not verify_only:
        for name in schemas.SOURCE_TABLES:
            snap.table(name).write.mode("errorifexists").parquet(f"{tables_root}/{name}.parquet")
    rows = [reconcile(name, snap.table(name), read_table(spark, tables_root, name)) for name in schemas.SOURCE_TABLES]
    bad = [r[0] for r in rows if not r[3]]
    if bad:
        raise RuntimeError(_mismatch_message("restore does not match the snapshot",
                                             [(n, snap.table(n), read_table(spark, tables_root, n)) for n in bad]))
    if not verify_only:
        wh = Warehouse(spark, f"{target}/warehouse")
        wh.load_source_tables(SourceTables(spark, tables_root))
        refresh_rollups(wh, "all", run_time=run_time)
        require_integrity(wh)
    return spark.createDataFrame(rows, RECONCILE)


def require_integrity(wh: Warehouse) -> None:
    """Fail if any health check of the warehouse fails."""
    failed = [r["check_name"] for r in verify_integrity(wh).collect() if not r["passed"]]
    if failed:
        raise RuntimeError(f"the warehouse fails integrity checks: {', '.join(failed)}")


def verify_integrity(wh: Warehouse) -> DataFrame:
    """Health checks: table row counts (repeats included), presence of the event
    store, and how many of the four rollups are published. Failures are reported."""
    spark = wh.spark
    counts = [
        ("tenant_count", wh.tenants()), ("user_count", wh.users()),
        ("event_count", wh.events()), ("archive_count", wh.archive()),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("observed")).select(F.lit(n).alias("check_name"), "observed")
             for n, df in counts]
    observed = reduce(DataFrame.unionByName, parts).collect()
    rows = [(r["check_name"], int(r["observed"]),
             r["observed"] > 0 if r["check_name"] == "tenant_count" else True) for r in observed]
    has_store = 1 if wh.has_event_store() else 0
    rows.append(("events_location", has_store, has_store == 1))
    published = sum(1 for n in ROLLUP_NAMES if wh.current_version(f"rollups/{n}") is not None)
    rows.append(("rollups_populated", published, published == len(ROLLUP_NAMES)))
    return spark.createDataFrame(rows, "check_name string, observed bigint, passed boolean")


# --- exports -------------------------------------------------------------------------

def _profiles(users: DataFrame) -> DataFrame:
    return users.select(*USER_KEY, "email", "display_name", F.col("metadata").alias("user_metadata")).dropDuplicates(USER_KEY)


def tenant_export_rows(events: DataFrame, users: DataFrame, tenant_id: str) -> DataFrame:
    """A tenant's events with the user's profile attached (NULL when the user has no
    profile). Both sides are filtered to the tenant before the join."""
    if not tenant_id:
        raise ValueError("no tenant given for an export")
    mine = events.where(F.col("tenant_id") == F.lit(tenant_id))
    profiles = _profiles(users.where(F.col("tenant_id") == F.lit(tenant_id)))
    return mine.join(profiles, USER_KEY, "left").select(*events.columns, "email", "display_name", "user_metadata")


def export_version(spark: SparkSession, out_root: str) -> str:
    """Folder of the next export under ``out_root``. Exports are versioned like the
    warehouse's mutable tables: the newest version with a commit marker is the
    current export and replaces earlier ones for readers; nothing earlier is
    deleted."""
    versions = Warehouse(spark, out_root)
    existing = versions.versions(versions.root)
    return versions.path(f"v={(existing[-1] + 1) if existing else 1:08d}")


def current_export(spark: SparkSession, out_root: str) -> str | None:
    """Folder of the newest committed export under ``out_root``, if any."""
    w = Warehouse(spark, out_root)
    v = w.current_version("")
    return None if v is None else w.path(f"v={v:08d}")


def export_tenant(events: DataFrame, users: DataFrame, tenant_id: str, out_root: str) -> DataFrame:
    """Write one tenant's export as the new current version under ``out_root`` and
    return what was written."""
    spark = events.sparkSession
    rows = tenant_export_rows(events, users, tenant_id)
    target = export_version(spark, out_root)
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def export_all_tenants(events: DataFrame, users: DataFrame, tenants: DataFrame, out_root: str) -> DataFrame:
    """Every known tenant's export in its own folder ``tenant_id=<id>`` of a new
    export version under ``out_root``, which replaces earlier exports; tenants
    without events get an empty folder. One write, partitioned by tenant, covers
    all tenants with events."""
    spark = events.sparkSession
    known = tenants.select("tenant_id").distinct()
    rows = events.join(known, "tenant_id", "left_semi").join(_profiles(users), USER_KEY, "left").select(
        *events.columns, "email", "display_name", "user_metadata")
    target = export_version(spark, out_root)
    # Range partitioning on (tenant, time) splits a large tenant over many tasks and
    # keeps each task's files to a few tenants.
    (rows.repartitionByRange("tenant_id", "event_time").sortWithinPartitions("tenant_id", "event_time")
     .write.mode("errorifexists").partitionBy("tenant_id").parquet(target))
    written = spark.read.schema(rows.schema).option("basePath", target).parquet(target)
    counts = written.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("exported_rows"))
    report = known.join(counts, "tenant_id", "left").select(
        "tenant_id", F.coalesce("exported_rows", F.lit(0)).cast("bigint").alias("exported_rows"))
    out = Warehouse(spark, target)
    for r in report.where("exported_rows = 0").collect():
        out.make_folder(f"tenant_id={r['tenant_id']}")
    return report
