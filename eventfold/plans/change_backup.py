"""Backups of what changed since a full snapshot, and restores from both together.

A backup folder holds ``added/<table>.parquet`` and ``removed/<table>.parquet``. A changed row
is one removed and one added. Events are compared month by month first, by fingerprints. Months
that only one side has are taken whole, so only those that both have and that differ are shuffled
row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.columns import month_start
from eventfold.plans.backup import changed_months, reconcile, require_integrity
from eventfold.plans.publish import refresh_rollups
from eventfold.plans.tenant_restore import live_tables
from eventfold.sources.tables import SourceTables, read_table
from eventfold.sources.warehouse import Warehouse


def _of_months(df: DataFrame, months: list[dt.date]) -> DataFrame:
    return df.where(month_start("event_time").isin(months))


def _months_of(df: DataFrame) -> set[dt.date]:
    return {r["m"] for r in df.select(month_start("event_time").alias("m")).distinct().collect()}


def _copies_gained(saved: DataFrame, live: DataFrame) -> DataFrame:
    """Each row that one table has more often than the other, with how many more copies
    (``gained``) ``live`` has; fewer are negative. Both tables are shuffled once."""
    sides = live.withColumn("gained", F.lit(1)).unionByName(saved.withColumn("gained", F.lit(-1)))
    return sides.groupBy(*saved.columns).agg(F.sum("gained").cast("int").alias("gained")).where("gained <> 0")


def _copies(rows: DataFrame, copies: F.Column) -> DataFrame:
    """Each of ``rows`` as often as ``copies`` says, not at all if that is negative."""
    return rows.where(copies > 0).withColumn("gained", F.explode(F.array_repeat(F.lit(1), copies))).drop("gained")


def back_up_changes(wh: Warehouse, snapshot: SourceTables, out_root: str) -> None:
    """Write the rows that the live tables gained and lost since ``snapshot`` to ``out_root``, a
    new folder. Rows that came and went in between are in neither part; repeated rows count."""
    for name, live in live_tables(wh).items():
        saved = snapshot.table(name)
        live = live.select(*saved.columns)
        new, gone = live.limit(0), saved.limit(0)
        if "event_time" in saved.columns:
            months = changed_months(saved, live)
            saved, live = _of_months(saved, months), _of_months(live, months)
            before, after = _months_of(saved), _months_of(live)
            new, gone = _of_months(live, list(after - before)), _of_months(saved, list(before - after))
            saved, live = _of_months(saved, list(before & after)), _of_months(live, list(before & after))
        staging = wh.staging_path(f"changes-{name}")
        try:
            _copies_gained(saved, live).write.mode("errorifexists").parquet(staging)
            changes = wh.spark.read.parquet(staging)
            added, removed = _copies(changes, F.col("gained")), _copies(changes, -F.col("gained"))
            added.unionByName(new).write.mode("errorifexists").parquet(f"{out_root}/added/{name}.parquet")
            removed.unionByName(gone).write.mode("errorifexists").parquet(f"{out_root}/removed/{name}.parquet")
        finally:
            wh.remove_own(staging)


def restore_changes(snapshot: SourceTables, backup_root: str, target_root: str) -> Warehouse:
    """Build the tables of ``snapshot`` with the changes of a backup in a new warehouse at
    ``target_root``, refresh its rollups and check its integrity."""
    wh = Warehouse(snapshot.spark, target_root)
    tables = {}
    for name in live_tables(wh):
        saved = snapshot.table(name)
        added, removed = (read_table(wh.spark, f"{backup_root}/{part}", name) for part in ("added", "removed"))
        kept = saved.exceptAll(removed)
        if "event_time" in saved.columns:  # months that lost nothing are taken over as they are, lost ones left out
            touched = list(_months_of(removed))
            partly = changed_months(removed, _of_months(saved, touched))
            kept = saved.where(~month_start("event_time").isin(touched)).unionByName(
                _of_months(saved, partly).exceptAll(_of_months(removed, partly)))
        tables[name] = kept.unionByName(added)
    wh.write_events(tables["event_log"], "restored")
    wh.write_archive(tables["event_archive"], F.lit("restored"))
    wh.publish("users", tables["user_profiles"])
    wh.publish("tenants", tables["tenants"])
    wh.publish("ledger", tables["dedup_ledger"].withColumn("batch_id", F.lit("restored")))
    refresh_rollups(wh, "all")
    require_integrity(wh)
    return wh


def prove_backup(live: Warehouse, snapshot: SourceTables, backup_root: str, target_root: str) -> DataFrame:
    """Restore snapshot and changes to a new location and fail if any table differs from the live
    one. Returns table_name, added_rows, removed_rows and restored_rows."""
    restored = live_tables(restore_changes(snapshot, backup_root, target_root))
    checks = [reconcile(name, df, restored[name]) for name, df in live_tables(live).items()]
    wrong = [name for name, _, _, same in checks if not same]
    if wrong:
        raise RuntimeError(f"restored tables differ from the live ones: {', '.join(wrong)}")
    size = {(part, name): read_table(live.spark, f"{backup_root}/{part}", name).count()
            for part in ("added", "removed") for name in restored}
    return live.spark.createDataFrame(
        [(name, size["added", name], size["removed", name], rows) for name, _, rows, _ in checks],
        "table_name string, added_rows bigint, removed_rows bigint, restored_rows bigint")
