"""Archive, expiry, purge, snapshots: rows are conserved, dry runs write nothing,
and mismatches fail loudly."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from row_checks import data_dir
from eventfold.operators import lifecycle as L
from eventfold.plans import backup, maintenance
from eventfold.sources.tables import SourceTables
from eventfold.sources.warehouse import Warehouse

AS_OF = dt.datetime(2026, 10, 1, 3, 0, tzinfo=dt.timezone.utc)


@pytest.fixture()
def wh(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path / "wh"))
    w.load_source_tables(SourceTables(spark, data_dir("sf0.001")))
    return w


def totals(w: Warehouse) -> dict:
    inv = L.month_inventory_hot_and_archive(w.stored_events(), w.stored_archive())
    return {r["partition_name"]: r["total_rows"] for r in inv.collect()}


def listing(root: str) -> list[str]:
    return sorted(os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs)


def test_run_lifecycle_conserves_rows_and_empties_old_months(wh):
    before = totals(wh)
    report = maintenance.run_lifecycle(wh, AS_OF).collect()
    assert totals(wh) == before
    cutoff = L.retention_cutoff(AS_OF)
    assert wh.stored_events().where(F.col("event_month") < F.lit(cutoff)).count() == 0
    moved = sum(r["rows_affected"] for r in report if r["step"] == "lifecycle_partition")
    assert wh.archive().where(F.col("archived_at") == F.lit(AS_OF)).count() == moved
    assert report[-1]["step"] == "purge_dedup"


def test_dry_runs_write_nothing(wh):
    before = listing(wh.root)
    maintenance.run_lifecycle(wh, AS_OF, dry_run=True).collect()
    maintenance.expire_months(wh, AS_OF, dry_run=True).collect()
    maintenance.archive_month(wh, dt.date(2025, 4, 1), AS_OF, dry_run=True).collect()
    assert listing(wh.root) == before


def test_archive_twice_keeps_both_copies(wh, spark):
    month = dt.date(2025, 4, 1)
    first = maintenance.archive_month(wh, month, AS_OF).first()["rows_archived"]
    with pytest.raises(ValueError):
        maintenance.archive_month(wh, month, AS_OF)  # the month is no longer hot
    late = wh.stored_events().where(F.col("event_month") == F.lit(dt.date(2025, 5, 1))).limit(3)
    moved_in = late.drop("event_month", "batch_id").withColumn(
        "event_time", F.lit(dt.datetime(2025, 4, 15, 12, 0)).cast("timestamp")).withColumn(
        "event_id", F.concat(F.lit("late-"), F.col("event_id")))
    wh.write_events(moved_in, "late-load")
    later = AS_OF + dt.timedelta(days=31)
    second = maintenance.archive_month(wh, month, later).first()["rows_archived"]
    assert second == 3
    archived = wh.stored_archive().where(F.col("event_month") == F.lit(month))
    assert archived.count() == first + second


def test_archive_missing_month_is_an_error(wh):
    with pytest.raises(ValueError):
        maintenance.archive_month(wh, dt.date(2001, 1, 1), AS_OF)


def test_expire_removes_only_eligible_months(wh):
    keep_before = wh.stored_events().where(F.col("event_month") >= F.lit(L.retention_cutoff(AS_OF))).count()
    dropped = maintenance.expire_months(wh, AS_OF).collect()
    assert dropped and all(r["action"] == "DROPPED" for r in dropped)
    assert wh.stored_events().count() == keep_before
    assert wh.stored_archive().count() == SourceTables(wh.spark, data_dir("sf0.001")).archive.count()


def test_purge_keeps_rows_exactly_on_the_cutoff(wh, spark):
    ledger = wh.ledger()
    cutoff = dt.datetime(2026, 9, 22, tzinfo=dt.timezone.utc)
    kept, removed = maintenance.purge_ledger(wh, cutoff + dt.timedelta(hours=48))
    assert kept.count() + removed == ledger.count()
    assert kept.where(F.col("received_at") < F.lit(cutoff)).count() == 0


def test_snapshot_detects_a_changed_copy(spark, tmp_path):
    root = data_dir("sf0.001")
    report = backup.snapshot_tables(spark, root, str(tmp_path / "snap"))
    assert all(r["matches"] for r in report.collect())
    src = SourceTables(spark, root)
    copy = src.events.withColumn("user_id", F.when(F.col("event_id") == src.events.first()["event_id"],
                                                   F.lit("someone-else")).otherwise(F.col("user_id")))
    name, a, b, same = backup.reconcile("event_log", src.events, copy)
    assert a == b and not same
    swapped = src.users.withColumn("email", F.col("display_name")).withColumn("display_name", F.col("email"))
    assert not backup.reconcile("user_profiles", src.users, swapped)[3]
    assert backup.differences(src.events, copy).groupBy("side").count().count() == 2


def test_restore_rebuilds_rollups_and_passes_integrity(spark, tmp_path):
    root = data_dir("sf0.001")
    backup.snapshot_tables(spark, root, str(tmp_path / "snap"))
    report = backup.restore_snapshot(spark, str(tmp_path / "snap"), str(tmp_path / "restore")).collect()
    assert len(report) == 7 and all(r["matches"] for r in report)
    checks = backup.verify_integrity(Warehouse(spark, str(tmp_path / "restore" / "warehouse"))).collect()
    assert all(r["passed"] for r in checks)
    again = backup.restore_snapshot(spark, str(tmp_path / "snap"), str(tmp_path / "restore"), verify_only=True)
    assert all(r["matches"] for r in again.collect())


def test_status_on_the_store_uses_file_sizes_and_skips_removed_months(wh):
    removed = dt.date(2025, 4, 1)
    wh.remove_months([removed], "DROPPED", AS_OF)
    rows = {r["partition_name"]: r for r in L.lifecycle_status(wh.stored_events(), AS_OF).collect()}
    assert L.partition_name(removed) not in rows
    assert rows and all(r["size_bytes"] and r["size_bytes"] > 0 for r in rows.values())
    assert rows["events_2025_09"]["status"] == "ELIGIBLE FOR ARCHIVAL"
    assert rows["events_2025_10"]["status"] == "HOT" and rows["events_2025_10"]["age_months"] == 12
