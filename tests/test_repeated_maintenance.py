"""Jobs that are repeated, or run twice with one clock, keep every row exactly once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventfold import schemas
from eventfold.functions.columns import percent
from eventfold.operators.analytics import SCAN_TENANT_RANGE_SQL
from eventfold.plans import daily, maintenance, reports, tenants
from eventfold.sources.tables import SourceTables
from eventfold.sources.warehouse import Warehouse
from row_checks import assert_same_rows, data_dir, duck

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 1, 3, 0, tzinfo=UTC)
APRIL, MAY = dt.date(2025, 4, 1), dt.date(2025, 5, 1)


@pytest.fixture()
def wh(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path / "wh"))
    w.load_source_tables(SourceTables(spark, data_dir("sf0.001")))
    return w


def rows(df, month) -> int:
    return df.where(F.col("event_month") == F.lit(month)).count()


def test_two_months_archived_with_one_clock_stay_archived(wh):
    april, may = rows(wh.stored_events(), APRIL), rows(wh.stored_events(), MAY)
    maintenance.archive_month(wh, APRIL, AS_OF)
    maintenance.archive_month(wh, MAY, AS_OF)
    assert (rows(wh.stored_events(), APRIL), rows(wh.stored_events(), MAY)) == (0, 0)
    assert (rows(wh.stored_archive(), APRIL), rows(wh.stored_archive(), MAY)) == (april, may)


def test_one_month_archived_twice_with_one_clock_keeps_both_copies(wh):
    april = rows(wh.stored_events(), APRIL)
    late = wh.events().where(F.to_date("event_time") >= MAY).limit(3).withColumn(
        "event_time", F.lit(dt.datetime(2025, 4, 9, tzinfo=UTC)))
    late = wh.spark.createDataFrame(late.collect(), late.schema)
    maintenance.archive_month(wh, APRIL, AS_OF)
    wh.write_events(late, "initial")  # the load that held the month before
    assert rows(wh.stored_events(), APRIL) == 3
    maintenance.archive_month(wh, APRIL, AS_OF)
    assert rows(wh.stored_events(), APRIL) == 0
    assert rows(wh.stored_archive(), APRIL) == april + 3


def test_expired_months_stay_away_when_another_is_archived(wh):
    maintenance.expire_months(wh, AS_OF)
    left = wh.stored_events().count()
    month = wh.stored_events().agg(F.min("event_month")).first()[0]
    moved = maintenance.archive_month(wh, month, AS_OF).first()["rows_archived"]
    assert wh.stored_events().count() == left - moved


def test_rows_written_again_after_a_removal_are_visible(wh):
    events = SourceTables(wh.spark, data_dir("sf0.001")).events
    wh.remove_months([APRIL], "DROPPED", AS_OF)
    assert wh.stored_events().count() < events.count()
    wh.write_events(events, "initial")
    assert wh.stored_events().count() == events.count()


def test_range_count_reads_only_the_months_of_the_range(wh):
    tables = SourceTables(wh.spark, data_dir("sf0.001"))
    tenant = reports.service_account_tenant(tables)
    counted = reports.count_tenant_range(wh, tenant, dt.datetime(2026, 4, 1, tzinfo=UTC), dt.datetime(2026, 5, 1, tzinfo=UTC))
    assert_same_rows(counted, duck(data_dir("sf0.001")), SCAN_TENANT_RANGE_SQL)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "event_month" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_percentages_are_rounded_once(spark):
    counts = spark.createDataFrame([(1, 20_001), (1, 20_000), (1, 3), (0, 5), (1, 0)], "part long, whole long")
    got = [r[0] for r in counts.select(percent(F.col("part"), F.col("whole"), 2)).collect()]
    assert got == [0.0, 0.01, 33.33, 0.0, None]


def test_compaction_keeps_every_row_once(spark, wh, tmp_path):
    tables = SourceTables(spark, data_dir("sf0.001"))
    for n in range(4):  # four more loads of made-up copies, with ids of their own
        more = tables.events.where(F.to_date("event_time") < MAY).withColumn("event_id", F.concat(F.lit(f"{n}-"), "event_id"))
        wh.write_events(more, f"load-{n}")
    ids = sorted(r[0] for r in wh.events().select("event_id").collect())
    assert wh.compact_month(APRIL) == 5
    assert wh.stored_events().where(F.col("event_month") == F.lit(APRIL)).select("batch_id").distinct().count() == 1
    assert sorted(r[0] for r in wh.events().select("event_id").collect()) == ids
    assert wh.compact_month(APRIL) == 0
    april = rows(wh.stored_events(), APRIL)
    assert maintenance.archive_month(wh, APRIL, AS_OF).first()["rows_archived"] == april
    assert rows(wh.stored_archive(), APRIL) == april and rows(wh.stored_events(), APRIL) == 0


def test_a_failed_compaction_changes_nothing(wh, monkeypatch):
    wh.write_events(wh.events().where(F.to_date("event_time") < MAY).limit(5).withColumn("event_id", F.uuid()), "late")
    before = wh.stored_events().count()
    record = Warehouse._record

    def failing(self, actions, at):
        if "COMPACTED" in actions:
            raise RuntimeError("simulated failure after the copy is written")
        record(self, actions, at)

    monkeypatch.setattr(Warehouse, "_record", failing)
    with pytest.raises(RuntimeError):
        wh.compact_month(APRIL)
    assert wh.stored_events().count() == before


@pytest.mark.parametrize("job", ["apply_tenant_changes", "delete_tenants"])
def test_a_repeated_tenant_job_leaves_no_users_of_deleted_tenants(wh, monkeypatch, job):
    tenant = wh.users().first()["tenant_id"]
    changes = wh.spark.createDataFrame([(1, tenant, "delete", None, None, None, None, AS_OF)], schemas.TENANT_CHANGES)
    publish, published = Warehouse.publish, []

    def stopping(self, name, df):
        if published:
            raise RuntimeError("simulated stop between the writes")
        published.append(name)
        return publish(self, name, df)

    with monkeypatch.context() as stop, pytest.raises(RuntimeError):
        stop.setattr(Warehouse, "publish", stopping)
        getattr(tenants, job)(wh, changes)
    getattr(tenants, job)(wh, changes)
    assert wh.tenants().where(F.col("tenant_id") == tenant).isEmpty()
    assert wh.users().where(F.col("tenant_id") == tenant).isEmpty()


def test_daily_cycle_reports_failed_checks(wh, caplog):
    envelopes = SourceTables(wh.spark, data_dir("sf0.001")).envelopes
    checks = {r["check_name"]: r["passed"] for r in daily.run_daily_cycle(wh, envelopes).collect()}
    assert checks.pop("rollups_populated") is False and all(checks.values())  # the weekly rollup is not published yet
    assert "rollups_populated" in caplog.text
    assert wh.rollup("daily_active_users").count() > 0
