"""Queries whose result is not stated in SQL, checked against plain Python versions
of the same rules, or against held-out accuracy bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from row_checks import data_dir
from eventfold.operators import analytics, rollups
from eventfold.plans import backup
from eventfold.sources.tables import SourceTables

RUN = dt.datetime(2026, 10, 2, tzinfo=dt.timezone.utc)


def test_approximate_dau_within_bound(spark):
    events = SourceTables(spark, data_dir("sf0.1")).events
    exact = {(r["tenant_id"], r["event_date"]): r["dau"] for r in rollups.daily_active_users(events).collect()}
    approx = {(r["tenant_id"], r["event_date"]): r["dau"]
              for r in analytics.approx_daily_active_users(events).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_export_replaces_earlier_export(spark, tmp_path):
    t = SourceTables(spark, data_dir("sf0.001"))
    tid = t.users.where(F.col("user_id") == "svc-batch-sync").first()["tenant_id"]
    out = str(tmp_path / "export")
    first = backup.export_tenant(t.events, t.users, tid, out).count()
    second = backup.export_tenant(t.events, t.users, tid, out).count()
    assert first == second == t.events.where(F.col("tenant_id") == tid).count()
    current = backup.current_export(spark, out)
    assert current.endswith("v=00000002") and spark.read.parquet(current).count() == first
    per_tenant = backup.export_all_tenants(t.events, t.users, t.tenants, str(tmp_path / "all")).collect()
    known = {r["tenant_id"] for r in t.tenants.collect()}
    assert {r["tenant_id"] for r in per_tenant} == known
    counts = {r["tenant_id"]: r["count"] for r in t.events.groupBy("tenant_id").count().collect()}
    assert all(r["exported_rows"] == counts.get(r["tenant_id"], 0) for r in per_tenant)


def test_envelope_files_in_three_formats(spark, tmp_path):
    from eventfold.sources.envelopes import read_envelope_files

    env = SourceTables(spark, data_dir("sf0.001")).envelopes
    want = sorted(tuple(r) for r in env.collect())
    for fmt in ("parquet", "json", "csv"):
        path = str(tmp_path / fmt)
        writer = env.write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        if fmt == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.format(fmt).save(path)
        got = sorted(tuple(r) for r in read_envelope_files(spark, path, fmt).collect())
        assert got == want, fmt
