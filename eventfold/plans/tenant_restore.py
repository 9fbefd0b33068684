"""Restore of one tenant from a snapshot, while all other tenants stay as they are now.

Tenants share the files of a month. A month in which the tenant's rows differ from the
snapshot is therefore written again: the other tenants' rows as they are, the tenant's from
the snapshot. Months that agree are not touched.

Every step compares the live tables with the snapshot and writes only what differs, so a run
that stops midway is completed by running it again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.plans.backup import changed_months, reconcile
from eventfold.plans.ingest import finish_open_loads
from eventfold.plans.maintenance import archive_is_unfinished
from eventfold.plans.publish import refresh_rollups
from eventfold.sources.tables import SourceTables
from eventfold.sources.warehouse import Warehouse

RESTORED = "RESTORED"


def live_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The warehouse's tables under the names that snapshots give them."""
    return {"tenants": wh.tenants(), "user_profiles": wh.users(), "event_log": wh.events(),
            "event_archive": wh.archive(), "dedup_ledger": wh.ledger().drop("batch_id")}


def restore_tenant(wh: Warehouse, snapshot: SourceTables, tenant_id: str,
                   run_time: dt.datetime | None = None) -> DataFrame:
    """Replace the tenant's rows in all five tables with those of ``snapshot``, then refresh
    the rollups. What the tenant gained since is gone, its ledger ids too, so the same
    envelopes are accepted again if they are sent again.

    Returns table_name, tenant_rows and other_rows. Fails before any change if the snapshot
    does not hold the tenant, if another tenant uses its slug by now, or if a replay of the
    quarantine or an archive run is unfinished; fails after the writes if a restored row differs."""
    mine = F.col("tenant_id").eqNullSafe(F.lit(tenant_id))
    saved = {name: snapshot.table(name).where(mine) for name in live_tables(wh)}
    _check(wh, saved["tenants"], tenant_id)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    finish_open_loads(wh, run_time, wh.tenants())

    _restore_months(wh, "events", wh.stored_events(), saved["event_log"], mine)
    _restore_months(wh, "archive", wh.stored_archive(), saved["event_archive"], mine)
    wh.publish("ledger", wh.ledger().where(~mine).unionByName(
        saved["dedup_ledger"].withColumn("batch_id", F.lit(RESTORED.lower()))))
    wh.publish("users", wh.users().where(~mine).unionByName(saved["user_profiles"]))
    wh.publish("tenants", wh.tenants().where(~mine).unionByName(saved["tenants"]))

    live = live_tables(wh)
    wrong = [name for name in live if not reconcile(name, saved[name], live[name].where(mine))[3]]
    if wrong:
        raise RuntimeError(f"restored rows of tenant {tenant_id} differ from the snapshot: {', '.join(wrong)}")
    refresh_rollups(wh, "all", run_time=run_time)
    counts = [df.agg(F.count_if(mine).alias("tenant_rows"), F.count_if(~mine).alias("other_rows"))
              .select(F.lit(name).alias("table_name"), "*") for name, df in live.items()]
    return reduce(DataFrame.unionByName, counts)


def _check(wh: Warehouse, saved: DataFrame, tenant_id: str) -> None:
    if saved.isEmpty():
        raise ValueError(f"the snapshot has no tenant {tenant_id}")
    others = wh.tenants().where(F.col("tenant_id") != tenant_id)
    if not others.join(saved.select("slug"), "slug", "left_semi").isEmpty():
        raise ValueError(f"another tenant uses the slug of tenant {tenant_id} by now")
    if not wh.stored_events().where(F.col("batch_id") == wh.replay_load()).isEmpty():
        raise RuntimeError("a replay of the quarantine is unfinished; repeat it first")
    if archive_is_unfinished(wh):
        raise RuntimeError("an archive run is unfinished; repeat it first")


def _restore_months(wh: Warehouse, store: str, stored: DataFrame, saved: DataFrame, mine: F.Column) -> None:
    """Make the tenant's rows of a store equal to ``saved``, one new load for all months that
    differ. Loads without rows of the tenant in these months stay as they are."""
    months = changed_months(saved, stored.where(mine))
    if not months:
        return
    old = stored.where(F.col("event_month").isin(months))
    loads = [r["batch_id"] for r in old.where(mine).select("batch_id").distinct().collect()]
    old = old.where(F.col("batch_id").isin(loads))
    parts = [tuple(r) for r in old.select("event_month", "batch_id").distinct().collect()]
    back = saved.withColumn("event_month", F.trunc(F.to_date("event_time"), "month")).where(
        F.col("event_month").isin(months))
    rows = old.where(~mine).drop("batch_id").unionByName(back)
    wh.replace_partitions(store, parts, rows, months, RESTORED)
