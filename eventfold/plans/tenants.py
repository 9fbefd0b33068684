"""Tenant maintenance jobs: the change feed, tenant deletion and plan usage.

The first two publish the users without those of deleted tenants first, and the tenants last. A run
that stops in between still finds the deleted tenants when it is repeated, so no user of
theirs is left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators import tenancy
from eventfold.schemas import PLAN_HISTORY
from eventfold.sources.warehouse import Warehouse


def apply_tenant_changes(wh: Warehouse, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the change feed to the current tenants and publish the result, the
    rejected changes with their reasons (``tenant_change_rejections``), and the users
    without those of every tenant the feed deleted. Returns (tenants, rejected)."""
    before = wh.tenants()
    result, rejected, deleted = tenancy.upsert_tenants(before, changes)
    _, _, users_left = tenancy.delete_tenants(before, wh.users(), deleted)
    wh.publish("users", users_left)
    wh.publish("tenant_change_rejections", rejected)
    wh.publish("tenants", result)
    return wh.tenants(), wh.read_version("tenant_change_rejections", rejected.schema)


def delete_tenants(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Delete the tenants named by 'delete' changes (if present) and their users.
    Events, archive and ledger rows stay. Returns tenant_id and users_removed."""
    tenants, users = wh.tenants(), wh.users()
    ids = tenancy.deleted_tenant_ids(tenants, changes)
    report, tenants_left, users_left = tenancy.delete_tenants(tenants, users, ids)
    rows = report.collect()
    wh.publish("users", users_left)
    wh.publish("tenants", tenants_left)
    return wh.spark.createDataFrame(rows, "tenant_id string, users_removed bigint")


def meter_plan_usage(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Publish each tenant's plan history (``plan_history``) and count the events that ingest
    loads brought by the plan in force when they arrived. The tenants are those before
    ``changes``; bulk-loaded events are not metered."""
    wh.publish("plan_history", tenancy.plan_history(wh.tenants(), changes))
    loads = wh.ingest_log().select(F.col("load_id").alias("batch_id")).distinct()
    events = wh.stored_events().join(loads, "batch_id", "left_semi")
    return tenancy.plan_usage(events, wh.read_version("plan_history", PLAN_HISTORY))
