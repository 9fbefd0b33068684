"""Read-only report jobs over a folder of source tables.

Each job takes the session and the folder that holds ``<table>.parquet`` datasets and
returns a lazy DataFrame; nothing runs until the caller acts on it. Parameters that
the reports were specified with (reporting clock, windows, k) are keyword defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators import analytics, catalog, envelopes, journeys, lapse_risk, lifecycle, rollups, tenancy
from eventfold.sources.tables import SourceTables
from eventfold.sources.warehouse import Warehouse

UTC = dt.timezone.utc
SERVICE_ACCOUNT = "svc-batch-sync"


def service_account_tenant(tables: SourceTables, user_id: str = SERVICE_ACCOUNT) -> str | None:
    """The tenant that owns the shared service account (a single-value lookup)."""
    row = tables.users.where(F.col("user_id") == user_id).select("tenant_id").limit(1).collect()
    return row[0]["tenant_id"] if row else None


def hot_and_archived(tables: SourceTables) -> DataFrame:
    """Hot and archived events together; the two cover disjoint months."""
    return tables.events.unionByName(tables.archive.drop("archived_at"))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_active_users(SourceTables(spark, root).events)


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return rollups.weekly_active_users(SourceTables(spark, root).events)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_revenue(SourceTables(spark, root).events)


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_event_counts(SourceTables(spark, root).events)


def weekly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return rollups.weekly_cohort_retention(t.users, t.events)


def daily_tenant_summary(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.daily_tenant_summary(t.events, t.tenants)


def dau_hot_and_archive(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_active_users(hot_and_archived(SourceTables(spark, root)))


def retention_hot_and_archive(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return rollups.weekly_cohort_retention(t.users, hot_and_archived(t))


def revenue_hot_and_archive(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.revenue_by_tenant(hot_and_archived(t), t.tenants)


def dau_live(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.dau_live(t.events, t.tenants)


def dau_rolling_avg(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dau_rolling_avg(rollups.daily_active_users(SourceTables(spark, root).events))


def funnel(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.funnel(t.events, t.tenants)


def retention_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.retention_report(t.users, t.events, t.tenants)


def top_users(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.top_users(t.events, t.tenants, k)


def event_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.event_distribution(t.events, t.tenants)


def revenue_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.revenue_by_tenant(t.events, t.tenants)


def lapsed_users(spark: SparkSession, root: str,
                 as_of: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=UTC), days: int = 30) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.lapsed_users(t.users, t.events, t.tenants, as_of, days)


def cross_tenant_users(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cross_tenant_users(SourceTables(spark, root).users)


def first_event_per_user(spark: SparkSession, root: str) -> DataFrame:
    return analytics.first_event_per_user(SourceTables(spark, root).events)


def session_flags(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    return analytics.session_flags(SourceTables(spark, root).events, gap_minutes)


def user_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """The sessions table: one row for each visit of a user."""
    return analytics.user_sessions(SourceTables(spark, root).events, gap_minutes)


def above_average_spenders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.above_average_spenders(SourceTables(spark, root).events)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_active_users(SourceTables(spark, root).events)


def tenant_event_scope(spark: SparkSession, root: str) -> DataFrame:
    """The service account's tenant's events, as a reader scoped to it sees them."""
    t = SourceTables(spark, root)
    return analytics.tenant_scope(t.events, service_account_tenant(t))


def count_tenant_range(wh: Warehouse, tenant_id: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Events of a tenant in ``[start, end)``, read from the months that overlap it only."""
    months = F.col("event_month").between(F.trunc(F.lit(start.date()), "month"), F.lit(end.date()))
    return analytics.count_events_in_range(wh.stored_events().where(months), start, end, tenant_id)


def funnel_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The signup funnel by weekly cohort, over hot and archived events."""
    t = SourceTables(spark, root)
    needed = ["tenant_id", "user_id", "event_name"]
    return analytics.funnel_by_cohort(t.events.select(needed).union(t.archive.select(needed)), t.users, t.tenants)


def tenant_activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """When each tenant's events arrive in the week."""
    return analytics.tenant_activity_heatmap(SourceTables(spark, root).events)


def next_events(spark: SparkSession, root: str) -> DataFrame:
    """What users do next within a visit."""
    return journeys.next_events(SourceTables(spark, root).events)


def revenue_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Purchases by the marketing campaign that last brought their user."""
    return journeys.revenue_by_campaign(SourceTables(spark, root).events)


def score_lapse_risk(spark: SparkSession, root: str,
                     at: dt.datetime = dt.datetime(2026, 8, 25, tzinfo=UTC), days: int = 30) -> DataFrame:
    """The chance of each active user to lapse within the next ``days`` days."""
    return lapse_risk.score_lapse_risk(SourceTables(spark, root).events, at, days)


def property_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Which properties each tenant's events carry, and of which types."""
    return catalog.property_catalog(SourceTables(spark, root).events)


def month_inventory(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.month_inventory(SourceTables(spark, root).events)


def month_inventory_hot_and_archive(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return lifecycle.month_inventory_hot_and_archive(t.events, t.archive)


def lifecycle_status(spark: SparkSession, root: str,
                     as_of: dt.datetime = dt.datetime(2026, 10, 1, 3, tzinfo=UTC),
                     retain_months: int = 12) -> DataFrame:
    return lifecycle.lifecycle_status(SourceTables(spark, root).events, as_of, retain_months)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return tenancy.check_constraints(t.tenants, t.users, t.events, t.archive, t.ledger)


# --- envelopes -----------------------------------------------------------------------

def decode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return envelopes.decode_envelopes(SourceTables(spark, root).envelopes)


def validate_envelopes(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    validated = envelopes.validate_envelopes(envelopes.decode_envelopes(t.envelopes), t.tenants)
    return validated.select("batch_id", "event_id", "tenant_id", "user_id", "event_name", "event_time",
                            "reject_reason")


def dedup_envelopes(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return envelopes.dedup_envelopes(envelopes.decode_envelopes(t.envelopes), t.ledger)


def check_tenant_writes(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes the service account's tenant may not write."""
    t = SourceTables(spark, root)
    return tenancy.check_tenant_writes(envelopes.decode_envelopes(t.envelopes), service_account_tenant(t))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return envelopes.rejection_summary(
        envelopes.validate_envelopes(envelopes.decode_envelopes(t.envelopes), t.tenants)
    )
