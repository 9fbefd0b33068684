"""Physical plans: pruning reaches the scan, no Python UDF or cartesian product on
the event path, and the aggregations are pre-aggregated before their shuffle."""

from __future__ import annotations

import datetime as dt

import pytest

from row_checks import data_dir
from eventfold.operators import analytics
from eventfold.plans import  reports
from eventfold.sources.tables import SourceTables
from eventfold.sources.warehouse import Warehouse

UTC = dt.timezone.utc


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "daily_active_users", "daily_revenue", "weekly_cohort_retention", "funnel", "top_users",
    "session_flags", "first_event_per_user", "lapsed_users", "dedup_envelopes", "validate_envelopes",
])
def test_no_python_or_cartesian(spark, name):
    plan = plan_of(getattr(reports, name)(spark, data_dir("sf0.001")))
    for banned in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plans {banned}"


def test_range_scan_prunes_months_and_pushes_filters(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write_events(SourceTables(spark, data_dir("sf0.001")).events, "initial")
    df = analytics.count_events_in_range(wh.stored_events(), dt.datetime(2026, 4, 1, tzinfo=UTC),
                                         dt.datetime(2026, 5, 1, tzinfo=UTC), "some-tenant")
    plan = plan_of(df)
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "event_month" in partition_filters and "2026-04-01" in partition_filters
    assert "2026-05-01" not in partition_filters  # a range ending on a month boundary reads one month
    assert "EqualTo(tenant_id,some-tenant)" in pushed and "event_time" in pushed
    read_schema = plan.split("ReadSchema: ", 1)[1].split(",", 2)
    assert "properties" not in "".join(read_schema)


def test_top_users_limits_before_the_shuffle(spark):
    plan = plan_of(reports.top_users(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_first_events_compare_few_whole_rows(spark):
    events = SourceTables(spark, data_dir("sf0.01")).events
    firsts = analytics.first_event_per_user(events).count()
    assert firsts <= analytics.first_event_candidates(events).count() < 1.1 * firsts < events.count() / 10
    assert "SortMergeJoin" not in plan_of(analytics.first_event_per_user(events))


def test_distinct_counts_pre_aggregate(spark):
    plan = plan_of(reports.daily_active_users(spark, data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 3


def test_dedup_collapses_copies_before_the_shuffle(spark):
    plan = plan_of(reports.dedup_envelopes(spark, data_dir("sf0.001")))
    assert "partial_min" in plan
    lines = plan.splitlines()
    partial = max(i for i, line in enumerate(lines) if "partial_min" in line)
    exchange = min(i for i, line in enumerate(lines) if "Exchange hashpartitioning(event_id" in line)
    assert partial > exchange  # printed below the exchange: runs on the map side


def test_dedup_meets_a_large_ledger_after_collapsing_copies(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_of(reports.dedup_envelopes(spark, data_dir("sf0.001"))).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    join = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
    assert join < next(i for i, line in enumerate(lines) if "partial_min" in line)  # printed below the join: runs first


@pytest.mark.parametrize("name", ["dedup_envelopes", "check_tenant_writes", "validate_envelopes",
                                  "rejection_summary"])
def test_payloads_are_parsed_once(spark, name):
    assert plan_of(getattr(reports, name)(spark, data_dir("sf0.001"))).count("from_json(") == 1
