"""The tenant change feed against a sequential application of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter

import pytest

from row_checks import data_dir
from eventfold import schemas
from eventfold.operators import tenancy
from eventfold.sources.tables import SourceTables

PLANS = ("free", "pro", "enterprise")


def new_id(change_id: int) -> str:
    h = hashlib.md5(f"tenant-change:{change_id}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


def sequential(tenants, changes):
    state = {t["tenant_id"]: {k: t[k] for k in ("name", "slug", "plan_type", "is_active", "created_at", "updated_at")}
             for t in tenants}
    rejected = {}
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        tid = c["tenant_id"] or new_id(c["change_id"])
        if c["op"] == "delete":
            state.pop(tid, None)
            continue
        if c["plan_type"] is not None and c["plan_type"] not in PLANS:
            rejected[c["change_id"]] = "plan domain"
            continue
        if tid in state:
            row = dict(state[tid])
            for k in ("name", "slug", "plan_type", "is_active"):
                if c[k] is not None:
                    row[k] = c[k]
            row["updated_at"] = c["changed_at"]
        else:
            if c["name"] is None or c["slug"] is None:
                rejected[c["change_id"]] = "insert without name or slug"
                continue
            row = dict(name=c["name"], slug=c["slug"], plan_type=c["plan_type"] or "free",
                       is_active=True if c["is_active"] is None else c["is_active"],
                       created_at=c["changed_at"], updated_at=c["changed_at"])
        if any(o["slug"] == row["slug"] for k, o in state.items() if k != tid):
            rejected[c["change_id"]] = "slug collision"
            continue
        state[tid] = row
    result = sorted((tid, *row.values()) for tid, row in state.items())
    return result, rejected


def spark_result(tenants_df, changes_df):
    result, rejected, _deleted = tenancy.upsert_tenants(tenants_df, changes_df)
    cols = [f.name for f in schemas.TENANTS.fields]
    rows = sorted(tuple(r[c] for c in cols) for r in result.collect())
    return rows, {r["change_id"]: r["reason"] for r in rejected.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_feed_matches_sequential(spark, scale):
    t = SourceTables(spark, data_dir(scale))
    want = sequential(t.tenants.collect(), t.tenant_changes.collect())
    assert spark_result(t.tenants, t.tenant_changes) == want


def test_collisions_deletes_and_recreation(spark):
    ts = [dt.datetime(2026, 1, 1, h) for h in range(12)]
    # Made-up tenants and changes for the test.
    tenants = spark.createDataFrame([
        ("t1", "One", "one", "free", True, ts[0], ts[0]),
        ("t2", "Two", "two", "pro", True, ts[0], ts[0]),
    ], schemas.TENANTS)
    changes = spark.createDataFrame([
        (1, "t1", "upsert", None, "two", None, None, ts[1]),       # collides with t2
        (2, "t2", "upsert", None, "deux", None, None, ts[2]),      # frees 'two'
        (3, "t1", "upsert", None, "two", "Pro", None, ts[3]),      # plan outside the domain
        (4, "t1", "upsert", None, "two", None, None, ts[4]),       # now allowed
        (5, None, "upsert", "New", "deux", None, None, ts[5]),     # collides with t2
        (6, None, "upsert", "New", "new", None, None, ts[6]),      # inserted with a new id
        (7, "t2", "delete", None, None, None, None, ts[7]),
        (8, "t2", "upsert", "Two again", None, None, None, ts[8]), # insert without slug
        (9, "t2", "upsert", "Two again", "deux", None, False, ts[9]),
        (10, "t9", "delete", None, None, None, None, ts[10]),      # unknown tenant
        (11, "t1", "upsert", None, None, None, None, ts[11]),      # no-op update still stamps updated_at
    ], schemas.TENANT_CHANGES)
    want = sequential(tenants.collect(), changes.collect())
    got = spark_result(tenants, changes)
    assert got == want
    assert got[1] == {1: "slug collision", 3: "plan domain", 5: "slug collision", 8: "insert without name or slug"}
    deleted = tenancy.upsert_tenants(tenants, changes)[2]
    assert sorted(r["tenant_id"] for r in deleted.collect()) == ["t2"]


def test_unrelated_collisions_take_one_round(spark, monkeypatch):
    """Made-up: 50 new tenants claim slugs that others hold, and one pair swaps its slugs in vain."""
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)
    stored = [(f"t{i}", f"T{i}", f"slug-{i}", "free", True, day(0), day(0)) for i in range(52)]
    changes = [(i + 1, None, "upsert", "New", f"slug-{i}", None, None, day(50 - i)) for i in range(50)]
    changes += [(60, "t50", "upsert", None, "slug-51", None, None, day(1)), (61, "t51", "upsert", None, "slug-50", None, None, day(1))]
    tenants, feed = spark.createDataFrame(stored, schemas.TENANTS), spark.createDataFrame(changes, schemas.TENANT_CHANGES)
    rounds, fold = [], tenancy._timeline
    monkeypatch.setattr(tenancy, "_timeline", lambda *args: rounds.append(1) or fold(*args))
    assert spark_result(tenants, feed) == sequential(tenants.collect(), feed.collect())
    assert len(rounds) == 3  # the first fold, one round for all, and one for the second half of the swap
    plan = tenancy.upsert_tenants(tenants, feed)[0]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange SinglePartition" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
def test_usage_counts_under_the_plan_in_force_at_arrival(spark, scale):
    """Made-up: each tenant gets two events a microsecond before and one at the time of every change."""
    t = SourceTables(spark, data_dir(scale))
    tenants, changes = t.tenants.collect(), t.tenant_changes.collect()
    times = sorted({c["changed_at"] for c in changes})[:60]
    tenant_ids = sorted({r["tenant_id"] for r in tenants} | {c["tenant_id"] for c in changes if c["tenant_id"]})
    want, arrivals = Counter(), []
    for at, n in [(x - dt.timedelta(microseconds=1), 2) for x in times] + [(x, 1) for x in times]:
        state = {row[0]: row[3] for row in sequential(tenants, [c for c in changes if c["changed_at"] <= at])[0]}
        for tenant in tenant_ids:
            want[tenant, state.get(tenant)] += n
            arrivals += [(tenant, at)] * n
    events = spark.createDataFrame(arrivals, "tenant_id string, ingested_at timestamp")
    usage = tenancy.plan_usage(events, tenancy.plan_history(t.tenants, t.tenant_changes))
    assert {(r["tenant_id"], r["plan_type"]): r["events"] for r in usage.collect()} == want
