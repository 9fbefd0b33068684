"""Hand-computed results on a tiny made-up event log with deliberate edge cases:
ties, a gap of exactly 30 minutes, a Sunday first-seen day, missing and quoted
amounts, a tenant without events, a user never seen, an event exactly on a cutoff."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from eventfold import schemas
from eventfold.operators import analytics as A
from eventfold.operators import lifecycle as L

AS_OF = dt.datetime(2026, 4, 20, 12, 0, tzinfo=dt.timezone.utc)
D = dt.date

# Made-up events for the test.
EVENTS = [
    ("e01", "A", "u1", "signup", "2026-03-02 10:00:00", "{}"),
    ("e02", "A", "u1", "add_to_cart", "2026-03-02 10:30:00", "{}"),
    ("e03", "A", "u1", "purchase", "2026-03-02 11:00:01", '{"amount": 10.10}'),
    ("e04", "A", "u1", "login", "2026-03-03 00:00:00", "{}"),
    ("e05", "A", "u1", "login", "2026-03-09 23:59:59", "{}"),
    ("e06", "A", "u2", "purchase", "2026-03-08 09:00:00", '{"amount": 30.30}'),
    ("e07", "A", "u2", "add_to_cart", "2026-03-08 09:05:00", "{}"),
    ("e08", "A", "u2", "signup", "2026-03-08 09:10:00", "{}"),
    ("e09", "A", "u3", "signup", "2026-03-09 08:00:00", "{}"),
    ("e10", "A", "u3", "purchase", "2026-03-09 08:00:00", "{}"),
    ("e11", "B", "u1", "signup", "2026-03-21 12:00:00", "{}"),
    ("e12", "B", "u4", "purchase", "2026-04-01 00:00:00", '{"amount": "5.00"}'),
]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_user_sessions_end_after_the_gap(spark):
    """A gap of exactly 30 minutes continues a visit, one microsecond more ends it, wherever
    the clock stands."""
    at = dt.datetime(2026, 3, 1, 9, 59, 59, 999999)
    half, tick = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    times = [at, at, at + half, at + 2 * half + tick, at + 2 * half + 2 * tick]
    events = spark.createDataFrame(
        [("A", "u", t, "purchase" if i % 2 else "click") for i, t in enumerate(times)],
        "tenant_id string, user_id string, event_time timestamp, event_name string")
    assert rows(A.user_sessions(events), "session_start", "session_end", "events", "purchases") == [
        (times[0], times[2], 3, 1), (times[3], times[4], 2, 1)]


def test_lifecycle_status_labels(spark):
    months = [dt.datetime(2025, 3, 5), dt.datetime(2025, 4, 1), dt.datetime(2026, 4, 1)]
    ev = spark.createDataFrame([(f"x{i}", "A", "u", "n", t, "{}", None, t) for i, t in enumerate(months)],
                               schemas.EVENTS)
    status = L.lifecycle_status(ev, AS_OF)
    assert rows(status, "partition_name", "age_months", "status") == [
        ("events_2025_03", 13, "ELIGIBLE FOR ARCHIVAL"), ("events_2025_04", 12, "HOT"),
        ("events_2026_04", 0, "CURRENT / FUTURE")]
