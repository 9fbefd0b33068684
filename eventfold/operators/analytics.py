"""Behavioural reports over events: activity, funnels, rankings, revenue, sessions.

Every report aggregates before it attaches tenant names, so the broadcast side is
always the tenants dimension and the shuffled data is already reduced. Windows over
raw events never use the user alone as their partition key: a single service
account can hold a tenth of all events, so per-user windows are split by hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.functions.columns import percent, utc_date
from eventfold.operators.common import USER_KEY, likely_matches, tenant_names
from eventfold.operators.rollups import (
    daily_active_users,
    daily_revenue,
    purchases_with_amount,
    retention_sql,
    weekly_cohort_retention,
)

# 64-bit words in the bitmap of users' first event times: 67 million bits, at most 16 MB to broadcast.
FIRST_TIME_WORDS = 1 << 20


def with_tenant_names(report: DataFrame, tenants: DataFrame, how: str = "inner") -> DataFrame:
    """``report`` with ``tenant_name`` attached from the (broadcast) tenants table."""
    return report.join(tenant_names(tenants), "tenant_id", how)


def dau_report(dau: DataFrame, tenants: DataFrame) -> DataFrame:
    """A daily-active-users table with tenant names, newest day first. Rows of tenants
    that no longer exist drop out; tenants sharing a name stay separate."""
    return (
        with_tenant_names(dau, tenants)
        .select("tenant_id", "tenant_name", "event_date", "dau")
        .orderBy(F.col("event_date").desc())
    )


def dau_live(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Daily active users computed from raw events, with tenant names."""
    return dau_report(daily_active_users(events), tenants)


def dau_rolling_avg(dau: DataFrame, rows: int = 7) -> DataFrame:
    """Mean of this row and the ``rows - 1`` before it per tenant, by date, rounded
    half up to one decimal. The frame counts rows, not calendar days."""
    w = Window.partitionBy("tenant_id").orderBy("event_date").rowsBetween(-(rows - 1), 0)
    mean = F.sum(F.col("dau").cast("decimal(38,0)")).over(w) / F.count(F.lit(1)).over(w)
    return (
        dau.select("tenant_id", "event_date", "dau",
                   F.round(mean, 1).cast("double").alias(f"dau_{rows}day_avg"))
        .orderBy("tenant_id", F.col("event_date").desc())
    )


def funnel(events: DataFrame, tenants: DataFrame,
           steps: tuple[str, str, str] = ("signup", "add_to_cart", "purchase")) -> DataFrame:
    """Users per tenant who did step 1; steps 1 and 2; all three. Order and timing of
    the steps do not matter. Conversions are percentages of the previous stage."""
    flags = (
        events.where(F.col("event_name").isin(*steps))
        .groupBy(*USER_KEY)
        .agg(*[F.bool_or(F.col("event_name") == s).alias(f"s{i}") for i, s in enumerate(steps, 1)])
    )
    stages = flags.groupBy("tenant_id").agg(
        F.count_if("s1").alias("stage1"),
        F.count_if(F.col("s1") & F.col("s2")).alias("stage2"),
        F.count_if(F.col("s1") & F.col("s2") & F.col("s3")).alias("stage3"),
    )
    names = tenants.select("tenant_id", F.col("name").alias("tenant_name")).dropDuplicates(["tenant_id"])
    out = names.join(stages, "tenant_id", "left").na.fill(0, ["stage1", "stage2", "stage3"])
    return out.select(
        "tenant_id", "tenant_name",
        F.col("stage1").cast("bigint").alias("stage1"),
        F.col("stage2").cast("bigint").alias("stage2"),
        F.col("stage3").cast("bigint").alias("stage3"),
        percent(F.col("stage2"), F.col("stage1"), 1).alias("conv1_2"),
        percent(F.col("stage3"), F.col("stage2"), 1).alias("conv2_3"),
    ).orderBy(F.col("stage1").desc())


def retention_report(users: DataFrame, events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Live weekly cohorts with day-1 and day-7 retained users, newest cohort first."""
    cohorts = weekly_cohort_retention(users, events)
    return (
        with_tenant_names(cohorts, tenants)
        .select("tenant_id", "tenant_name", "cohort_week", "cohort_size",
                F.col("retained_day1").alias("ret1"), F.col("retained_day7").alias("ret7"))
        .orderBy(F.col("cohort_week").desc())
    )


def top_users(events: DataFrame, tenants: DataFrame, k: int = 5) -> DataFrame:
    """Users ranked by event rows within their tenant; ties share a rank and leave
    gaps, so more than ``k`` users can be returned. The rank filter lets the planner
    keep only the top rows of each tenant before the window shuffle."""
    counts = events.groupBy(*USER_KEY).agg(F.count(F.lit(1)).alias("count"))
    named = with_tenant_names(counts, tenants)
    w = Window.partitionBy("tenant_id").orderBy(F.col("count").desc())
    return (
        named.withColumn("rnk", F.rank().over(w))
        .where(F.col("rnk") <= k)
        .select("tenant_id", "tenant_name", "user_id", "count", "rnk")
    )


def event_distribution(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each exact event name's share of its tenant's rows, in percent to 2 decimals."""
    counts = events.groupBy("tenant_id", "event_name").agg(F.count(F.lit(1)).alias("count"))
    named = with_tenant_names(counts, tenants)
    total = F.sum("count").over(Window.partitionBy("tenant_id"))
    return named.select("tenant_id", "tenant_name", "event_name", "count",
                        percent(F.col("count"), total, 2).alias("pct"))


def revenue_by_tenant(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Purchase rows (with or without an amount) and the exact sum of amounts."""
    totals = purchases_with_amount(events).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue")
    )
    return with_tenant_names(totals, tenants).select("tenant_id", "tenant_name", "sales", "revenue")


def lapsed_users(users: DataFrame, events: DataFrame, tenants: DataFrame,
                 as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Users of known tenants with no event at or after ``as_of - days``, including
    users never seen. The test reads events, not the stored last-seen time."""
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    recent = events.where(F.col("event_time") >= cutoff).select(*USER_KEY).distinct()
    return (
        with_tenant_names(users, tenants)
        .join(recent, USER_KEY, "left_anti")
        .select("tenant_id", F.col("tenant_name").alias("name"), "user_id", "last_seen_at")
    )


def cross_tenant_users(users: DataFrame) -> DataFrame:
    """User ids (exact text) that occur under more than one tenant."""
    return (
        users.groupBy("user_id")
        .agg(F.count_distinct("tenant_id").alias("t_count"))
        .where(F.col("t_count") > 1)
    )


def first_event_candidates(events: DataFrame) -> DataFrame:
    """The rows of ``events`` at their user's earliest time, and a few others.

    The earliest times come from a narrow hash aggregate. Joining them back would shuffle the
    whole log, so they are sent to all tasks as a bitmap of fixed size instead."""
    first = events.groupBy(*USER_KEY).agg(F.min("event_time").alias("event_time"))
    return likely_matches(events, first, [*USER_KEY, "event_time"], FIRST_TIME_WORDS)


def first_event_per_user(events: DataFrame) -> DataFrame:
    """Each user's earliest event row (ties broken by the smallest event_id).

    Whole rows are only compared among the few at a user's earliest time. Their minimum is
    an aggregate, not a window: it keeps one candidate per user per task, so a user with
    millions of events never lands in a single task whole."""
    cols = list(events.columns)
    ordering = F.struct(F.col("event_time").isNull(), "event_time", "event_id", *[F.col(c).alias(f"_{c}") for c in cols])
    first = first_event_candidates(events).groupBy(*USER_KEY).agg(F.min(ordering).alias("f"))
    return first.select(*[F.col(f"f._{c}").alias(c) for c in cols], F.lit(1).alias("rn"))


def session_flags(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """'new_session' when more than ``gap_minutes`` (to the microsecond) passed since
    the user's previous event, ordered by (event_time, event_id); otherwise, and for a
    user's first event, 'same_session'.

    The window runs per (tenant, user, UTC hour), so one busy user is spread over
    many tasks. The first event of an hour looks back to the last event of the
    user's previous active hour, taken from a per-user-hour aggregate that is small
    enough to window per user. The join and the window share the shuffle on
    (tenant, user, hour).
    """
    e = events.select(*USER_KEY, "event_time", "event_id", F.date_trunc("hour", "event_time").alias("_slot"))
    slot_last = e.groupBy(*USER_KEY, "_slot").agg(F.max("event_time").alias("_last"))
    prev_slot = slot_last.select(
        *USER_KEY, "_slot",
        F.lag("_last").over(Window.partitionBy(*USER_KEY).orderBy("_slot")).alias("_prev_slot_last"),
    )
    w = Window.partitionBy(*USER_KEY, "_slot").orderBy("event_time", "event_id")
    prev = F.coalesce(F.lag("event_time").over(w), F.col("_prev_slot_last"))
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    return e.join(prev_slot, [*USER_KEY, "_slot"]).select(
        *USER_KEY, "event_time",
        F.when(F.col("event_time") > prev + gap, F.lit("new_session"))
        .otherwise(F.lit("same_session")).alias("session_flag"),
    )


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row for each visit of a user: its first and last event time, its events and its
    purchases. A visit ends when more than ``gap_minutes`` (to the microsecond) pass without
    an event.

    Events in one slot of ``gap_minutes`` are never further apart than that, so they belong
    to one visit and are aggregated before any window. The window then joins slots to visits:
    a user has at most as many of them as the calendar has, however many events they sent.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("event_time")
    slots = events.groupBy(*USER_KEY, (at - F.pmod(at, F.lit(gap))).alias("_slot")).agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.count("*").alias("_events"),
        F.count_if(F.col("event_name") == "purchase").alias("_purchases"))
    by_time = Window.partitionBy(*USER_KEY).orderBy("_slot")
    idle = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_time))
    visits = slots.withColumn("_starts", idle > gap).withColumn("_visit", F.count_if("_starts").over(by_time))
    return visits.groupBy(*USER_KEY, "_visit").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_events").alias("events"), F.sum("_purchases").alias("purchases")).drop("_visit")


def above_average_spenders(events: DataFrame) -> DataFrame:
    """Users whose purchase total is strictly above their tenant's mean spend, where
    the mean covers purchasers with a non-NULL total. Compared exactly as
    ``spend * purchasers > tenant total``."""
    spend = purchases_with_amount(events).groupBy(*USER_KEY).agg(F.sum("amount").alias("spend"))
    stats = spend.where(F.col("spend").isNotNull()).groupBy("tenant_id").agg(
        F.sum("spend").alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    return (
        spend.join(stats, "tenant_id")
        .where(F.col("spend") * F.col("_n") > F.col("_total"))
        .select("tenant_id", "user_id", "spend")
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily active users estimated with HyperLogLog++ sketches: constant memory per
    tenant and day however many users it has, and mergeable across tasks."""
    return events.groupBy("tenant_id", utc_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("dau")
    )


def tenant_scope(df: DataFrame, tenant_id: str | None) -> DataFrame:
    """Rows of one tenant, as a reader restricted to that tenant sees them. Running
    without a tenant is an error; administrative readers simply do not call this."""
    if tenant_id is None or tenant_id == "":
        raise ValueError("no tenant set for a tenant-scoped read")
    return df.where(F.col("tenant_id") == F.lit(tenant_id))


def scan_events(events: DataFrame, start: dt.datetime, end: dt.datetime,
                tenant_id: str | None = None) -> DataFrame:
    """Events in ``[start, end)``, optionally of one tenant. On the month-partitioned
    store the month range is added as a partition predicate, so only the months that
    overlap the range are listed and read."""
    cond = (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))
    if "event_month" in events.columns:
        first = dt.date(start.year, start.month, 1)
        final = end - dt.timedelta(microseconds=1)
        last = dt.date(final.year, final.month, 1)
        cond = cond & (F.col("event_month") >= F.lit(first)) & (F.col("event_month") <= F.lit(last))
    out = events.where(cond)
    return tenant_scope(out, tenant_id) if tenant_id is not None else out


def count_events_in_range(events: DataFrame, start: dt.datetime, end: dt.datetime,
                          tenant_id: str | None) -> DataFrame:
    """One row: the number of events of :func:`scan_events`."""
    return scan_events(events, start, end, tenant_id).agg(F.count(F.lit(1)).alias("events"))


def funnel_by_cohort(events: DataFrame, users: DataFrame, tenants: DataFrame,
                     steps: tuple[str, str, str] = ("signup", "add_to_cart", "purchase")) -> DataFrame:
    """The funnel of each tenant's weekly cohorts: do newer users convert better?

    A user belongs to the week, from Monday, of the UTC date first seen. Events are reduced
    to three flags for each user before the join, which then is one row to one row."""
    done = (
        events.where(F.col("event_name").isin(*steps)).groupBy(*USER_KEY)
        .agg(*[F.bool_or(F.col("event_name") == s).alias(f"s{i}") for i, s in enumerate(steps, 1)]))
    names = tenants.select("tenant_id", F.col("name").alias("tenant_name")).dropDuplicates(["tenant_id"])
    cohorts = (
        users.where(F.col("first_seen_at").isNotNull())
        .select(*USER_KEY, F.trunc(utc_date("first_seen_at"), "week").alias("cohort_week")).distinct()
        .join(done, USER_KEY, "left").groupBy("tenant_id", "cohort_week").agg(
            F.count("*").alias("cohort_size"), F.count_if("s1").alias("stage1"),
            F.count_if(F.col("s1") & F.col("s2")).alias("stage2"),
            F.count_if(F.col("s1") & F.col("s2") & F.col("s3")).alias("stage3")))
    return cohorts.join(names, "tenant_id").select(
        "tenant_id", "tenant_name", "cohort_week", "cohort_size", "stage1", "stage2", "stage3",
        percent(F.col("stage2"), F.col("stage1"), 1).alias("conv1_2"),
        percent(F.col("stage3"), F.col("stage2"), 1).alias("conv2_3"))


def tenant_activity_heatmap(events: DataFrame) -> DataFrame:
    """Events of each tenant by UTC weekday (1 is Monday) and hour of arrival, and the most
    that arrived in one such hour, for planning ingest capacity."""
    hours = events.groupBy("tenant_id", F.date_trunc("hour", "ingested_at").alias("at")).agg(F.count("*").alias("n"))
    return hours.groupBy("tenant_id", (F.weekday("at") + 1).alias("weekday"), F.hour("at").alias("hour")).agg(
        F.sum("n").alias("events"), F.max("n").alias("peak_events"))


def daily_tenant_summary(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """One row per tenant and day: rows, distinct users and purchase revenue.

    Activity and revenue are aggregated separately (the distinct counts differ) and
    joined on (tenant, day), which is already their shuffle key."""
    day = utc_date("event_time").alias("event_date")
    activity = events.groupBy("tenant_id", day).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("dau")
    )
    revenue = daily_revenue(events)
    names = tenant_names(tenants)
    return (
        activity.join(revenue, ["tenant_id", "event_date"], "left")
        .join(names, "tenant_id", "left")
        .select(
            "tenant_id", "event_date", "tenant_name", "events", "dau",
            F.coalesce("purchase_count", F.lit(0)).cast("bigint").alias("purchase_count"),
            F.coalesce("total_revenue", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_revenue"),
            F.coalesce("unique_buyers", F.lit(0)).cast("bigint").alias("unique_buyers"),
        )
    )


# The same results stated in SQL (DuckDB dialect) over the source tables, for tests.
_DAY = "CAST(timezone('UTC', event_time) AS DATE)"
_AMOUNT = "CAST(json_extract_string(properties, '$.amount') AS DECIMAL(18,6))"

DAU_LIVE_SQL = f"""
SELECT e.tenant_id, t.name AS tenant_name, e.event_date, e.dau
FROM (SELECT tenant_id, {_DAY} AS event_date, COUNT(DISTINCT user_id) AS dau FROM event_log GROUP BY 1, 2) e
JOIN tenants t USING (tenant_id)
ORDER BY event_date DESC
"""

DAU_ROLLING_AVG_SQL = f"""
WITH d AS (SELECT tenant_id, {_DAY} AS event_date, COUNT(DISTINCT user_id) AS dau FROM event_log GROUP BY 1, 2),
w AS (
  SELECT *, SUM(dau) OVER f AS s, COUNT(*) OVER f AS n FROM d
  WINDOW f AS (PARTITION BY tenant_id ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT tenant_id, event_date, dau, ((20 * s + n) // (2 * n)) / 10.0 AS dau_7day_avg
FROM w ORDER BY tenant_id, event_date DESC
"""

FUNNEL_SQL = """
WITH u AS (
  SELECT tenant_id, user_id,
         bool_or(event_name = 'signup') AS s1, bool_or(event_name = 'add_to_cart') AS s2,
         bool_or(event_name = 'purchase') AS s3
  FROM event_log WHERE event_name IN ('signup', 'add_to_cart', 'purchase') GROUP BY 1, 2
), s AS (
  SELECT tenant_id, COUNT(*) FILTER (WHERE s1) AS stage1, COUNT(*) FILTER (WHERE s1 AND s2) AS stage2,
         COUNT(*) FILTER (WHERE s1 AND s2 AND s3) AS stage3
  FROM u GROUP BY 1
), r AS (
  SELECT t.tenant_id, t.name AS tenant_name, COALESCE(stage1, 0) AS stage1,
         COALESCE(stage2, 0) AS stage2, COALESCE(stage3, 0) AS stage3
  FROM tenants t LEFT JOIN s USING (tenant_id)
)
SELECT tenant_id, tenant_name, stage1, stage2, stage3,
  CASE WHEN stage1 = 0 THEN NULL ELSE ((2000 * stage2 + stage1) // (2 * stage1)) / 10.0 END AS conv1_2,
  CASE WHEN stage2 = 0 THEN NULL ELSE ((2000 * stage3 + stage2) // (2 * stage2)) / 10.0 END AS conv2_3
FROM r ORDER BY stage1 DESC
"""

TOP_USERS_SQL = """
WITH c AS (SELECT tenant_id, user_id, COUNT(*) AS count FROM event_log GROUP BY 1, 2),
r AS (
  SELECT c.tenant_id, t.name AS tenant_name, c.user_id, c.count,
         CAST(RANK() OVER (PARTITION BY c.tenant_id ORDER BY c.count DESC) AS INTEGER) AS rnk
  FROM c JOIN tenants t USING (tenant_id)
)
SELECT * FROM r WHERE rnk <= 5
"""

EVENT_DISTRIBUTION_SQL = """
WITH c AS (SELECT tenant_id, event_name, COUNT(*) AS count FROM event_log GROUP BY 1, 2),
j AS (SELECT c.*, t.name AS tenant_name, SUM(count) OVER (PARTITION BY c.tenant_id) AS total
      FROM c JOIN tenants t USING (tenant_id))
SELECT tenant_id, tenant_name, event_name, count,
       ((20000 * count + total) // (2 * total)) / 100.0 AS pct
FROM j
"""

REVENUE_BY_TENANT_SQL = f"""
WITH p AS (SELECT tenant_id, {_AMOUNT} AS amount FROM event_log WHERE event_name = 'purchase')
SELECT p.tenant_id, t.name AS tenant_name, COUNT(*) AS sales,
       CAST(SUM(amount) AS DECIMAL(28,6)) AS revenue
FROM p JOIN tenants t USING (tenant_id) GROUP BY 1, 2
"""

LAPSED_USERS_SQL = """
SELECT u.tenant_id, t.name AS name, u.user_id, u.last_seen_at
FROM user_profiles u JOIN tenants t USING (tenant_id)
WHERE NOT EXISTS (
  SELECT 1 FROM event_log e
  WHERE e.tenant_id = u.tenant_id AND e.user_id = u.user_id
    AND e.event_time >= TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 30 DAY
)
"""

CROSS_TENANT_USERS_SQL = """
SELECT user_id, COUNT(DISTINCT tenant_id) AS t_count FROM user_profiles
GROUP BY 1 HAVING COUNT(DISTINCT tenant_id) > 1
"""

FIRST_EVENT_PER_USER_SQL = """
SELECT event_id, tenant_id, user_id, event_name, event_time, properties, session_id, ingested_at,
       CAST(1 AS INTEGER) AS rn
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_id, user_id ORDER BY event_time, event_id) AS k
  FROM event_log
) WHERE k = 1
"""

SESSION_FLAGS_SQL = """
SELECT tenant_id, user_id, event_time,
  CASE WHEN event_time - LAG(event_time) OVER (PARTITION BY tenant_id, user_id ORDER BY event_time, event_id)
            > INTERVAL 30 MINUTE THEN 'new_session' ELSE 'same_session' END AS session_flag
FROM event_log
"""

USER_SESSIONS_SQL = """
WITH gaps AS (
  SELECT tenant_id, user_id, event_time, event_name,
         event_time - LAG(event_time) OVER (PARTITION BY tenant_id, user_id ORDER BY event_time) > INTERVAL 30 MINUTE AS starts
  FROM event_log
), visits AS (
  SELECT *, COUNT(*) FILTER (starts) OVER (PARTITION BY tenant_id, user_id ORDER BY event_time) AS visit FROM gaps
)
SELECT tenant_id, user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS events,
       COUNT(*) FILTER (event_name = 'purchase') AS purchases
FROM visits GROUP BY tenant_id, user_id, visit
"""

ABOVE_AVERAGE_SPENDERS_SQL = f"""
WITH s AS (
  SELECT tenant_id, user_id, CAST(SUM({_AMOUNT}) AS DECIMAL(28,6)) AS spend
  FROM event_log WHERE event_name = 'purchase' GROUP BY 1, 2
), m AS (SELECT tenant_id, SUM(spend) AS total, COUNT(*) AS n FROM s WHERE spend IS NOT NULL GROUP BY 1)
SELECT s.tenant_id, s.user_id, s.spend FROM s JOIN m USING (tenant_id) WHERE s.spend * m.n > m.total
"""

DAILY_TENANT_SUMMARY_SQL = f"""
WITH a AS (SELECT tenant_id, {_DAY} AS event_date, COUNT(*) AS events, COUNT(DISTINCT user_id) AS dau
           FROM event_log GROUP BY 1, 2),
p AS (SELECT tenant_id, {_DAY} AS event_date, user_id, {_AMOUNT} AS amount FROM event_log WHERE event_name = 'purchase'),
r AS (SELECT tenant_id, event_date, COUNT(*) AS purchase_count, CAST(ROUND(SUM(amount), 2) AS DECIMAL(28,2)) AS total_revenue,
             COUNT(DISTINCT user_id) AS unique_buyers FROM p WHERE amount IS NOT NULL GROUP BY 1, 2)
SELECT a.tenant_id, a.event_date, t.name AS tenant_name, a.events, a.dau,
       COALESCE(r.purchase_count, 0) AS purchase_count,
       COALESCE(r.total_revenue, CAST(0 AS DECIMAL(28,2))) AS total_revenue,
       COALESCE(r.unique_buyers, 0) AS unique_buyers
FROM a LEFT JOIN r USING (tenant_id, event_date) LEFT JOIN tenants t ON t.tenant_id = a.tenant_id
"""

_SERVICE_TENANT = "(SELECT min(tenant_id) FROM user_profiles WHERE user_id = 'svc-batch-sync')"

TENANT_EVENT_SCOPE_SQL = f"SELECT * FROM event_log WHERE tenant_id = {_SERVICE_TENANT}"

SCAN_TENANT_RANGE_SQL = f"""
SELECT COUNT(*) AS events FROM event_log
WHERE tenant_id = {_SERVICE_TENANT}
  AND event_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-05-01 00:00:00+00'
"""

_HOT_AND_ARCHIVE = ("(SELECT event_id, tenant_id, user_id, event_name, event_time, properties, session_id, ingested_at"
                    " FROM event_log UNION ALL SELECT event_id, tenant_id, user_id, event_name, event_time,"
                    " properties, session_id, ingested_at FROM event_archive)")

DAU_HOT_AND_ARCHIVE_SQL = f"""
SELECT tenant_id, {_DAY} AS event_date, COUNT(DISTINCT user_id) AS dau FROM {_HOT_AND_ARCHIVE} GROUP BY 1, 2
"""

REVENUE_HOT_AND_ARCHIVE_SQL = REVENUE_BY_TENANT_SQL.replace("FROM event_log", f"FROM {_HOT_AND_ARCHIVE}")
RETENTION_HOT_AND_ARCHIVE_SQL = retention_sql(_HOT_AND_ARCHIVE)

RETENTION_REPORT_SQL = f"""
WITH r AS ({retention_sql()})
SELECT r.tenant_id, t.name AS tenant_name, r.cohort_week, r.cohort_size,
       r.retained_day1 AS ret1, r.retained_day7 AS ret7
FROM r JOIN tenants t USING (tenant_id) ORDER BY cohort_week DESC
"""

FUNNEL_BY_COHORT_SQL = """
WITH events AS (
    SELECT tenant_id, user_id, event_name FROM event_log
    UNION ALL SELECT tenant_id, user_id, event_name FROM event_archive
), users AS (
    SELECT p.tenant_id, t.name AS tenant_name, p.user_id,
           CAST(date_trunc('week', CAST(first_seen_at AS DATE)) AS DATE) AS cohort_week,
           EXISTS (SELECT 1 FROM events e WHERE e.tenant_id = p.tenant_id AND e.user_id = p.user_id AND event_name = 'signup') AS a,
           EXISTS (SELECT 1 FROM events e WHERE e.tenant_id = p.tenant_id AND e.user_id = p.user_id AND event_name = 'add_to_cart') AS b,
           EXISTS (SELECT 1 FROM events e WHERE e.tenant_id = p.tenant_id AND e.user_id = p.user_id AND event_name = 'purchase') AS c
    FROM (SELECT DISTINCT tenant_id, user_id, first_seen_at FROM user_profiles WHERE first_seen_at IS NOT NULL) p
    JOIN tenants t ON t.tenant_id = p.tenant_id
), stages AS (
    SELECT tenant_id, tenant_name, cohort_week, count(*) AS cohort_size, count(*) FILTER (a) AS stage1,
           count(*) FILTER (a AND b) AS stage2, count(*) FILTER (a AND b AND c) AS stage3
    FROM users GROUP BY ALL
)
SELECT *, CASE WHEN stage1 > 0 THEN (2000 * stage2 + stage1) // (2 * stage1) / 10 END AS conv1_2,
       CASE WHEN stage2 > 0 THEN (2000 * stage3 + stage2) // (2 * stage2) / 10 END AS conv2_3
FROM stages
"""

TENANT_ACTIVITY_HEATMAP_SQL = """
SELECT tenant_id, isodow(arrived) AS weekday, hour(arrived) AS hour, CAST(sum(n) AS BIGINT) AS events, max(n) AS peak_events
FROM (SELECT tenant_id, date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS arrived, count(*) AS n FROM event_log GROUP BY ALL)
GROUP BY ALL
"""
