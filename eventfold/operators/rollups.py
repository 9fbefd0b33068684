"""The four stored rollups, as pure functions of their inputs.

Each is one aggregation whose partial (map-side) stage collapses a hot tenant or a
service account before the shuffle, so a key holding a third of all rows costs one
pre-aggregated row per task rather than a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.columns import percent, purchase_amount, utc_date
from eventfold.operators.common import USER_KEY, likely_matches

# 64-bit words in the bitmap of the days on which cohort members are looked up: at most 16 MB to broadcast.
PROBE_WORDS = 1 << 20


def daily_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct users per tenant and UTC day, over all event names."""
    return events.groupBy("tenant_id", utc_date("event_time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("dau")
    )


def purchases_with_amount(events: DataFrame) -> DataFrame:
    """Rows named exactly 'purchase' with the amount read from properties."""
    return events.where(F.col("event_name") == "purchase").withColumn(
        "amount", purchase_amount("properties")
    )


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct users per tenant and week (weeks start on Monday, UTC)."""
    week = F.to_date(F.date_trunc("week", utc_date("event_time"))).alias("week_start")
    return events.groupBy("tenant_id", week).agg(F.count_distinct("user_id").alias("wau"))


def daily_revenue(events: DataFrame) -> DataFrame:
    """Purchases that carry an amount, per tenant and UTC day."""
    return (
        purchases_with_amount(events)
        .where(F.col("amount").isNotNull())
        .groupBy("tenant_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.round(F.sum("amount"), 2).cast("decimal(28,2)").alias("total_revenue"),
            F.count_distinct("user_id").alias("unique_buyers"),
        )
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Stored rows per tenant, UTC day and exact event name."""
    return events.groupBy(
        "tenant_id", utc_date("event_time").alias("event_date"), "event_name"
    ).agg(F.count(F.lit(1)).alias("event_count"))


def cohort_members(users: DataFrame) -> DataFrame:
    """One row per user with a first-seen time: its day 0 and the Monday of that week."""
    return (
        users.where(F.col("first_seen_at").isNotNull())
        .groupBy(*USER_KEY)
        .agg(F.min(utc_date("first_seen_at")).alias("day0"))
        .withColumn("cohort_week", F.to_date(F.date_trunc("week", "day0")))
    )


def weekly_cohort_retention(users: DataFrame, events: DataFrame, offsets=(1, 7)) -> DataFrame:
    """Weekly first-seen cohorts with the users active exactly ``n`` calendar days
    after their day 0, for each ``n`` in ``offsets``.

    Each member is expanded to one probe row per offset, keyed by the day it must be
    active on, and probes are matched with a semi join on (tenant, user, day). The day
    is part of the join key, so one very active user spreads over many partitions. Of all
    active days, only those that a bitmap of the probes lets through are shuffled.
    """
    members = cohort_members(users)
    probes = members.select(
        *USER_KEY, "cohort_week",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("n"), F.date_add("day0", n).alias("active_date"))
            for n in offsets
        ])).alias("probe"),
    ).select(*USER_KEY, "cohort_week", "probe.n", "probe.active_date")
    key = [*USER_KEY, "active_date"]
    active = events.select(*USER_KEY, utc_date("event_time").alias("active_date"))
    hits = probes.join(likely_matches(active, probes, key, PROBE_WORDS).distinct(), key, "left_semi")
    retained = hits.groupBy("tenant_id", "cohort_week").agg(
        *[F.count_if(F.col("n") == n).alias(f"retained_day{n}") for n in offsets]
    )
    sizes = members.groupBy("tenant_id", "cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = sizes.join(retained, ["tenant_id", "cohort_week"], "left")
    cols = ["tenant_id", "cohort_week", "cohort_size"]
    for n in offsets:
        out = out.withColumn(f"retained_day{n}", F.coalesce(F.col(f"retained_day{n}"), F.lit(0)).cast("bigint"))
        cols.append(f"retained_day{n}")
    pcts = [percent(F.col(f"retained_day{n}"), F.col("cohort_size"), 2).alias(f"day{n}_ret_pct") for n in offsets]
    return out.select(*cols, *pcts)


# The same results stated in SQL (DuckDB dialect) over the source tables, for tests.
UTC_DAY = "CAST(timezone('UTC', event_time) AS DATE)"
AMOUNT = "CAST(json_extract_string(properties, '$.amount') AS DECIMAL(18,6))"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT tenant_id, {UTC_DAY} AS event_date, COUNT(DISTINCT user_id) AS dau
FROM event_log GROUP BY 1, 2
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT tenant_id, CAST(date_trunc('week', {UTC_DAY}) AS DATE) AS week_start, COUNT(DISTINCT user_id) AS wau
FROM event_log GROUP BY 1, 2
"""

DAILY_REVENUE_SQL = f"""
WITH p AS (
  SELECT tenant_id, {UTC_DAY} AS event_date, user_id, {AMOUNT} AS amount
  FROM event_log WHERE event_name = 'purchase'
)
SELECT tenant_id, event_date, COUNT(*) AS purchase_count,
       CAST(ROUND(SUM(amount), 2) AS DECIMAL(28,2)) AS total_revenue,
       COUNT(DISTINCT user_id) AS unique_buyers
FROM p WHERE amount IS NOT NULL GROUP BY 1, 2
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT tenant_id, {UTC_DAY} AS event_date, event_name, COUNT(*) AS event_count
FROM event_log GROUP BY 1, 2, 3
"""


def retention_sql(events_relation: str = "event_log") -> str:
    return f"""
WITH m AS (
  SELECT tenant_id, user_id, MIN(CAST(timezone('UTC', first_seen_at) AS DATE)) AS day0
  FROM user_profiles WHERE first_seen_at IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT *, CAST(date_trunc('week', day0) AS DATE) AS cohort_week FROM m
), a AS (
  SELECT DISTINCT tenant_id, user_id, {UTC_DAY} AS d FROM {events_relation}
), f AS (
  SELECT c.tenant_id, c.cohort_week,
    EXISTS (SELECT 1 FROM a WHERE a.tenant_id = c.tenant_id AND a.user_id = c.user_id AND a.d = c.day0 + 1) AS r1,
    EXISTS (SELECT 1 FROM a WHERE a.tenant_id = c.tenant_id AND a.user_id = c.user_id AND a.d = c.day0 + 7) AS r7
  FROM c
), g AS (
  SELECT tenant_id, cohort_week, COUNT(*) AS cohort_size,
         COUNT(*) FILTER (WHERE r1) AS retained_day1, COUNT(*) FILTER (WHERE r7) AS retained_day7
  FROM f GROUP BY 1, 2
)
SELECT tenant_id, cohort_week, cohort_size, retained_day1, retained_day7,
  ((20000 * retained_day1 + cohort_size) // (2 * cohort_size)) / 100.0 AS day1_ret_pct,
  ((20000 * retained_day7 + cohort_size) // (2 * cohort_size)) / 100.0 AS day7_ret_pct
FROM g
"""


WEEKLY_COHORT_RETENTION_SQL = retention_sql()
