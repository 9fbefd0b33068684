"""The chance that an active user lapses, learned from how earlier users went on.

A user is active if they sent an event in the last ``days`` days, and lapses if none follows
within the next ``days`` days. The model is a logistic regression, fitted on every user who was
active at earlier dates whose outcome is known by now. All events are first reduced to one row
for each user and day, so a busy account weighs no more than any other.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.common import USER_KEY

FEATURES = ["idle", "idle_share", "recent_days", "window_days", "window_events", "earlier_days", "known_for"]


def daily_activity(events: DataFrame) -> DataFrame:
    """Events and last event time of each user and UTC day."""
    return events.groupBy(*USER_KEY, F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))


def active_users(activity: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Users active in the ``days`` before ``at`` (a UTC midnight): what they did before it, and
    whether they ``lapsed`` after it."""
    start, end = at - dt.timedelta(days=days), at + dt.timedelta(days=days)
    before, window = F.col("last") < F.lit(at), (F.col("last") >= F.lit(start)) & (F.col("last") < F.lit(at))
    week = before & (F.col("last") >= F.lit(at - dt.timedelta(days=7)))
    users = activity.where(F.col("last") < F.lit(end)).groupBy(*USER_KEY).agg(
        F.max(F.when(before, F.col("last"))).alias("_last"), F.min(F.when(before, F.col("first"))).alias("_first"),
        F.count_if(week).alias("_week"), F.count_if(window).alias("_window"), F.count_if(before).alias("_all"),
        F.coalesce(F.sum(F.when(window, F.col("n"))), F.lit(0)).alias("_events"), (F.count_if(~before) == 0).alias("lapsed"))
    idle = (F.unix_micros(F.lit(at)) - F.unix_micros("_last")) / 86_400e6
    known = (F.unix_micros(F.lit(at)) - F.unix_micros("_first")) / 86_400e6
    return users.where("_window > 0").select(
        *USER_KEY, "lapsed", F.log1p(idle).alias("idle"),
        # Idle time against the user's usual time between active days.
        F.log1p(idle * F.col("_all") / F.greatest(known, F.lit(1.0))).alias("idle_share"),
        F.log1p("_week").alias("recent_days"), F.log1p("_window").alias("window_days"),
        F.log1p("_events").alias("window_events"), F.log1p(F.col("_all") - F.col("_window")).alias("earlier_days"),
        F.log1p(known).alias("known_for"))


def score_lapse_risk(events: DataFrame, at: dt.datetime, days: int = 30, past_dates: int = 3) -> DataFrame:
    """tenant_id, user_id, probability and lapsed of every user active at ``at``.

    The model learns from the users active ``days`` ago, twice ``days`` ago and so on, at
    ``past_dates`` dates. Nothing from ``at`` on enters it or a probability; later events only
    tell ``lapsed``. If all known users went the same way, their smoothed share is returned."""
    activity = daily_activity(events)
    known = activity.where(F.col("last") < F.lit(at))
    past = reduce(DataFrame.unionByName, (
        active_users(known, at - dt.timedelta(days=days * k), days) for k in range(1, past_dates + 1)))
    now = active_users(activity, at, days)
    total, lapsed = past.agg(F.count("*"), F.count_if("lapsed")).first()
    if lapsed in (0, total):
        return now.select(*USER_KEY, F.lit((lapsed + 1) / (total + 2)).alias("probability"), "lapsed")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=1e-4).fit(
        vectors.transform(past.withColumn("label", F.col("lapsed").cast("double"))))
    return model.transform(vectors.transform(now)).select(
        *USER_KEY, vector_to_array("probability")[1].alias("probability"), "lapsed")
