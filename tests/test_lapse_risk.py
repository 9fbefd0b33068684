"""The lapse risk tells users apart, is calibrated, and knows nothing of the future."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventfold.operators.lapse_risk import score_lapse_risk
from eventfold.sources.tables import SourceTables
from row_checks import data_dir

AT = dt.datetime(2026, 8, 25, tzinfo=dt.timezone.utc)


def scored(events):
    rows = score_lapse_risk(events, AT).collect()
    scores = {(r["tenant_id"], r["user_id"]): (r["probability"], r["lapsed"]) for r in rows}
    assert len(scores) == len(rows)
    return scores


def test_scores_of_users_whose_outcome_is_known(spark):
    events = SourceTables(spark, data_dir("sf0.1")).events
    scores = scored(events)
    keys = ["tenant_id", "user_id"]
    month = F.expr("INTERVAL 30 DAYS")
    active = events.where((F.col("event_time") >= F.lit(AT) - month) & (F.col("event_time") < F.lit(AT))).select(keys).distinct()
    stayed = events.where((F.col("event_time") >= F.lit(AT)) & (F.col("event_time") < F.lit(AT) + month)).select(keys).distinct()
    stayed = {tuple(r) for r in stayed.collect()}
    assert {k: lapsed for k, (_, lapsed) in scores.items()} == {tuple(r): tuple(r) not in stayed for r in active.collect()}

    lapsed = [p for p, gone in scores.values() if gone]
    others = [p for p, gone in scores.values() if not gone]
    right = sum((a > b) + (a == b) / 2 for a in lapsed for b in others)
    assert right / len(lapsed) / len(others) >= 0.75
    assert abs(sum(lapsed + others) / len(scores) - len(lapsed) / len(scores)) < 0.05


def test_later_events_change_no_probability(spark):
    events = SourceTables(spark, data_dir("sf0.01")).events
    full, past = scored(events), scored(events.where(F.col("event_time") < F.lit(AT)))
    assert full.keys() == past.keys()
    assert all(abs(full[k][0] - past[k][0]) < 1e-6 for k in full)
    assert all(lapsed for _, lapsed in past.values())


def test_without_a_past_every_value_is_a_probability(spark):
    events = SourceTables(spark, data_dir("sf0.001")).events
    for some in (events.where(F.col("event_time") >= F.lit(AT) - F.expr("INTERVAL 5 DAYS")), events.limit(0)):
        assert all(0 <= p <= 1 for p, _ in scored(some).values())
