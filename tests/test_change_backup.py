"""A snapshot and the changes since then give the live tables again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventfold.plans import change_backup
from row_checks import spark_rows

AS_OF = dt.datetime(2026, 10, 1, 3, 0, tzinfo=dt.timezone.utc)


def test_one_comparison_counts_gained_and_lost_copies(spark):
    saved, live = (spark.createDataFrame([(x,) for x in rows], "x string") for rows in (["a", "a", "b", None], ["a", "c", "c", None]))
    changes = change_backup._copies_gained(saved, live)
    assert sorted(map(tuple, changes.collect())) == [("a", -1), ("b", -1), ("c", 2)]
    assert [r["x"] for r in change_backup._copies(changes, F.col("gained")).collect()] == ["c", "c"]
