"""The per-epoch updates sink: latest value per key, before and after compaction."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from eventfold import schemas

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _days_of(spark, folder, rows):
    """Add made-up events, given as (user, day of June), to a folder that a stream reads."""
    events = [(f"{u}{d}", "t", u, "login", dt.datetime(2026, 6, d, 12), "{}", None, dt.datetime(2026, 6, d, 13))
              for u, d in rows]
    spark.createDataFrame(events, schemas.EVENTS).write.mode("append").parquet(folder)


def test_session_stream_with_compaction_equals_batch(spark, tmp_path):
    """Micro-batches of made-up events arriving out of order, with the logs compacted
    after every micro-batch, end with the batch flags."""
    import datetime as dt

    from eventfold.operators.analytics import session_flags
    from eventfold.streaming.sessions import SessionFlagStream

    base = dt.datetime(2026, 3, 1, 10, 0)
    rows = [("A", "u1", base + dt.timedelta(minutes=m), f"e{m:03d}") for m in (0, 30, 61, 200, 229, 231, 2000)]
    rows += [("A", "u2", base + dt.timedelta(minutes=m), f"f{i}") for i, m in enumerate((5, 5, 40))]
    order = [6, 3, 0, 9, 1, 7, 4, 2, 8, 5]  # arrival order: late and early events mixed
    chunks = [[rows[i] for i in order[:3]], [rows[i] for i in order[3:6]], [rows[i] for i in order[6:]]]
    schema = "tenant_id string, user_id string, event_time timestamp, event_id string"
    flags = SessionFlagStream(spark, str(tmp_path / "s"), compact_every=1)
    for epoch, chunk in enumerate(chunks):
        flags.handle(spark.createDataFrame(chunk, schema), epoch)
    everything = spark.createDataFrame(rows, schema)
    want = sorted(tuple(r) for r in session_flags(everything).collect())
    got = sorted(tuple(r) for r in flags.view().collect())
    assert got == want
