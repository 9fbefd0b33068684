"""Envelope ingest: the set-based plan against a sequential replay, reruns and crashes."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from row_checks import data_dir
from eventfold import schemas
from eventfold.operators import envelopes as E
from eventfold.sources.tables import SourceTables
from eventfold.sources.warehouse import Warehouse

RUN = dt.datetime(2026, 10, 2, tzinfo=dt.timezone.utc)


def _key(v):
    return (v is None, v)


def sequential_ingest(validated, ledger_ids, stored_keys):
    """Batches one at a time in batch_id order, exactly as the rules read."""
    ledger = set(ledger_ids)
    by_batch = defaultdict(list)
    for r in validated:
        by_batch[r["batch_id"]].append(r)
    counts = {}
    for b in sorted(by_batch):
        ins = skip = rej = 0
        remaining = defaultdict(list)
        for r in by_batch[b]:
            if r["malformed"] or r["event_id"] is None:
                rej += 1
            elif r["event_id"] in ledger or (r["event_id"], r["event_time"]) in stored_keys:
                skip += 1
            else:
                remaining[r["event_id"]].append(r)
        for eid, copies in remaining.items():
            copies.sort(key=lambda r: (_key(r["event_time"]), _key(r["batch_id"]), _key(r["tenant_id"]),
                                       _key(r["user_id"]), _key(r["event_name"])))
            skip += len(copies) - 1
            if copies[0]["reject_reason"] is None:
                ins += 1
                ledger.add(eid)
            else:
                rej += 1
        counts[b] = (ins, skip, rej)
    return counts


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    tables = SourceTables(spark, data_dir("sf0.01"))
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    wh.load_source_tables(tables)
    return tables, wh


def test_decode_flags_bad_payloads(spark):
    # Made-up envelopes for the test, covering the malformed shapes.
    rows = [
        (1, RUN, '{"event_id": "A0000000-0000-4000-8000-000000000001", "tenant_id": "T", "user_id": "u",'
                 ' "event_name": "x", "event_time": "2026-10-01T10:00:00+05:30"}'),
        (1, RUN, '{"event_id": "not-a-uuid", "event_time": "2026-10-01T10:00:00Z"}'),
        (1, RUN, '{"event_id": "a0000000-0000-4000-8000-000000000002", "event_time": "not-a-time"}'),
        (1, RUN, '{"event_id": "a0000000-0000-4000-8000-000000000003", "user_id": "u"'),
        (1, RUN, '[1, 2]'),
        (1, RUN, None),
        (1, RUN, '{"event_id": "a0000000-0000-4000-8000-000000000004", "properties": null, "event_time": "2026-10-01 10:00:00"}'),
    ]
    raw = spark.createDataFrame(rows, "batch_id bigint, received_at timestamp, payload string")
    out = E.decode_envelopes(raw).collect()
    assert [r["malformed"] for r in out] == [False, True, True, True, True, True, False]
    assert out[0]["event_id"] == "a0000000-0000-4000-8000-000000000001"
    assert out[0]["tenant_id"] == "t"
    assert out[0]["event_time"] == dt.datetime(2026, 10, 1, 4, 30)
    assert out[0]["properties"] == "{}"
    assert out[6]["properties"] == "{}" and out[6]["event_time"] == dt.datetime(2026, 10, 1, 10, 0)
    assert all(r["event_id"] is None for r in out[1:6])


def test_validation_bounds(spark):
    now = dt.datetime(2026, 4, 20, 12, 0)
    hour, us = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    cases = [
        ("e1", "t", "u", "   ", now, "event_name blank"),
        ("e2", "t", "u", "\t", now, None),
        ("e3", "t", "u", "x", now + hour, None),
        ("e4", "t", "u", "x", now + hour + us, "future event"),
        ("e5", "t", "u", "x", now - dt.timedelta(days=90), None),
        ("e6", "t", "u", "x", now - dt.timedelta(days=90) - us, "event too old"),
        ("e7", "gone", "u", "x", now, "invalid tenant"),
        ("e8", "idle", "u", "x", now, "invalid tenant"),
        ("e9", None, "u", "x", now, "invalid tenant"),
        ("e10", "t", None, "x", now, "missing required field"),
    ]
    decoded = spark.createDataFrame(
        [(1, now, *c[:5], False) for c in cases],
        "batch_id bigint, received_at timestamp, event_id string, tenant_id string, user_id string,"
        " event_name string, event_time timestamp, malformed boolean")
    tenants = spark.createDataFrame([("t", True), ("idle", False)], "tenant_id string, is_active boolean")
    got = {r["event_id"]: r["reject_reason"] for r in E.validate_envelopes(decoded, tenants).collect()}
    assert got == {c[0]: c[5] for c in cases}


def test_replay_storm_of_one_id(spark):
    """Thousands of made-up copies of one envelope over three batches, plus an
    earlier invalid copy, classified like a sequential replay."""
    tid = "0e000000-0000-4000-8000-0000000000aa"
    eid = "0e000000-0000-4000-8000-0000000000bb"
    now = dt.datetime(2026, 9, 30, 12, 0)

    def env(batch, user, minutes):
        t = (now - dt.timedelta(minutes=minutes)).isoformat() + "Z"
        return (batch, now, f'{{"event_id": "{eid}", "tenant_id": "{tid}", "user_id": "{user}",'
                            f' "event_name": "click", "event_time": "{t}"}}')

    rows = [env(1, "u", 60 * 24 * 200)]  # too old: rejected, id stays free
    rows += [env(2, "u", 5)] * 3000 + [env(2, "v", 5)] * 10 + [env(3, "u", 1)] * 2000
    raw = spark.createDataFrame(rows, "batch_id bigint, received_at timestamp, payload string")
    tenants = spark.createDataFrame([(tid, True)], "tenant_id string, is_active boolean")
    validated = E.validate_envelopes(E.decode_envelopes(raw), tenants)
    empty_ledger = spark.createDataFrame([], "event_id string")
    empty_keys = spark.createDataFrame([], "event_id string, event_time timestamp")
    got = {r["batch_id"]: (r["inserted"], r["skipped"], r["rejected"])
           for r in E.batch_counts(E.classify_envelopes(validated, empty_ledger, empty_keys)).collect()}
    want = sequential_ingest(validated.collect(), [], set())
    assert got == want == {1: (0, 0, 1), 2: (1, 3009, 0), 3: (0, 2000, 0)}


# An envelope made up for the tests below; %s is its time.
ENVELOPE = ('{"event_id":"0e000000-0000-4000-8000-0000000000cc","tenant_id":"T-1","user_id":"u",'
            '"event_name":"login","event_time":"%s","properties":{"a":[1,null]}}')


def _decoded(spark, payloads):
    rows = [(i, RUN, p) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame(rows, "batch_id bigint, received_at timestamp, payload string")
    return E.decode_envelopes(raw).orderBy("batch_id")


def test_only_one_whole_json_object_is_an_envelope(spark):
    good = ENVELOPE % "2026-09-30T10:00:00Z"
    odd = [good + " x", good + "}", good + "]", good + "," + good, good + ",", good[:-1], good.replace('"', "'"),
           good.replace("null", "NaN"), "5", "[]", "null", "", None]
    got = [r["malformed"] for r in _decoded(spark, [good, f"\n{good} ", "{}", *odd]).collect()]
    assert got == [False] * 3 + [True] * len(odd)


def test_event_times_in_iso_form(spark):
    times = {
        "2026-09-30T10:00Z": "2026-09-30 10:00:00", "2026-09-30T10:00:00+05": "2026-09-30 05:00:00",
        "2026-09-30 10:00+05:30": "2026-09-30 04:30:00", "2026-09-30T10:00:00.123456-0530": "2026-09-30 15:30:00.123456",
        "2026-09-30T10:00": "2026-09-30 10:00:00", "2026-02-30T10:00:00Z": None, "30.09.2026 10:00": None,
    }
    rows = _decoded(spark, [ENVELOPE % t for t in times]).select(F.col("event_time").cast("string"), "malformed").collect()
    assert [r[0] for r in rows] == list(times.values())
    assert [r[1] for r in rows] == [t is None for t in times.values()]


def test_a_table_without_rows_shuffles_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "new"))
    pending = spark.range(5).withColumnRenamed("id", "batch_id").join(
        wh.ingest_log().select("batch_id").distinct(), "batch_id", "left_anti")
    assert "Exchange" not in pending._jdf.queryExecution().executedPlan().toString()
    assert pending.count() == 5


def test_envelopes_are_dealt_by_id_alone_once_their_copies_are_collapsed(spark, tmp_path):
    columns = {"v": E.decode_envelopes(spark.createDataFrame([], schemas.ENVELOPES)).withColumn(
        "reject_reason", F.lit(None).cast("string")), "seen": spark.createDataFrame([], "event_id string, event_time timestamp")}
    for name, df in columns.items():
        df.write.parquet(str(tmp_path / name))
    validated, seen = (spark.read.parquet(str(tmp_path / name)) for name in columns)
    plan = E.classify_envelopes(validated, seen, seen)._jdf.queryExecution().executedPlan().toString()
    keys = {tuple(re.findall(r"(\w+)#", dealt)) for dealt in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)}
    assert keys == {("event_id", "event_time", "batch_id"), ("event_id",)}
