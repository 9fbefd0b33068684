"""Comparing query results with SQL over the same tables, and where test tables are.

The folder that holds sf0.001, sf0.01 and sf0.1 is given by the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

from eventfold.schemas import SOURCE_TABLES


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def canonical_json(text):
    """JSON text in a form where key order, white space and number spelling do not
    matter (100, 100.0 and 1e2 compare equal)."""
    if text is None:
        return None
    value = json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal)

    def canon(v):
        if isinstance(v, dict):
            return {k: canon(x) for k, x in v.items()}
        if isinstance(v, list):
            return [canon(x) for x in v]
        if isinstance(v, decimal.Decimal):
            return str(v.normalize())
        return v
    return json.dumps(canon(value), sort_keys=True)


def normalize(rows, json_positions=()) -> list[tuple]:
    out = [tuple(canonical_json(v) if i in json_positions else _norm(v) for i, v in enumerate(r)) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, json_positions=()) -> list[tuple]:
    return normalize([tuple(r) for r in df.collect()], json_positions)


def duck_rows(con, sql: str, json_positions=()) -> list[tuple]:
    return normalize(con.execute(sql).fetchall(), json_positions)


def assert_same_rows(df, con, sql: str, json_columns=()):
    positions = tuple(df.columns.index(c) for c in json_columns)
    got, want = spark_rows(df, positions), duck_rows(con, sql, positions)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
