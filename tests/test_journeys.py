"""Next events, campaigns and properties on small made-up histories with awkward values."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from eventfold import schemas
from eventfold.operators.catalog import property_catalog
from eventfold.session import configure
from row_checks import spark_rows

START = dt.datetime(2026, 3, 1, 10, 50)


def log(spark, *rows):
    """Events of one user from (minute, event_name, properties); ids rise with the position."""
    return configure(spark).createDataFrame(
        [(f"e{i:02d}", "t", "u", name, START + dt.timedelta(minutes=minute), properties, None, START)
         for i, (minute, name, properties) in enumerate(rows)], schemas.EVENTS)


def view(url):
    return json.dumps({"referrer": url})


def test_property_types(spark):
    values = '{"n": 5, "N": 5.0, "s": "5", "b": true, "o": {"inner": 1}, "a": [1], "z": null, "": 1e400, "é ": -1}'
    events = log(spark, (0, "x", values), (1, "x", '{"n": "text", "n": 7}'), (2, "x", "[1]"), (3, "x", "{}"), (4, "x", "3"))
    got = {r["property"]: (r["value_type"], r["events"]) for r in property_catalog(events).collect()}
    assert got == {"n": ("number", 2), "N": ("number", 1), "s": ("string", 1), "b": ("boolean", 1), "o": ("object", 1),
                   "a": ("array", 1), "z": ("null", 1), "": ("number", 1), "é ": ("number", 1)}
