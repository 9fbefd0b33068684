"""The daily cycle: ingest what is pending, refresh the daily rollups, check the warehouse."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame

from eventfold.plans.backup import verify_integrity
from eventfold.plans.ingest import ingest_envelopes
from eventfold.plans.publish import refresh_rollups
from eventfold.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_daily_cycle(wh: Warehouse, raw: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Ingest every pending delivery batch of ``raw``, publish the three daily rollups and
    return the result of :func:`verify_integrity`. A failed check is logged as a warning and
    does not stop the cycle: the data is stored and published by then."""
    ingest_envelopes(wh, raw, run_time).collect()
    refresh_rollups(wh, "daily", run_time=run_time)
    checks = verify_integrity(wh)
    for check in checks.where("NOT passed").collect():
        log.warning("integrity check %s failed: observed %d", check["check_name"], check["observed"])
    return checks
