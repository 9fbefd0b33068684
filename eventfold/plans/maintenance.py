"""Lifecycle jobs: archive or expire old months, purge the dedup ledger.

The driver only ever holds the list of months and (month, load) partitions; rows
are copied, counted and compared by executors. A month leaves the hot store only
after the archived copy has been read back and its count matches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold.functions.columns import month_start
from eventfold.operators import lifecycle as L
from eventfold.sources.warehouse import Warehouse

ARCHIVED = "ARCHIVED AND DROPPED"
DROPPED = "DROPPED"
DRY_RUN = "DRY RUN"

LIFECYCLE_REPORT = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("partition_name", T.StringType()),
    T.StructField("rows_affected", T.LongType()), T.StructField("action", T.StringType()),
])


def _month_partitions(wh: Warehouse, months: list[dt.date]) -> dict[dt.date, list[str]]:
    parts: dict[dt.date, list[str]] = {}
    for m, b in wh.live_partitions(months):
        parts.setdefault(m, []).append(b)
    return parts


def _counts_by_month(df: DataFrame) -> dict[dt.date, int]:
    return {r["event_month"]: r["n"] for r in df.groupBy("event_month").agg(F.count(F.lit(1)).alias("n")).collect()}


def _selected(df: DataFrame, parts: dict[dt.date, list[str]]) -> DataFrame:
    keys = [f"{m.isoformat()}|{b}" for m, bs in parts.items() for b in bs]
    months = list(parts)
    tag = F.concat_ws("|", F.col("event_month").cast("string"), F.col("batch_id"))
    return df.where(F.col("event_month").isin(months) & tag.isin(keys))


def _archive_load(wh: Warehouse, months: list[dt.date]) -> Callable[[Column], Column]:
    """The archive load id of a month's next copy, as a function of the month column."""
    before = {
        r["event_month"]: r["n"]
        for r in wh.removals().where(F.col("event_month").isin(months) & (F.col("action") == ARCHIVED))
        .groupBy("event_month").agg(F.countDistinct("run").alias("n")).collect()}
    ids = F.create_map(*(F.lit(x) for m in months for x in (m, f"archive-{before.get(m, 0):06d}")))
    return lambda month: F.try_element_at(ids, month)


def archive_is_unfinished(wh: Warehouse) -> bool:
    """Whether an archive run copied months but stopped before it took them out of the hot store."""
    months = [r["event_month"] for r in wh.stored_events().select("event_month").distinct().collect()]
    if not months:
        return False
    load = _archive_load(wh, months)
    return not wh.stored_archive().where(F.col("batch_id") == load(F.col("event_month"))).isEmpty()


def archive_months(wh: Warehouse, months: list[dt.date], as_of: dt.datetime, dry_run: bool = False
                   ) -> list[tuple[dt.date, int, str]]:
    """Copy the months to the archive with ``archived_at = as_of``, verify each
    month's copied count against the source, then take them out of the hot store.

    All months are copied in one job and verified with one aggregate. A month's archive
    load is numbered by how often the month was archived before: a retry after a crash,
    which has removed nothing yet, overwrites its own copy, and never an earlier archive
    run. Months are committed oldest first; at the first month whose count does not match,
    later months stay hot and the job fails.
    """
    parts = _month_partitions(wh, months)
    missing = [m for m in months if m not in parts]
    if missing:
        raise ValueError(f"no rows to archive for {', '.join(L.partition_name(m) for m in missing)}")
    hot = _selected(wh.stored_events(), parts)
    source = _counts_by_month(hot)
    if dry_run:
        return [(m, source.get(m, 0), DRY_RUN) for m in sorted(months)]
    load = _archive_load(wh, months)
    wh.write_archive(
        hot.withColumn("archived_at", F.lit(as_of).cast("timestamp")), load(month_start("event_time")))
    copied = _counts_by_month(wh.stored_archive().where(
        F.col("event_month").isin(list(parts)) & (F.col("batch_id") == load(F.col("event_month")))))
    done = []
    for m in sorted(months):
        if copied.get(m) != source.get(m):
            wh.remove_partitions([(d, b) for d in done for b in parts[d]], ARCHIVED, as_of)
            raise RuntimeError(f"archive of {L.partition_name(m)} copied {copied.get(m)} of {source.get(m)} rows")
        done.append(m)
    wh.remove_partitions([(d, b) for d in done for b in parts[d]], ARCHIVED, as_of)
    return [(m, source[m], ARCHIVED) for m in done]


def archive_month(wh: Warehouse, month: dt.date, as_of: dt.datetime, dry_run: bool = False) -> DataFrame:
    """Archive one month (its age is not checked). Report: partition_name,
    rows_archived, action."""
    ((m, n, action),) = archive_months(wh, [month], as_of, dry_run)
    schema = "partition_name string, rows_archived bigint, action string"
    return wh.spark.createDataFrame([(L.partition_name(m), n, action)], schema)


def eligible(wh: Warehouse, as_of: dt.datetime, retain_months: int = 12) -> list[tuple[dt.date, int]]:
    """Months of the hot store older than the retention cutoff, oldest first."""
    rows = L.eligible_months(wh.stored_events(), as_of, retain_months).collect()
    return sorted((r["month"], r["row_count"]) for r in rows)


def expire_months(wh: Warehouse, as_of: dt.datetime, retain_months: int = 12, dry_run: bool = False) -> DataFrame:
    """Take eligible months out of the hot store without archiving them."""
    months = eligible(wh, as_of, retain_months)
    if not dry_run:
        wh.remove_months([m for m, _ in months], DROPPED, as_of)
    action = DRY_RUN if dry_run else DROPPED
    return wh.spark.createDataFrame([(L.partition_name(m), action) for m, _ in months],
                                    "dropped_partition string, action string")


def purge_ledger(wh: Warehouse, as_of: dt.datetime, retain_hours: int = 48, dry_run: bool = False
                 ) -> tuple[DataFrame, int]:
    """Ledger ids received at or after ``as_of - retain_hours`` are kept; the rest are
    removed by publishing the kept rows as a new ledger version. Returns the kept
    rows and the number removed."""
    cutoff = as_of - dt.timedelta(hours=retain_hours)
    ledger = wh.ledger()
    keep = F.col("received_at") >= F.lit(cutoff)
    removed = ledger.where(~keep | F.col("received_at").isNull()).count()
    if dry_run:
        return ledger.where(keep), removed
    wh.publish("ledger", ledger.where(keep))
    return wh.ledger(), removed


def run_lifecycle(wh: Warehouse, as_of: dt.datetime, retain_months: int = 12, archive: bool = True,
                  dry_run: bool = False, retain_hours: int = 48) -> DataFrame:
    """Monthly maintenance: every eligible month oldest first (archived, or removed
    when ``archive`` is false), then the ledger purge. One report row per step."""
    months = [m for m, _ in eligible(wh, as_of, retain_months)]
    rows = []
    if months:
        if archive:
            for m, n, action in archive_months(wh, months, as_of, dry_run):
                rows.append(("lifecycle_partition", L.partition_name(m), n, action))
        else:
            counts = dict(eligible(wh, as_of, retain_months))
            if not dry_run:
                wh.remove_months(months, DROPPED, as_of)
            for m in months:
                rows.append(("lifecycle_partition", L.partition_name(m), counts[m], DRY_RUN if dry_run else DROPPED))
    _, purged = purge_ledger(wh, as_of, retain_hours, dry_run)
    rows.append(("purge_dedup", "event_dedup", purged, DRY_RUN if dry_run else f"Purged {retain_hours}h"))
    return wh.spark.createDataFrame(rows, LIFECYCLE_REPORT)
