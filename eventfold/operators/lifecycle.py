"""Month-level views of the event store: inventory, age and archival status.

The store is partitioned by the UTC calendar month of ``event_time`` (a month is
named ``events_YYYY_MM``). A month is eligible for archival or expiry when its first
day is strictly before the first day of the clock's month minus ``retain_months``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from eventfold.functions.columns import month_partition_name, month_start


def month_of(instant: dt.datetime) -> dt.date:
    return dt.date(instant.year, instant.month, 1)


def add_months(month: dt.date, n: int) -> dt.date:
    index = month.year * 12 + (month.month - 1) + n
    return dt.date(index // 12, index % 12 + 1, 1)


def retention_cutoff(as_of: dt.datetime, retain_months: int = 12) -> dt.date:
    """First day of the oldest month that is kept."""
    return add_months(month_of(as_of), -retain_months)


def partition_name(month: dt.date) -> str:
    return f"events_{month.year:04d}_{month.month:02d}"


def _month_column(events: DataFrame):
    return F.col("event_month") if "event_month" in events.columns else month_start("event_time")


def month_counts(events: DataFrame) -> DataFrame:
    """Rows per UTC month (the partition column on the store, derived otherwise)."""
    return events.groupBy(_month_column(events).alias("month")).agg(F.count(F.lit(1)).alias("row_count"))


def month_inventory(events: DataFrame) -> DataFrame:
    """One row per month with rows: its name, first instant, next month's first instant
    (excluded) and row count."""
    counts = month_counts(events)
    return counts.select(
        month_partition_name("month").alias("partition_name"),
        F.col("month").cast("timestamp").alias("range_start"),
        F.add_months("month", 1).cast("timestamp").alias("range_end"),
        "row_count",
    )


def month_inventory_hot_and_archive(events: DataFrame, archive: DataFrame) -> DataFrame:
    """Rows per month in the hot store and in the archive, and their sum."""
    hot = month_counts(events).withColumnRenamed("row_count", "hot_rows")
    cold = month_counts(archive).withColumnRenamed("row_count", "archived_rows")
    both = hot.join(cold, "month", "full")
    return both.select(
        month_partition_name("month").alias("partition_name"),
        F.coalesce("hot_rows", F.lit(0)).cast("bigint").alias("hot_rows"),
        F.coalesce("archived_rows", F.lit(0)).cast("bigint").alias("archived_rows"),
        (F.coalesce("hot_rows", F.lit(0)) + F.coalesce("archived_rows", F.lit(0))).cast("bigint").alias("total_rows"),
    )


def month_sizes(events: DataFrame) -> DataFrame:
    """Bytes each month occupies on storage.

    Files of the partitioned store hold one month each, so this is the sum of their
    sizes. A file holding several months (an unpartitioned source table) is shared
    out in proportion to its rows.
    """
    per_file = events.select(
        _month_column(events).alias("month"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).groupBy("month", "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    file_rows = F.sum("rows").over(Window.partitionBy("file_path"))
    shares = per_file.select("month", (F.col("file_size") * F.col("rows") / file_rows).alias("bytes"))
    return shares.groupBy("month").agg(F.round(F.sum("bytes")).cast("bigint").alias("size_bytes"))


def _has_file_metadata(df: DataFrame) -> bool:
    try:
        df.select("_metadata.file_size").schema
        return True
    except AnalysisException:
        return False


def lifecycle_status(events: DataFrame, as_of: dt.datetime, retain_months: int = 12) -> DataFrame:
    """Each stored month with its row count, size, age in whole months and status:
    'ELIGIBLE FOR ARCHIVAL', 'HOT' or 'CURRENT / FUTURE'. Sizes come from the files
    ``events`` was read from (NULL for data that was not read from files)."""
    current = month_of(as_of)
    cutoff = retention_cutoff(as_of, retain_months)
    counts = month_counts(events)
    if _has_file_metadata(events):
        counts = counts.join(month_sizes(events), "month", "left")
    else:
        counts = counts.withColumn("size_bytes", F.lit(None).cast("bigint"))
    age = (F.lit(current.year * 12 + current.month) - (F.year("month") * 12 + F.month("month"))).cast("int")
    status = (
        F.when(F.col("month") < F.lit(cutoff), F.lit("ELIGIBLE FOR ARCHIVAL"))
        .when(F.col("month") >= F.lit(current), F.lit("CURRENT / FUTURE"))
        .otherwise(F.lit("HOT"))
    )
    return counts.select(
        month_partition_name("month").alias("partition_name"),
        F.col("month").alias("partition_month"),
        "row_count", "size_bytes", age.alias("age_months"), status.alias("status"),
    )


def eligible_months(events: DataFrame, as_of: dt.datetime, retain_months: int = 12) -> DataFrame:
    """Months with rows whose first day is before the retention cutoff, with counts."""
    cutoff = retention_cutoff(as_of, retain_months)
    return month_counts(events).where(F.col("month") < F.lit(cutoff))


_DAY_MONTH = "CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE)"

MONTH_INVENTORY_SQL = f"""
SELECT strftime(m, 'events_%Y_%m') AS partition_name,
       timezone('UTC', CAST(m AS TIMESTAMP)) AS range_start,
       timezone('UTC', CAST(m + INTERVAL 1 MONTH AS TIMESTAMP)) AS range_end,
       COUNT(*) AS row_count
FROM (SELECT {_DAY_MONTH} AS m FROM event_log) GROUP BY m
"""

MONTH_INVENTORY_HOT_AND_ARCHIVE_SQL = f"""
WITH h AS (SELECT {_DAY_MONTH} AS m, COUNT(*) AS n FROM event_log GROUP BY 1),
a AS (SELECT {_DAY_MONTH} AS m, COUNT(*) AS n FROM event_archive GROUP BY 1)
SELECT strftime(COALESCE(h.m, a.m), 'events_%Y_%m') AS partition_name,
       COALESCE(h.n, 0) AS hot_rows, COALESCE(a.n, 0) AS archived_rows,
       COALESCE(h.n, 0) + COALESCE(a.n, 0) AS total_rows
FROM h FULL JOIN a ON h.m = a.m
"""

LIFECYCLE_STATUS_SQL = f"""
SELECT strftime(m, 'events_%Y_%m') AS partition_name, m AS partition_month, COUNT(*) AS row_count,
       CAST((2026 * 12 + 10) - (year(m) * 12 + month(m)) AS INTEGER) AS age_months,
       CASE WHEN m < DATE '2025-10-01' THEN 'ELIGIBLE FOR ARCHIVAL'
            WHEN m >= DATE '2026-10-01' THEN 'CURRENT / FUTURE' ELSE 'HOT' END AS status
FROM (SELECT {_DAY_MONTH} AS m FROM event_log) GROUP BY m
"""
