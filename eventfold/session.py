"""Session settings every job relies on.

Jobs call :func:`configure` on the session they are given. The settings are the
ones whose defaults would change results (time zone, JSON duplicate keys) or the
stored layout (microsecond timestamps, compression); tuning knobs such as shuffle partitions are
left to the caller's cluster configuration.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_REQUIRED = {
    # Every date, month and week boundary is a UTC calendar boundary.
    "spark.sql.session.timeZone": "UTC",
    # Parquet INT96 timestamps get no filter pushdown; microseconds keep full precision.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Ids and JSON text make up most of a table; Zstandard stores them in much less space than Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # JSON objects with a repeated key keep the last value, as the source database does.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A purchase amount that is no number is an error, not a NULL.
    "spark.sql.ansi.enabled": "true",
    # Runtime re-planning: coalesces small shuffles, splits skewed join partitions and
    # turns a join into a broadcast only once the measured side is below the threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to ``spark``, changing only those that differ, and return it."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change one setting of ``spark`` for the duration of a ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None)
