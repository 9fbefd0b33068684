"""Readers for a folder of source tables, one ``<name>.parquet`` dataset per table.

This is the exchange format of snapshots and of bulk loads: the seven tables of the
source database written as plain Parquet. Every read passes the declared schema.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eventfold import schemas
from eventfold.session import configure


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` read with the table's declared schema."""
    return spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class SourceTables:
    """Lazily opened source tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def tenants(self) -> DataFrame:
        return self.table("tenants")

    @cached_property
    def tenant_changes(self) -> DataFrame:
        return self.table("tenant_changes")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("user_profiles")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("event_log")

    @cached_property
    def archive(self) -> DataFrame:
        return self.table("event_archive")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("dedup_ledger")

    @cached_property
    def envelopes(self) -> DataFrame:
        return self.table("event_envelopes")
