"""Catalog of the free-form properties that events carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_type(value: Column) -> Column:
    """The JSON type of a variant value: string, number, boolean, object, array or null."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (
        F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
        .otherwise("number"))


def property_catalog(events: DataFrame) -> DataFrame:
    """Each property at the top level of a tenant's events with the JSON types of its values,
    the number of events that carry it and when they were first and last seen.

    Of a key repeated in one object the last value counts. Properties that are no object add
    nothing. The aggregate collapses on each task to one row for each property and type."""
    parsed = events.select("tenant_id", "event_name", "event_time", F.try_parse_json("properties").alias("_json"))
    entries = parsed.lateralJoin(events.sparkSession.tvf.variant_explode(F.col("_json").outer()))
    return entries.where(F.schema_of_variant("_json").startswith("OBJECT")).groupBy(
        "tenant_id", "event_name", F.col("key").alias("property"), json_type(F.col("value")).alias("value_type"),
    ).agg(F.count("*").alias("events"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


# The same result stated in SQL (DuckDB dialect) over the source tables, for tests.
PROPERTY_CATALOG_SQL = """
WITH entries AS (
  SELECT DISTINCT e.event_id, e.event_time, e.tenant_id, e.event_name, j.key AS property, j.type AS kind, e.rowid AS r
  FROM (SELECT *, row_number() OVER () AS rowid FROM event_log WHERE json_type(properties) = 'OBJECT') e,
       json_each(e.properties) j
)
SELECT tenant_id, event_name, property,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                 WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type,
       COUNT(*) AS events, MIN(event_time) AS first_seen, MAX(event_time) AS last_seen
FROM entries GROUP BY ALL
"""
