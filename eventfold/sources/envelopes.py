"""Readers for raw envelope deliveries: (batch_id, received_at, payload) rows in
Parquet, JSON lines or CSV files, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold import schemas
from eventfold.session import configure

FORMATS = ("parquet", "json", "csv")


def read_envelope_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Envelope rows from files at ``path``. JSON lines carry the three fields as
    keys (``payload`` as a string); CSV files have a header row and quote the
    payload. Timestamps are ISO-8601 text in the JSON and CSV forms."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown envelope file format {fmt!r}; expected one of {FORMATS}")
    reader = configure(spark).read.schema(schemas.ENVELOPES)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("multiLine", "true")
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)
