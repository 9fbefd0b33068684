"""Session settings and intermediate tables shared by the operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows handed to Python at a time. Texts can be very long, so batches are kept short
# to bound a worker's memory: 200 texts of 100 KB are 20 MB.
ROWS_PER_BATCH = 200


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators rely on and return ``spark``."""
    for key, value in {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(ROWS_PER_BATCH),
    }.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def staging_root(spark: SparkSession) -> str:
    """The folder for intermediate tables: the session's checkpoint folder, which all
    executors share. A local session without one gets a temporary folder; on a cluster
    a missing setting is an error, because executors could not read each other's files."""
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="eventfold-checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of earlier steps.
    The table stays until the checkpoint folder is cleaned, since results that read it
    are lazy."""
    spark = df.sparkSession
    path = f"{staging_root(spark)}/eventfold-llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold_of(doc_id: Column | str, folds: int) -> Column:
    """crc32 of the id's decimal text, modulo ``folds``: a stable split of documents."""
    key = doc_id if isinstance(doc_id, Column) else F.col(doc_id)
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key`` (all of them if there are
    fewer), the same ones on every run. Never more than ``rows``."""
    total = df.count()
    if total > rows:
        share = int(rows / total * (1 << 30))
        df = df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) < share)
    return df.limit(rows)


def text_key(text: Column | str) -> Column:
    """A hash that tells apart the texts of rows that repeat a doc_id."""
    return F.xxhash64(text)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows named by ``dropped`` (columns doc_id and text_key)."""
    named = staged(dropped.select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key")).distinct(), "dropped")
    same = docs["doc_id"].eqNullSafe(named["dropped_id"]) & (text_key(docs["text"]) == named["dropped_key"])
    return docs.join(named, same, "left_anti")


def one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``groups`` (columns doc_id, text_key and kept, a row for each
    row of ``docs``) keeps. Of whole copies of a kept row, same doc_id and same text, one stays."""
    kept = without(docs, groups.where(~F.col("kept")))
    repeated = groups.where("kept").groupBy("doc_id", "text_key").count().where("count > 1")
    repeated = staged(repeated.select("doc_id", "text_key"), "repeated")
    if repeated.isEmpty():
        return kept
    again = (kept["doc_id"].eqNullSafe(repeated["doc_id"])) & (text_key(kept["text"]) == repeated["text_key"])
    return without(kept, repeated).unionByName(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
