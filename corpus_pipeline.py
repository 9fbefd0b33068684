"""From raw documents to token ids: filter, deduplicate, mix and encode.

``STAGES`` lists the stages in order. Each takes the documents that the stage before
kept, and its result is written before the next stage reads it. :func:`run` applies them
to the documents table of a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventfold.llm import bpe, exact_dedup, mixing, quality_rules, simhash
from eventfold.llm.queries import byte_bpe_vocabulary, table
from eventfold.llm.runtime import prepare, staging_root

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    prepare(spark)
    return quality_rules.keep_good(docs, table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    prepare(spark)
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of close fingerprints."""
    prepare(spark)
    return simhash.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    prepare(spark)
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document: doc_id and ids."""
    prepare(spark)
    return bpe.encode_documents(docs, byte_bpe_vocabulary())


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_filter),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mix", source_mix),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Each stage's result is a table in the
    shared checkpoint folder, so a failure repeats one stage at most."""
    docs = table(spark, folder, "documents")
    root = f"{staging_root(spark)}/corpus-pipeline/{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
