"""The operators applied to the tables in a folder, one ``<name>.parquet`` for each table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventfold.llm import (
    bpe, decontamination, exact_dedup, importance, language_id, language_model, mixing, quality_classifier, quality_rules,
    simhash, spelling,
)
from eventfold.llm.runtime import prepare


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def byte_bpe_vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one that the environment
    variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    return bpe.encoding_digests(table(spark, folder, "documents"), byte_bpe_vocabulary())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality."""
    return quality_classifier.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are equal up to white space."""
    return exact_dedup.text_groups(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model of the corpus."""
    return language_model.score_corpus(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints are close."""
    return simhash.document_groups(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by rules whose cutoffs are certified on labelled documents."""
    return quality_rules.rule_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language."""
    return language_id.identify_languages(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources to their target weights and show what is taken of each document."""
    return mixing.mix_shares(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find the passages of benchmark items in every document."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those that resemble the benchmark items."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group the words of all documents that are spelling variants of each other."""
    return spelling.variants(table(spark, folder, "documents"))
