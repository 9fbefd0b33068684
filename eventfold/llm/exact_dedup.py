"""Exact deduplication of documents whose texts are equal up to white space.

Documents are compared by a digest of the text without white space. A few digests can
hold a large share of all rows (boilerplate pages, error messages), so they are split
off first: Misra-Gries summaries of the partitions name every digest that may be
frequent, an exact count verifies them, and their winners, a table of bounded size, are
broadcast so that their copies are resolved where they are read. Only the remaining
digests, none of which is frequent, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.llm.runtime import one_of_each, staged, text_key

WHITE_SPACE = " \t\n\x0b\f\r"

# A digest is frequent when it holds more than one row in this many. At most this many
# digests can be, which bounds every summary and the broadcast table.
COUNTERS = 1000


def _rank() -> Column:
    """Sorts the row that stays first: the longest text, then the smallest id."""
    return F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").alias("id"))


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, the text's length in code points, and the SHA-256 ``digest`` of the text
    without white space. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", text_key("text").alias("text_key"), F.length(text).alias("length"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"))


def _summarise(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """The Misra-Gries summary of a partition: at most ``counters`` digests. A digest's
    counter is below its true count by at most rows / (counters + 1)."""
    summary = pd.Series(dtype="int64")
    for batch in batches:
        summary = summary.add(batch["digest"].value_counts(), fill_value=0).astype("int64")
        if len(summary) > counters:
            # Taking the next-largest count off all of them removes counters + 1 equal
            # shares of rows at a time, as single decrements would.
            summary = summary - summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > 0]
    yield pd.DataFrame({"digest": summary.index, "counter": summary.to_numpy("int64")})


def frequent_winners(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``digest``, ``keep_id`` and ``group_size`` of every digest that holds more than one
    row in ``counters``: fewer than ``counters`` of them.

    Partitions keep summaries of 2 * ``counters`` entries, whose counters together miss at
    most half of such a digest's least count. Comparing the summed counters with the other
    half therefore loses no frequent digest, and leaves fewer than 2 * ``counters``
    candidates to count exactly.
    """
    total = rows.count()
    summaries = rows.select("digest").mapInPandas(
        lambda batches: _summarise(batches, 2 * counters), "digest binary, counter long")
    candidates = summaries.groupBy("digest").agg(F.sum("counter").alias("counter")).where(
        F.col("counter") * 2 * counters > total)
    return (
        rows.join(F.broadcast(candidates.select("digest")), "digest")
        .groupBy("digest").agg(F.min(_rank()).alias("best"), F.count("*").alias("group_size"))
        .where(F.col("group_size") * counters > total)
        .select("digest", F.col("best.id").alias("keep_id"), "group_size"))


def exact_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row for each row of ``docs`` (columns doc_id and text) with the group of equal
    texts it is in: ``doc_id``, ``keep_id`` (the row that stays: the longest original text,
    then the smallest id), ``group_size``, ``kept`` and the ``digest`` of the text.

    Null, empty and all-blank texts are equal to each other. Rows that repeat a doc_id are
    reported as often as they occur. Other columns of ``docs`` are ignored.
    """
    rows = staged(digests(docs), "text-digests")
    frequent = F.broadcast(staged(frequent_winners(rows, counters), "frequent-texts"))
    same = Window.partitionBy("digest")
    rare = (
        rows.join(frequent, "digest", "left_anti")
        .withColumn("keep_id", F.min(_rank()).over(same)["id"])
        .withColumn("group_size", F.count("*").over(same)))
    groups = rows.join(frequent, "digest").unionByName(rare)
    return groups.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "text_key")


def drop_exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return one_of_each(docs, exact_groups(docs, counters))


def text_groups(docs: DataFrame) -> DataFrame:
    """:func:`exact_groups` with the digest as lower-case hexadecimal text."""
    return exact_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
