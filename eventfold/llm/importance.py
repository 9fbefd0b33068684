"""Drawing documents that resemble a target collection, by importance resampling.

A text's features are its words and pairs of neighbouring words, hashed into buckets. A
bucket that is more frequent in the target texts than in the corpus has a positive gain; a
document's weight is the mean gain of its features. Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, with chances in proportion to
the exponential of their weights.

Hashing every n-gram by itself would read each word once for every n-gram it is in. Instead,
each text is scanned once with its words joined by single spaces, and the running CRC at both
ends of each word is kept. CRCs are linear over GF(2): shifting the CRC of what lies before an
n-gram by the n-gram's length and adding it to the CRC up to the n-gram's end cancels the
text before it, and leaves the n-gram's own CRC.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.llm.runtime import staged
from eventfold.llm.text import Words, alphanumeric_words, slices

BUCKETS = 10_000
MAX_WORDS = 2  # in a feature
MIN_WORDS = 20  # in a document that can be drawn
PERCENT = 25
SEED = 7


def _apply(operator: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit numbers, given by its values for each byte at each place."""
    return (operator[0][crcs & 0xFF] ^ operator[1][crcs >> 8 & 0xFF]
            ^ operator[2][crcs >> 16 & 0xFF] ^ operator[3][crcs >> 24])


@cache
def _shifts() -> list[np.ndarray]:
    """The maps that append 1, 2, 4, 8, ... zero bytes to what a CRC stands for."""
    one = np.array([[crc32(b"\0", byte << 8 * place) ^ crc32(b"\0") for byte in range(256)] for place in range(4)], np.uint32)
    maps = [one]
    while len(maps) < 40:  # enough for any text
        maps.append(_apply(maps[-1], maps[-1]))
    return maps


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What ``crcs`` add to the CRC of a text that goes on for ``lengths`` more bytes."""
    crcs = crcs.copy()
    for bit, operator in enumerate(_shifts()):
        rest = lengths >> bit
        if not rest.any():
            break
        chosen = np.flatnonzero(rest & 1)
        crcs[chosen] = _apply(operator, crcs[chosen])
    return crcs


def ngram_crcs(words: Words, n: int, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The CRC of each run of ``n`` words of one text, joined by single spaces, and the text's
    number. ``starts`` and ``ends`` are the running CRCs before and after each word."""
    text = words.text_of_word()
    first = np.flatnonzero(text[:max(len(text) - n + 1, 0)] == text[n - 1:])
    length = words.at[first + n] - words.at[first] + n - 1
    return ends[first + n - 1] ^ shift(starts[first], length), text[first]


def running_crcs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The CRC of all that comes before each word, and of the same with the word; a space
    stands before every word."""
    starts, ends, crc = [], [], 0
    for word in words.array().to_pylist():
        crc = crc32(b" ", crc)
        starts.append(crc)
        crc = crc32(word, crc)
        ends.append(crc)
    return np.array(starts, np.uint32), np.array(ends, np.uint32)


def feature_buckets(text: Column | str) -> Column:
    """``n_words`` of ``text`` and the ``buckets`` of all its features, two bytes for each."""

    @F.arrow_udf("struct<n_words: bigint, buckets: binary>")
    def features(texts: pa.Array) -> pa.Array:
        n_words, packed = [np.zeros(0, np.int64)], []
        for part in slices(texts):
            words = alphanumeric_words(part)
            ends = running_crcs(words)
            found = [ngram_crcs(words, n, *ends) for n in range(1, MAX_WORDS + 1)]
            text_of = np.concatenate([t for _, t in found])
            order = np.argsort(text_of, kind="stable")
            buckets = (np.concatenate([c for c, _ in found]) % BUCKETS).astype("<u2")[order].tobytes()
            upto = 2 * np.cumsum(np.append(0, np.bincount(text_of, minlength=len(part))))
            packed.extend(buckets[a:b] for a, b in zip(upto.tolist(), upto[1:].tolist()))
            n_words.append(words.per_text)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), pa.array(packed, pa.binary())], ["n_words", "buckets"])

    return features(F.coalesce(text, F.lit("")))


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features of all rows are in each bucket. Tasks count theirs first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target texts to its share in
    the corpus, rounded down. Every bucket counts as seen once more than it was."""
    ratio = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def mean_gain(buckets: Column | str, gains: np.ndarray) -> Column:
    """The mean of ``gains`` over a row's features, rounded down; 0 without features."""

    @F.arrow_udf("bigint")
    def mean(rows: pa.Array) -> pa.Array:
        found = (np.frombuffer(row, "<u2") for row in rows.to_pylist())
        return pa.array([int(gains[b].sum()) // len(b) if len(b) else 0 for b in found], pa.int64())

    return mean(buckets)


def gumbel_noise(key: Column | str, seed: int = SEED) -> Column:
    """A thousandfold Gumbel variate drawn from a hash of ``key``, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3, ... in the given order over the whole table. Ranges of
    the order are sorted side by side; only their sizes are added up in one place."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = staged(
        rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranges")
    # The number holds the range in its upper bits and the place in the range in the lower 33.
    part = F.shiftright("place", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return (
        placed.withColumn("part", part).join(F.broadcast(before), "part")
        .withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("part", "place", "before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each row of ``docs`` (columns doc_id and text): ``doc_id``, ``n_features``,
    ``weight``, ``score`` (the weight with noise) and ``rank``, the place among the documents
    drawn, or null. Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn; ``target`` (column text) is what they should resemble.

    Null and wordless texts have no features and weight 0. Ties go to the smaller doc_id; of rows
    that repeat a doc_id and score, any comes first. Texts are read whole; other columns are ignored.
    """
    rows = staged(docs.select("doc_id", feature_buckets("text").alias("found")).select("doc_id", "found.*"), "text-features")
    wanted = target.select(feature_buckets("text").alias("found")).select("found.*")
    gains = bucket_gains(bucket_counts(rows), bucket_counts(wanted))
    weighed = staged(
        rows.select("doc_id", "n_words", F.expr("length(buckets) div 2").alias("n_features"), mean_gain("buckets", gains).alias("weight"))
        .withColumn("score", F.col("weight") + gumbel_noise("doc_id")), "text-weights")
    eligible = weighed.where(F.col("n_words") >= min_words)
    drawn = eligible.count() * percent // 100
    places = ranked(eligible, F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    others = weighed.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return (
        places.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(others)
        .select("doc_id", "n_features", "weight", "score", "rank"))
