"""Finding passages of benchmark items in training documents.

A document is contaminated if it shares ``WINDOW`` consecutive words with an item, or a
whole item that is shorter. Comparing all windows of all documents with all items would
shuffle the corpus many times over, so texts are winnowed: a window is known by the least
hash among the k-grams in it. Equal windows have equal least hashes, so no shared passage
of full length is missed, and neighbouring windows mostly share theirs.

The items' fingerprints become a bitmap of fixed size that is sent to all tasks. Windows of
documents whose fingerprint is not in it are dropped where the text is read; the rest are
joined with the items' windows and extended to their full length, that is, all words are
compared. A larger benchmark fills the bitmap and lets more windows through to the join, but
never changes the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from eventfold.llm.runtime import staged, text_key
from eventfold.llm.text import Words, alphanumeric_words, codes, slices

WINDOW = 10

# The bitmap has 2 ** FILTER_BITS bits: 8 MB.
FILTER_BITS = 26

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS = "struct<n_words: bigint, windows: array<struct<start: bigint, length: int, fingerprint: bigint, words: binary>>>"


def _word_hashes(words: Words) -> np.ndarray:
    number, distinct = codes(words.array())
    return np.array([xxh64_intdigest(word) for word in distinct.to_pylist()], np.uint64)[number]


def least_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` words, given by their hashes, the least hash among its k-grams,
    which are half as long as the run. Two texts that share a run share its least hash."""
    k = (length + 1) // 2
    runs = max(len(hashes) - length + 1, 0)
    grams = hashes[:runs + length - k].copy()
    for j in range(1, k):
        grams = grams * _STEP + hashes[j:j + len(grams)]
    least = grams[:runs]
    for j in range(1, length - k + 1):
        least = np.minimum(least, grams[j:j + runs])
    return least


def windows(text: Column | str, lengths: list[int] | None = None, known: Broadcast | None = None) -> Column:
    """The number of words in ``text`` and its ``windows``: the first word's number, the length
    in words, the fingerprint, and a 128-bit digest of all words.

    ``lengths`` are the lengths to look at; by default a text has windows of ``WINDOW`` words, or
    one of all its words if it has fewer. With the bitmap ``known``, only windows with a
    fingerprint in it are returned. A null text has no words."""

    @F.arrow_udf(_WINDOWS)
    def found(texts: pa.Array) -> pa.Array:
        n_words, per_text, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for part in slices(texts):
            words = alphanumeric_words(part)
            hashes, text_of = _word_hashes(words), words.text_of_word()
            own = np.minimum(words.per_text, WINDOW)
            starts, sizes, prints = [], [], []
            for length in lengths or range(1, WINDOW + 1):
                least = least_hashes(hashes, length)
                inside = text_of[:len(least)] == text_of[length - 1:]
                if lengths is None:
                    inside &= own[text_of[:len(least)]] == length
                if known is not None:
                    place = (least >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    inside &= (known.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(inside)
                starts.append(at)
                sizes.append(np.full(len(at), length))
                prints.append(least[at])
            start, size, least = np.concatenate(starts), np.concatenate(sizes), np.concatenate(prints)
            order = np.argsort(text_of[start], kind="stable")
            start, size, least = start[order], size[order], least[order]
            raw = hashes.tobytes()
            digests = [xxh3_128_digest(raw[8 * a:8 * (a + n)]) for a, n in zip(start.tolist(), size.tolist())]
            n_words.append(words.per_text)
            per_text.append(np.bincount(text_of[start], minlength=len(part)))
            columns.append((start - words.first[text_of[start]], size, least.view(np.int64), digests))
        start, size, least, digests = ([c[i] for c in columns] for i in range(4))
        none = np.zeros(0, np.int64)
        values = pa.StructArray.from_arrays([
            pa.array(np.concatenate([none, *start])), pa.array(np.concatenate([none, *size]).astype(np.int32)),
            pa.array(np.concatenate([none, *least])), pa.array([d for part in digests for d in part], pa.binary())],
            ["start", "length", "fingerprint", "words"])
        ends = np.cumsum(np.concatenate([[0], *per_text])).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_words)), pa.ListArray.from_arrays(pa.array(ends), values)], ["n_words", "windows"])

    return found(F.coalesce(text, F.lit("")))


def fingerprint_bitmap(fingerprints: DataFrame) -> np.ndarray:
    """The first bits of all values of column ``fingerprint`` as a bitmap of 2 ** FILTER_BITS bits.
    Tasks build its pieces, so the driver gets no more than its size."""
    place = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS) + 1
    pieces = (
        fingerprints.groupBy(F.bitmap_bucket_number(place).alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in pieces:
        bits = np.frombuffer(row["bits"], np.uint8)
        bitmap[(row["piece"] - 1) * len(bits):row["piece"] * len(bits)] = bits
    return bitmap


def _covered(spans: Column) -> Column:
    """The number of words inside ``spans``, an array of (start, end) in ascending order."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        spans, start,
        lambda s, span: F.struct(
            (s["words"] + F.greatest(span["end"] - F.greatest(span["start"], s["upto"]), F.lit(0))).alias("words"),
            F.greatest(span["end"], s["upto"]).alias("upto")),
        lambda s: s["words"])


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (columns doc_id and text): ``doc_id``; ``n_words``;
    ``n_hit``, the words inside passages that ``benchmark`` (columns item_id and text) has too;
    and ``item_ids``, the items with such passages as sorted strings.

    Null, empty and wordless texts match nothing, on either side. Rows that repeat a doc_id are
    reported as often as they occur, items that repeat an item_id are listed once, and an item
    without an id counts in ``n_hit`` only. Texts of any length are compared whole. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    # Items with equal texts are compared once.
    items = benchmark.select("item_id", text_key("text").alias("item"), "text")
    known = staged(
        items.dropDuplicates(["item"]).select("item", F.inline(windows("text")["windows"]))
        .select("item", "length", "fingerprint", "words").distinct(), "item-windows")
    lengths = sorted(row[0] for row in known.select("length").distinct().collect())
    bitmap = spark.sparkContext.broadcast(fingerprint_bitmap(known))
    rows = staged(
        docs.select("doc_id", windows("text", lengths or [WINDOW], bitmap).alias("found"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"), "document-windows")
    hits = (
        rows.select("row", F.inline("windows")).join(known, ["length", "fingerprint", "words"])
        .groupBy("row").agg(
            _covered(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))).alias("n_hit"),
            F.collect_set("item").alias("items")))
    hits = staged(hits, "document-hits")
    named = (
        hits.select("row", F.explode("items").alias("item"))
        .join(items.where("item_id IS NOT NULL").select("item", F.col("item_id").cast("string").alias("item_id")).distinct(), "item")
        .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (
        rows.select("row", "doc_id", "n_words").join(hits.select("row", "n_hit"), "row", "left").join(named, "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with ``benchmark``, all columns kept. Rows with
    the same doc_id stay or go together."""
    hit = overlaps(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """:func:`overlaps` with the number and a digest of the items, and whether there are any."""
    return overlaps(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
