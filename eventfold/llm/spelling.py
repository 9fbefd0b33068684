"""Grouping words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced letter turns one into the other. The
rarer word of a near pair is taken for a variant of the more frequent one.

Words are dealt into blocks of equal length. One edit changes a word's letter counts by a
squared distance of at most two, and its length by at most one, so only blocks of equal or
adjacent lengths are compared: the product of two matrices of letter counts gives all squared
distances between two blocks at once, and the few pairs at a distance of at most two are then
checked letter by letter.

The words of one length are divided further by how many of their letters fall in each of a few
parts of the alphabet, their kind. An edit takes a letter from one part at most and adds one to
another, so most blocks of equal or adjacent length need no comparison either. Blocks hold a
bounded number of letters, and each pair of blocks is a row of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.runtime import staged
from eventfold.llm.text import buffers, codes, slices, split_words

MIN_LETTERS = 5
MIN_OCCURRENCES = 3
# A form is at least so many times as frequent as its variant.
DOMINANCE = 2
# One in so many occurrences of a word in a document, by hash, is read with a letter missing.
SLIP = 97

ALPHABET = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
# Parts of the alphabet that tell kinds of words apart: every fifth letter is in the same one.
PARTS = 5
# Letters in a block, about: 4,000 words of ten letters.
BLOCK_LETTERS = 40_000
# Squared distances, or letters of pairs, worked on at a time.
_AT_ONCE = 4_000_000

_LOWER = np.full(256, ord(" "), np.uint8)
_LOWER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LOWER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_ACCENTED = 0xC3  # the first byte of the characters from U+00C0 to U+00FF, which have two


def _letters_only(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z as a-z and all but a-z and U+00C0 to U+00FF as spaces."""
    out = _LOWER[data]
    first = np.flatnonzero(data == _ACCENTED)
    out[first], out[first + 1] = _ACCENTED, data[first + 1]
    return out


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in the texts of ``docs``, a row or more for
    each word of at least ``MIN_LETTERS`` letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = np.array([crc32(f"{'' if i is None else i}:".encode()) for i in batch.column(0).to_pylist()], np.int64)
            done = 0
            for part in slices(batch.column(1)):
                data, at = buffers(part)
                words = split_words(_letters_only(data), at)
                code, distinct = codes(words.array())
                base = max(len(distinct), 1)
                inside, times = np.unique(words.text_of_word() * base + code, return_counts=True)
                spelled = distinct.to_pylist()
                length = np.array([len(w.decode()) for w in spelled], np.int64)
                inside, times = (a[length[inside % base] >= MIN_LETTERS] for a in (inside, times))
                code, prefix = inside % base, prefixes[done + inside // base]
                hashes = np.array([crc32(spelled[c], p) for c, p in zip(code.tolist(), prefix.tolist())], np.int64)
                slipped = hashes % SLIP == 0
                counts = Counter()
                for c, h, n in zip(code[slipped].tolist(), hashes[slipped].tolist(), times[slipped].tolist()):
                    word, gone = spelled[c].decode(), h % int(length[c])
                    if len(word) > MIN_LETTERS:
                        counts[word[:gone] + word[gone + 1:]] += n
                whole = np.bincount(code[~slipped], times[~slipped], base).astype(np.int64)
                used = np.flatnonzero(whole)
                yield pa.RecordBatch.from_arrays([
                    pa.array([*(spelled[c].decode() for c in used.tolist()), *counts], pa.string()),
                    pa.array([*whole[used].tolist(), *counts.values()], pa.int64())], ["word", "n"])
                done += len(part)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "word string, n long")


def _letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each letter of the alphabet is in ``words``, a row of code points each."""
    place = np.where(words < 0xC0, words - ord("a"), words - 0xC0 + 26)
    rows = np.arange(len(words))[:, None] * len(ALPHABET)
    counts = np.bincount((rows + place).ravel(), minlength=len(words) * len(ALPHABET)).reshape(-1, len(ALPHABET))
    return counts.astype(np.float32 if words.shape[1] < 2000 else np.float64)  # squares must stay exact


def _one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which rows of code points turn into each other by exactly one edit."""
    length = shorter.shape[1]
    same = shorter == longer[:, :length]
    if longer.shape[1] == length:
        return (~same).sum(axis=1) == 1
    front = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    back = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= length


def near_words(shorter: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all near pairs between two blocks of words, a row of code points each. The
    words of the second block may be one letter longer."""
    a, b = _letter_counts(shorter), _letter_counts(longer)
    one = lambda rows: np.ones((len(rows), 1), rows.dtype)
    # |a|^2 + |b|^2 - 2ab as a single product, over the letters that both blocks have.
    shared = a.any(axis=0) & b.any(axis=0)
    a = np.hstack([a[:, shared], (a * a).sum(axis=1, keepdims=True), one(a)])
    b = np.hstack([-2 * b[:, shared], one(b), (b * b).sum(axis=1, keepdims=True)]).T
    found = [np.zeros((2, 0), np.int64)]
    step = max(1, _AT_ONCE // len(longer))
    for start in range(0, len(shorter), step):
        x, y = np.divmod(np.flatnonzero(a[start:start + step] @ b <= 2), len(longer))
        x += start
        checked = max(1, _AT_ONCE // shorter.shape[1])
        for first in range(0, len(x), checked):
            i, j = x[first:first + checked], y[first:first + checked]
            near = _one_edit(shorter[i], longer[j])
            found.append(np.stack([i[near], j[near]]))
    x, y = np.concatenate(found, axis=1)
    return x, y


def _adjacent(kind: Column) -> Column:
    """The kinds of words that one edit can turn a word of ``kind`` into, each two kinds from one
    side only: the kind itself, one letter moved to another part, and one letter more."""
    def changed(**by: int) -> Column:
        return F.array(*(kind[part] + by.get(f"_{part}", 0) for part in range(PARTS)))

    moved = [changed(**{f"_{i}": 1, f"_{j}": -1}) for i in range(PARTS) for j in range(i + 1, PARTS)]
    return F.array(kind, *moved, *(changed(**{f"_{i}": 1}) for i in range(PARTS)))


def near_pairs(words: DataFrame) -> DataFrame:
    """All near pairs among the distinct ``words`` (columns word and n), in both directions:
    ``word``, ``near`` and ``near_n``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                spelled, count, length = (row["letters"], row["other_letters"]), (row["n"], row["other_n"]), (row["length"], row["other_length"])
                points = [np.frombuffer(s.encode("utf-32-le"), "<u4").astype(np.int64).reshape(-1, k) for s, k in zip(spelled, length)]
                x, y = near_words(*points)
                if row["same"]:  # a block with itself finds every pair twice
                    x, y = x[x < y], y[x < y]
                left, right = ([s[i * k:i * k + k] for i in at.tolist()] for s, k, at in zip(spelled, length, (x, y)))
                n = np.concatenate([np.array(count[1], np.int64)[y], np.array(count[0], np.int64)[x]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(left + right, pa.string()), pa.array(right + left, pa.string()), pa.array(n)], ["word", "near", "near_n"])

    parts = [F.length(F.translate("word", "".join(set(ALPHABET) - set(ALPHABET[part::PARTS])), "")) for part in range(PARTS)]
    words = words.select("word", "n", F.length("word").alias("length"), F.array(*parts).alias("kind"))
    sizes = words.groupBy("kind").agg(F.ceil(F.sum("length") / BLOCK_LETTERS).alias("blocks"))
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = staged(
        words.join(sizes, "kind").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
        .repartition(tasks, "kind", "block")  # or a frequent kind would stay in one task
        .groupBy("kind", "block", "length").agg(F.collect_list(F.struct("word", "n")).alias("words"))
        .select("kind", "block", "length", F.concat_ws("", "words.word").alias("letters"), F.col("words.n").alias("n")), "word-blocks")
    others = blocks.toDF("other_kind", "other", "other_length", "other_letters", "other_n")
    same_kind = F.col("kind") == F.col("other_kind")
    return (
        blocks.withColumn("other_kind", F.explode(_adjacent(F.col("kind")))).join(others, "other_kind")
        .where(~same_kind | (F.col("other") >= F.col("block")))
        .select("letters", "n", "length", "other_letters", "other_n", "other_length", (same_kind & (F.col("other") == F.col("block"))).alias("same"))
        .mapInArrow(compare, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and its ``root`` for each row of ``forms`` (columns word and form): where the forms
    lead in the end. Each round doubles the number of steps taken, and a chain is no longer than
    the logarithm of the largest count, because each form is more frequent than its word."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("via"), F.col("root").alias("further"))
        nexts = staged(roots.join(onward, roots["root"] == onward["via"], "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        roots = nexts.select("word", "root")
        if nexts.where("moved").isEmpty():
            return roots


def variants(docs: DataFrame) -> DataFrame:
    """One row for each word of at least ``MIN_LETTERS`` letters that the texts of ``docs`` (columns
    doc_id and text) hold ``MIN_OCCURRENCES`` times or more: ``word``; its ``form``, the most
    frequent near word if that is at least ``DOMINANCE`` times as frequent, else null; ``root``,
    where following the forms ends; ``n`` occurrences; ``n_near`` near words; and ``form_n``, the
    form's occurrences.

    Words are runs of a-z and U+00C0 to U+00FF, with A-Z as a-z. Some occurrences, chosen by a
    hash of doc_id and word, are read with a letter missing, as if misspelt. Ties go to the word
    that comes first in code-point order. Null texts have no words, repeated rows count as often
    as they occur, words of any length are compared whole, and other columns are ignored.
    """
    words = staged(
        word_counts(docs).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_OCCURRENCES), "word-counts")
    best = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarer"), F.col("near").alias("near"))).alias("best"))
    formed = staged(
        words.join(best, "word", "left").withColumn("dominant", -F.col("best.rarer") >= DOMINANCE * F.col("n"))
        .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                F.when(F.col("dominant"), F.col("best.near")).alias("form"),
                F.when(F.col("dominant"), -F.col("best.rarer")).alias("form_n")), "word-forms")
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
