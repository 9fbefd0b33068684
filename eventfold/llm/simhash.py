"""Near-duplicate detection with SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of its word shingles'
hashes. Documents are linked if their fingerprints differ in at most ``max_bits`` bits.
To find links without comparing all pairs, a fingerprint is cut into blocks: two
fingerprints that differ in few bits must agree in all but ``max_bits`` of the blocks,
so they meet under the key made of those blocks. Within a key the Hamming distance is
verified and only a spanning forest of the links is passed on, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.components import connected_components
from eventfold.llm.runtime import one_of_each, staged, text_key
from eventfold.llm.text import buffers, slices, split_words

HASH_SEED = 42

# With 8 blocks of 8 bits and 2 differing bits, a key fixes 48 bits. The fingerprints
# under one key differ only in the other 16, so there are at most 65,536 distinct ones.
BLOCKS = 8

# Shingle hashes whose bits are counted at a time.
_VOTES = 65_536


def _majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``."""
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES):
        part = hashes[start:start + _VOTES].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(texts: pa.Array, words_per_shingle: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    data, at = buffers(texts)
    words = split_words(data, at, lower=True)
    # The words again, with one space after each.
    spaced = np.full(len(words.data) + len(words), ord(" "), np.uint8)
    length = np.diff(words.at)
    spaced[np.arange(len(words.data)) + np.repeat(np.arange(len(words)), length)] = words.data
    raw = spaced.tobytes()
    begins = (words.at[:-1] + np.arange(len(words))).tolist()
    ends = (words.at[1:] + np.arange(len(words))).tolist()
    out = np.zeros(len(texts), np.uint64)
    for t, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
        if a == b:
            continue
        last = min(words_per_shingle, b - a) - 1
        hashes = [xxh64_intdigest(raw[i:j], HASH_SEED) for i, j in zip(begins[a:b - last], ends[a + last:b])]
        out[t] = _majority(np.array(hashes, np.uint64))
    return out


def fingerprint(text: Column | str, words_per_shingle: int) -> Column:
    """The SimHash of ``text`` as a bigint (the 64 bits as a signed number).

    A-Z count as a-z. Shingles are runs of ``words_per_shingle`` words joined by a space,
    counted as often as they occur; a shorter text is one shingle. A text without words,
    or null, has the fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(part, words_per_shingle) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return simhash(F.coalesce(text, F.lit("")))


def block_keys(value: Column, max_bits: int, blocks: int = BLOCKS) -> Column:
    """All keys of a fingerprint: one for each choice of ``blocks - max_bits`` blocks, with
    the fingerprint's bits in them. Fingerprints that differ in at most ``max_bits`` bits
    share at least one key."""
    width = 64 // blocks
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - max_bits)):
        mask = sum(((1 << width) - 1) << (width * b) for b in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints that connect exactly those that a chain of
    distances of at most ``max_bits`` connects; fewer links than fingerprints."""
    left, right = [], []
    rest = values
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= max_bits
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), one))
                right.append(found)
                reached.extend(found)
                rest = rest[~near]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``src``, ``dst``) between the distinct values of column ``fingerprint`` that
    join every two values whose Hamming distance is at most ``max_bits``, directly or
    through other such values."""

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [forest(np.sort(np.asarray(v, np.int64)), max_bits) for v in batch["values"]]
            none = np.zeros(0, np.int64)
            yield pd.DataFrame({"src": np.concatenate([none, *(p[0] for p in pairs)]),
                                "dst": np.concatenate([none, *(p[1] for p in pairs)])})

    # Each fingerprint becomes many keys, so the few bytes they take are spread over all tasks.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        fingerprints.select("fingerprint").distinct().repartition(tasks)
        .select("fingerprint", F.explode(block_keys(F.col("fingerprint"), max_bits)).alias("key"))
        .groupBy("key").agg(F.collect_list("fingerprint").alias("values"))
        .where(F.size("values") > 1).select("values")
        .mapInPandas(verified, "src bigint, dst bigint").distinct())


def near_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row for each row of ``docs`` (columns doc_id and text): ``doc_id``, its
    ``fingerprint`` (bigint) and ``component_id``, the smallest doc_id that links lead to.

    Texts without words (null, empty, blank) share the fingerprint 0 and are linked like
    any others. Repeated rows are reported as often as they occur; a null doc_id counts in
    a component only if no other id does. Other columns are ignored.
    """
    prints = staged(docs.select(
        "doc_id", text_key("text").alias("text_key"), fingerprint("text", words_per_shingle).alias("fingerprint")), "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(links(prints, max_bits))
    component = (
        smallest.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    component = staged(component, "fingerprint-components")
    ids = component.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (
        prints.join(component.join(ids, "component").select("fingerprint", "component_id"), "fingerprint")
        .select("doc_id", "fingerprint", "component_id", "text_key"))


def drop_near_copies(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id."""
    groups = near_groups(docs, words_per_shingle, max_bits)
    return one_of_each(docs, groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(docs: DataFrame) -> DataFrame:
    """:func:`near_groups` with the fingerprint as 16 hexadecimal digits."""
    return near_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
