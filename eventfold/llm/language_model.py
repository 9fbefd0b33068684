"""Scoring documents with an n-gram language model built from the corpus itself.

The probability of a word after a context is drawn from what followed that context in the
corpus, and from the next shorter context, which weighs as much as n ** ``GROWTH`` more
occurrences after n real ones: the more often a context occurs, the more different words
follow it. Probabilities therefore follow from counts alone, and every n-gram counts,
however rare it is.

The model is applied as an automaton. Its states are contexts, and each n-gram is an arc
from its context that reads its last word, at the cost of its log-probability, and leads to
the longest context that the text then ends in. A context without an arc for a word has a
failure arc to the next shorter one, at the cost of that one's share in the weight. Texts are
read once from left to right; the state carries all that the next word depends on.

Neither the corpus's n-grams nor its texts have to fit in memory. Texts are gathered in
blocks. Each block sends its distinct n-grams to the tasks that count them, dealt evenly by
hash, gets their counts in the whole corpus back, and builds the part of the automaton that
its texts can reach. A common n-gram is sent once for each block. N-grams are known by 60
bits of a hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventfold.llm.runtime import fold_of, staged
from eventfold.llm.text import buffers, slices, split_words, sum_per_text

FOLDS = 10
ORDER = 3
GROWTH = 1.0
# Added to every word's count, so that unseen words have a probability.
SMOOTHING = 0.1

# Tokens in a block, and n-grams that are counted at a time, about.
BLOCK_TOKENS = 1_000_000
BUCKET_NGRAMS = 2_000_000
# Pieces of a block that are read side by side.
LANES = 4096

# The end of a text is a token of its own, the word of length zero.
_END = xxh64_intdigest(b"")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.uint64(1)  # the lowest bit of a single word's key
_KEY_BITS = 61


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with their bytes of equal rank side by side."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], n * 8, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _pack_ascending(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint64)


def text_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """The texts of ``docs`` in blocks: ``block``, its number; ``doc_id``, ``learn`` and
    ``n_tokens`` of its texts; the hashes of its distinct ``words``; and its ``tokens``, as
    places among them. ``learned`` is the number of tokens in texts to learn from."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[tuple[pa.Array, pa.Array, np.ndarray, pa.Array]] = []

        def block() -> pa.RecordBatch:
            ids, learned, sizes, words = zip(*waiting)
            coded = pa.chunked_array(words).combine_chunks().dictionary_encode()
            hashes = np.array([xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
            ids, learned, sizes = pa.concat_arrays(ids), pa.concat_arrays(learned), np.concatenate(sizes)
            tokens = np.full(sizes.sum(), len(hashes), np.int64)  # the end token comes after all words
            inside = np.ones(len(tokens), bool)
            inside[np.cumsum(sizes) - 1] = False
            places = coded.indices.to_numpy(zero_copy_only=False)
            # Common words get low numbers, which compress well.
            order = np.argsort(-np.bincount(places, minlength=len(hashes)), kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            tokens[inside] = rank[places]
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays([
                pa.array([number]), one(ids), one(learned), one(pa.array(sizes)),
                pa.array([_pack(np.append(hashes[order], np.uint64(_END)))], pa.binary()), pa.array([_pack(tokens)], pa.binary()),
                pa.array([int(sizes[learned.to_numpy(zero_copy_only=False)].sum())])],
                ["block", "doc_id", "learn", "n_tokens", "words", "tokens", "learned"])

        for batch in batches:
            start = 0
            for part in slices(batch.column(2)):
                words = split_words(*buffers(part), lower=True)
                waiting.append((batch.column(0).slice(start, len(part)), batch.column(1).slice(start, len(part)), words.per_text + 1, words.array()))
                start += len(part)
                if sum(int(w[2].sum()) for w in waiting) >= BLOCK_TOKENS:
                    yield block()
                    waiting.clear()
                    number += 1
        if waiting:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        gather, f"block long, doc_id array<{kind}>, learn array<boolean>, n_tokens array<long>, words binary, tokens binary, learned long")


def _ngrams(words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each order the keys of the n-grams that end at each token, and whether they lie
    inside its text. The lowest bit of a key tells single words from longer n-grams."""
    hashes = words[tokens]
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys, whole = [hashes], [np.ones(len(hashes), bool)]
    for order in range(2, ORDER + 1):
        longer = hashes.copy()
        longer[1:] += keys[-1][:-1] * _STEP
        keys.append(longer)
        whole.append(place >= order - 1)
    return [k >> np.uint64(65 - _KEY_BITS) << np.uint64(1) | (_WORD if i == 0 else np.uint64(0)) for i, k in enumerate(keys)], whole


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of ``ordered`` starts."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)


def ngram_counts(blocks: DataFrame, bits: int) -> DataFrame:
    """How often the distinct n-grams of each block occur in all texts to learn from:
    ``counts`` for each ``block`` and ``bucket``, in the order of their keys. There are
    2 ** ``bits`` buckets. The row of a bucket without a block has the number of its
    ``distinct`` words."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block, words, tokens, sizes, learn = (batch.column(i)[row] for i in range(5))
                sizes = sizes.values.to_numpy()
                keys, whole = _ngrams(_unpack(words.as_py()), _unpack(tokens.as_py()).astype(np.int64), sizes)
                learned = np.repeat(learn.values.to_numpy(zero_copy_only=False), sizes).astype(np.uint64)
                for quarter in range(4):  # of all keys, to bound the memory that sorting takes
                    found = np.concatenate([
                        (k << np.uint64(1) | learned)[inside & (k >> np.uint64(_KEY_BITS - 2) == quarter)] for k, inside in zip(keys, whole)])
                    found.sort()
                    starts = _starts(found >> np.uint64(1))
                    counts = np.add.reduceat(found & np.uint64(1), starts) if len(starts) else found
                    distinct = found[starts] >> np.uint64(1)
                    buckets = (distinct >> np.uint64(_KEY_BITS - bits)).astype(np.int64)
                    first = _starts(buckets)
                    parts = list(zip(first.tolist(), [*first[1:].tolist(), len(buckets)]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(buckets[first]), pa.array([block.as_py()] * len(parts), pa.int64()),
                        pa.array([_pack_ascending(distinct[i:j]) for i, j in parts], pa.binary()),
                        pa.array([_pack(counts[i:j]) for i, j in parts], pa.binary())],
                        ["bucket", "block", "keys", "counts"])

    def add_up(sent: pa.Table) -> pa.Table:
        keys = [_unpack_ascending(k) for k in sent["keys"].to_pylist()]
        counts = np.concatenate([_unpack(n) for n in sent["counts"].to_pylist()]).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        joined = np.concatenate(keys)
        order = np.argsort(joined, kind="stable")
        starts = _starts(joined[order])
        sums = np.add.reduceat(counts[order], starts)
        words = int(np.count_nonzero((joined[order[starts]] & _WORD).astype(bool) & (sums > 0)))
        counts[order] = np.repeat(sums, np.diff(np.append(starts, len(order))))
        bucket = sent["bucket"][0].as_py()
        return pa.table({
            "bucket": pa.array([bucket] * (len(keys) + 1), pa.int64()), "block": pa.array([*sent["block"].to_pylist(), None], pa.int64()),
            "counts": pa.array([*(_pack(n) for n in np.split(counts, ends)), None], pa.binary()),
            "distinct": pa.array([None] * len(keys) + [words], pa.int64())})

    return (
        blocks.select("block", "words", "tokens", "n_tokens", "learn").mapInArrow(send, "bucket long, block long, keys binary, counts binary")
        .groupBy("bucket").applyInArrow(add_up, "bucket long, block long, counts binary, distinct long"))


@dataclass
class Automaton:
    """States are numbers; 0 is the empty context. The arc that reads ``word`` in ``state`` is
    found under ``state * words + word`` in ``arcs``, which ascend, with the log10 probability
    ``log_p`` and the next state ``to``. ``failure`` and ``log_share`` belong to states."""

    words: int
    arcs: np.ndarray
    log_p: np.ndarray
    to: np.ndarray
    failure: np.ndarray
    log_share: np.ndarray

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """The log10 probability of each token. The tokens are cut into pieces that are read side
        by side; as a state depends on the last ``ORDER`` - 1 words only, each piece gets its
        first state by reading so many words before it."""
        found = np.zeros(len(tokens))
        length = max(1, -(-len(tokens) // LANES))
        starts = np.arange(0, len(tokens), length)
        states = np.zeros(len(starts), np.int64)
        for ahead in range(1 - ORDER, length):
            lanes = np.flatnonzero((starts + ahead >= 0) & (starts + ahead < len(tokens)))
            at = starts[lanes] + ahead
            cost = np.zeros(len(lanes))
            waiting = np.arange(len(lanes))
            while len(waiting):  # until a state has an arc
                state = states[lanes[waiting]]
                arc = tokens[at[waiting]]
                key = state * self.words + arc
                deep = np.flatnonzero(state)  # the empty context's arcs come first, one for each word
                arc[deep] = np.minimum(np.searchsorted(self.arcs, key[deep]), len(self.arcs) - 1)
                reads = self.arcs[arc] == key
                cost[waiting] += np.where(reads, self.log_p[arc], self.log_share[state])
                states[lanes[waiting]] = np.where(reads, self.to[arc], self.failure[state])
                waiting = waiting[~reads]
            if ahead >= 0:
                found[at] = cost
        return found


def automaton(keys: list[np.ndarray], whole: list[np.ndarray], tokens: np.ndarray, every: np.ndarray, counts: np.ndarray,
              p: np.ndarray, end: int) -> Automaton:
    """The states and arcs that texts can reach. ``every`` holds the distinct ``keys`` of all
    orders in ascending order, with their ``counts``. Words are numbered in the order of their
    keys, and ``p`` are their probabilities by themselves. After the word ``end`` a text is over."""
    words = len(p)
    # The n-grams of the order before: their number at each token, counts, probabilities and first state.
    number, count, first = tokens, counts[(every & _WORD).astype(bool)], 1
    states = [(np.zeros(1, np.int64), np.zeros(1)), (np.zeros(words, np.int64), count)]
    arcs = [(np.arange(words), p, first + np.arange(words), np.arange(words))]
    for order in range(1, ORDER):
        inside = np.flatnonzero(whole[order])
        found, at, numbers = np.unique(keys[order][inside], return_index=True, return_inverse=True)
        own = counts[np.searchsorted(every, found)]
        seen, at = own > 0, inside[at]
        own, at = own[seen], at[seen]
        context, suffix = number[at - 1], number[at]
        weight = np.maximum(count[context], 1) ** GROWTH
        p = (own + weight * p[suffix]) / (count[context] + weight)
        key = (first + context) * words + tokens[at]
        if order < ORDER - 1:
            states.append((first + suffix, own))
            number = np.zeros(len(tokens), np.int64)  # only read where the n-gram was seen
            number[inside] = (np.cumsum(seen) - 1)[numbers]
            count, first = own, first + len(count)
            suffix = np.arange(len(own))
        arcs.append((key, p, first + suffix, tokens[at]))
    key, p, to, word = map(np.concatenate, zip(*arcs))
    failure, count = map(np.concatenate, zip(*states))
    weight = np.maximum(count, 1) ** GROWTH
    ordered = np.argsort(key)
    return Automaton(
        words, key[ordered], np.log10(p[ordered]), np.where(word == end, 0, to)[ordered], failure, np.log10(weight / (count + weight)))


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Learn from the rows of ``docs`` (columns doc_id and text) where ``learn`` is true, and
    score all of them: ``doc_id``; ``learn``; ``n_tokens``, the words and one end token;
    ``n_known``, those that the model has seen; ``train_tokens``, the number of tokens
    learned from; ``base_score``, the log10 probability by word counts alone; and
    ``score``, the model's.

    A null or empty text is one end token. Repeated rows count and are scored as often as they
    occur; other columns are ignored.
    """
    # Blocks are numbered before they are written, so the numbers are settled once.
    blocks = staged(text_blocks(docs, learn), "text-blocks")
    trained, tokens = blocks.agg(
        F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()
    bits = max(2, math.ceil(math.log2(max(ORDER * tokens / BUCKET_NGRAMS, 1))))
    counted = staged(ngram_counts(blocks, bits), "ngram-counts")
    distinct = counted.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]

    def traverse(block: pa.Table, counted: pa.Table) -> pa.Table:
        sizes = block["n_tokens"].combine_chunks().values.to_numpy()
        hashes, tokens = _unpack(block["words"][0].as_py()), _unpack(block["tokens"][0].as_py()).astype(np.int64)
        by_key = np.argsort(hashes)
        number = np.empty(len(hashes), np.int64)
        number[by_key] = np.arange(len(hashes))
        hashes, tokens, end = hashes[by_key], number[tokens], number[-1]
        keys, whole = _ngrams(hashes, tokens, sizes)
        # The counts stand in the order of the distinct keys.
        every = np.sort(np.concatenate([k[inside] for k, inside in zip(keys, whole)]))
        every = every[_starts(every)]
        parts = sorted(zip(counted["bucket"].to_pylist(), counted["counts"].to_pylist()))
        counts = np.concatenate([_unpack(n) for _, n in parts]).astype(np.float64)
        n = counts[(every & _WORD).astype(bool)]
        p = (n + SMOOTHING) / (trained + SMOOTHING * (distinct + 1))
        found = automaton(keys, whole, tokens, every, counts, p, end).read(tokens)
        first = np.append(0, np.cumsum(sizes))
        return pa.table({
            "doc_id": block["doc_id"].combine_chunks().values, "learn": block["learn"].combine_chunks().values, "n_tokens": pa.array(sizes),
            "n_known": pa.array(sum_per_text(n[tokens] > 0, first)), "base_score": pa.array(sum_per_text(np.log10(p)[tokens], first)),
            "score": pa.array(sum_per_text(found, first))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = blocks.select("block", "doc_id", "learn", "n_tokens", "words", "tokens").groupBy("block").cogroup(
        counted.where("block IS NOT NULL").select("block", "bucket", "counts").groupBy("block")).applyInArrow(
        traverse, f"doc_id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "learn", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score")


def score_corpus(docs: DataFrame) -> DataFrame:
    """Learn from all documents outside the held-out fold and :func:`score` all of them, with
    ``held_out`` in place of ``learn``."""
    return score(docs, fold_of("doc_id", FOLDS) != 0).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
