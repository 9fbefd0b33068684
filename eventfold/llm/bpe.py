"""Byte-level BPE encoding and decoding of documents.

Texts are split into words in Spark's tasks; each task keeps a table of its distinct words,
encodes every distinct word once, and joins the ids back to the words' positions. This
works because a byte-level BPE never merges across a word's leading space or a single
line feed, so a text's ids are its words' ids in a row. Decoding joins ids to a table
with one row for each piece of the vocabulary, whose size the vocabulary fixes.

The table belongs to a task rather than to the whole corpus: nothing is shuffled,
a lost executor costs only its own partitions, and memory is bounded by a partition's text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.text import binary_array, buffers, slices

# Words encoded in one call, whose results are large objects before their ids are taken out.
ENCODE_WORDS = 2_000

# Distinct words a task's table may hold before it is started afresh.
TABLE_WORDS = 300_000


# White space beyond ASCII, in UTF-8.
_WIDE_SPACE = [chr(c).encode() for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def word_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the words of texts start, given as :func:`eventfold.llm.text.buffers` returns them.

    A word starts before a space or line feed that stands alone between two visible
    characters, and after such a line feed. Other white space stays inside a word."""
    solid = data > 0x20
    raw = data.tobytes()
    for space in _WIDE_SPACE:
        found = raw.find(space)
        while found >= 0:
            solid[found:found + len(space)] = False
            found = raw.find(space, found + len(space))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    alone = np.zeros(len(data), bool)
    alone[1:-1] = solid[:-2] & solid[2:] & ~edge[1:-2] & ~edge[2:-1]
    feed = alone & (data == 0x0A)
    edge[:-1] |= feed | alone & (data == 0x20)
    edge[1:] |= feed
    return np.flatnonzero(edge[:-1])


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str):
    """The tokenizer, built once in each worker. It runs on the task's own core: a pool of
    threads would take other tasks' cores, and each thread keeps memory of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordTable:
    """Distinct words and their ids: word ``row[w]`` has ``ids[starts[r]:starts[r + 1]]``."""

    def __init__(self, vocabulary: str):
        self.tokenizer = _tokenizer(vocabulary)
        self.clear()

    def clear(self) -> None:
        self.row: dict[bytes, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def rows(self, words: list[bytes]) -> np.ndarray:
        """The table rows of ``words``, which are distinct; new words are encoded first."""
        if len(self.row) > TABLE_WORDS:
            self.clear()
        new = [w for w in words if w not in self.row]
        coded = []
        for i in range(0, len(new), ENCODE_WORDS):
            batch = [w.decode() for w in new[i:i + ENCODE_WORDS]]
            coded += [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        ends = self.starts[-1] + np.cumsum([len(i) for i in coded], dtype=np.int64)
        self.starts = np.concatenate([self.starts, ends])
        self.ids = np.concatenate([self.ids, *coded])
        return np.fromiter((self.row[w] for w in words), np.int64, len(words))


def _encode_slice(texts: pa.Array, table: _WordTable) -> pa.Array:
    data, at = buffers(texts)
    starts = word_starts(data, at)
    coded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    row = table.rows(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
    length = table.starts[row + 1] - table.starts[row]
    ends = np.concatenate([[0], np.cumsum(length)])
    # The ids of the word at a position are its row's ids, moved to where the word stands.
    source = np.arange(ends[-1]) + np.repeat(table.starts[row] - ends[:-1], length)
    first = ends[np.searchsorted(starts, at)]
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(table.ids[source]))


def encode(text: Column | str, vocabulary: str) -> Column:
    """The token ids of ``text`` as an array of int. ``vocabulary`` is the content of a
    tokenizer file in the JSON format of the tokenizers library, with a byte-level
    pre-tokenizer that adds no leading space.

    No special tokens are added; the vocabulary's own control strings inside a text
    become their single id. A null or empty text gives an empty array. Rows are
    independent, so repeated rows and other columns do not matter.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _WordTable(vocabulary)
        for texts in batches:
            parts = [_encode_slice(part, table) for part in slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(F.coalesce(text, F.lit("")))


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level piece stands for: printable Latin-1
    characters stand for themselves, the other bytes for characters from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def pieces(vocabulary: str) -> pa.Array:
    """The bytes of every id of a byte-level vocabulary, by id; unused ids are empty."""
    spec = json.loads(vocabulary)
    byte = _byte_of_char()
    table = {i: bytes(byte[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    table |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return pa.array([table.get(i, b"") for i in range(max(table) + 1)], pa.large_binary())


def decode(ids: Column | str, vocabulary: str) -> Column:
    """The text that an array of token ids stands for, control strings included. Bytes that
    are no valid UTF-8 become U+FFFD. A null or empty array gives an empty text; an id
    outside the vocabulary is an error."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pieces(vocabulary)
        for batch in batches:
            batch = pc.fill_null(batch, [])
            first = np.asarray(batch.offsets, np.int64)
            joined = table.take(batch.flatten())
            _, offsets, data = joined.buffers()
            at = np.frombuffer(offsets, np.int64)[:len(joined) + 1][first - first[0]]
            raw = memoryview(data) if data is not None else b""
            yield pa.array([str(raw[a:b], "utf-8", "replace") for a, b in zip(at, at[1:])], pa.string())

    return text(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (columns doc_id and text)."""
    return docs.select("doc_id", encode("text", vocabulary).alias("ids"))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of :func:`encode_documents` with their decoded ``text``."""
    return encoded.select("doc_id", "ids", decode("ids", vocabulary).alias("text"))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """For each document the number of its tokens and SHA-256 digests of its ids (decimal,
    joined by commas) and of the text they decode to, to compare encodings without
    moving them."""
    done = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
