"""Splitting Arrow columns of text into words with whole-buffer numpy operations.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 never uses these bytes inside a longer character, so
splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes worked on at a time inside one batch.
SLICE_BYTES = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def byte_set(chars: str) -> np.ndarray:
    """A 256-entry mask of the given ASCII characters."""
    mask = np.zeros(256, bool)
    mask[list(chars.encode("ascii"))] = True
    return mask


def visible(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    return ~_SPACE[data]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset of each text's start and
    of the last one's end. A null counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in consecutive slices of about SLICE_BYTES, at least one text in each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """All words of a slice of texts. ``data`` holds their bytes end to end, word ``i``
    at ``at[i]:at[i + 1]``; text ``t`` has the words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    at: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.at) - 1

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    def array(self) -> pa.Array:
        return binary_array(self.data, self.at)


def binary_array(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """A binary Arrow array over consecutive pieces of ``data``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(at) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(at, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def split_words(data: np.ndarray, at: np.ndarray, lower: bool = False) -> Words:
    """The words of texts given as :func:`buffers` returns them; ``lower`` maps A-Z to a-z."""
    solid = visible(data)
    begins = np.ones(len(data), bool)
    begins[1:] = ~solid[:-1]
    begins[at[:-1][at[:-1] < len(data)]] = True
    begins &= solid
    starts = np.flatnonzero(begins)
    kept = data[solid]
    if lower:
        kept = _LOWER[kept]
    return Words(kept, np.append(np.flatnonzero(begins[solid]), len(kept)), np.searchsorted(starts, at))


def sum_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the consecutive ranges ``first[t]:first[t + 1]``."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, equal for equal words, and the distinct words by number."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


# Words of letters and digits: every byte of a character beyond ASCII counts as a letter.
_ALPHANUMERIC = np.full(256, ord(" "), np.uint8)
_ALPHANUMERIC[0x80:] = np.arange(0x80, 0x100)
_ALPHANUMERIC[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = list(b"0123456789abcdefghijklmnopqrstuvwxyz")
_ALPHANUMERIC[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = list(b"abcdefghijklmnopqrstuvwxyz")


def alphanumeric_words(texts: pa.Array) -> Words:
    """The longest runs of digits, ASCII letters and characters beyond ASCII; A-Z count as a-z."""
    data, at = buffers(texts)
    return split_words(_ALPHANUMERIC[data], at)
