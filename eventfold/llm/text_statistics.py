"""Counts that describe a text's form: words, symbols, capitals, repeated lines and phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventfold.llm.text import Words, binary_array, buffers, byte_set, codes, slices, split_words, sum_per_text, visible

_SYMBOL = byte_set("#*$%&|<>")
_UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LINE_FEED = 0x0A

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts")


def _repeated_lines(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text the lines that have a word and equal an earlier line."""
    feed = data == _LINE_FEED
    starts = np.sort(np.concatenate([at[:-1], np.flatnonzero(feed) + 1]))
    bounds = np.append(starts, len(data))
    solid = np.concatenate([[0], np.cumsum(visible(data))])
    has_word = solid[bounds[1:]] > solid[bounds[:-1]]
    feeds = np.concatenate([[0], np.cumsum(feed)])
    line, _ = codes(binary_array(data[~feed], bounds - feeds[bounds]))
    text = np.searchsorted(at, starts, side="right") - 1
    seen = np.stack([text[has_word], line[has_word]])
    distinct = np.unique(seen, axis=1)[0] if seen.size else seen[0]
    size = len(at) - 1
    return np.bincount(seen[0], minlength=size) - np.bincount(distinct, minlength=size)


def _repeated_words(words: Words) -> np.ndarray:
    """For each text the words inside a window of three words that the text has twice or more."""
    code, distinct = codes(words.array())
    text = words.text_of_word()
    inside = np.flatnonzero(text[2:] == text[:-2]) if len(code) > 2 else np.zeros(0, np.int64)
    base = max(len(distinct), 1)
    pair = code[inside] * base + code[inside + 1]
    if base ** 3 >= 1 << 63:  # number the pairs, so that a pair and a word fit in 63 bits
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair * base + code[inside + 2]
    order = np.argsort(window, kind="stable")  # within equal windows, texts stay in order
    equal = (np.diff(window[order]) == 0) & (np.diff(text[inside[order]]) == 0)
    twice = inside[np.concatenate([order[:-1][equal], order[1:][equal]])]
    marked = np.zeros(len(code), bool)
    for k in range(3):
        marked[twice + k] = True
    return sum_per_text(marked, words.first)


def _counts(texts: pa.Array) -> list[np.ndarray]:
    data, at = buffers(texts)
    words = split_words(data, at)
    chars = sum_per_text((words.data & 0xC0) != 0x80, words.at[words.first])
    return [
        words.per_text, chars, sum_per_text(_SYMBOL[data], at), _repeated_lines(data, at), _repeated_words(words),
        sum_per_text(_UPPER[data], at), sum_per_text(data == ord("!"), at),
    ]


def text_counts(text: Column | str) -> Column:
    """A struct of counts of ``text``, all bigint and all 0 for a null text:

    ``n_words``; ``word_chars``, the words' code points; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that occur twice or more in the text;
    ``n_capitals``, the letters A-Z; ``n_shouts``, exclamation marks.
    """

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>")
    def counts(texts: pa.Array) -> pa.Array:
        parts = [_counts(part) for part in slices(texts)] or [[np.zeros(0, np.int64)] * len(COUNTS)]
        columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
        return pa.StructArray.from_arrays(columns, list(COUNTS))

    return counts(F.coalesce(text, F.lit("")))
