"""Words of a batch of texts as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A batch is held as one code per word, the
distinct words the codes stand for, and where each text's words start, so
work per distinct word is done once per batch and the rest is array work.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes worked on at a time; bounds the arrays built from a batch.
SLICE_BYTES = 4_000_000


class Words(NamedTuple):
    """``distinct[codes[starts[i]:starts[i + 1]]]`` are the words of text ``i``."""

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The batch in runs of about ``most`` bytes, nulls as empty texts; a longer text is a run of its own.

    Runs have 32-bit offsets, also where the session hands over texts with 64-bit ones.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first, done = 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield texts.slice(first, last - first).cast(pa.string())
        first, done = last, int(ends[last - 1])


def split_words(texts: pa.Array) -> Words:
    """Split texts without nulls into words."""
    lists = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:  # what stands before leading and after trailing white space
        keep = codes != empty
        owners = np.repeat(np.arange(len(texts)), counts)[keep]
        codes, counts = codes[keep], np.bincount(owners, minlength=len(texts))
    return Words(codes, coded.dictionary, np.concatenate(([0], np.cumsum(counts))).astype(np.int64))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash for every word in place, the same in every process."""
    distinct = words.distinct.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[words.codes]


_STEP = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= _STEP
        total += hashes[k : n + k]
    total ^= total >> np.uint64(31)
    total *= _STEP
    crosses = np.zeros(n + size, bool)
    for end in starts[1:-1]:
        crosses[max(0, end - size + 1) : min(end, n)] = True
    at = np.flatnonzero(~crosses[:n])
    return total[at], at
