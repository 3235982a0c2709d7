"""Find which texts a regular expression can match, by an inverted index of trigrams.

A pattern is turned into a Boolean query over the trigrams that every match
must contain. An index of one batch of texts holds, for each trigram that some
query asks for, the rows it occurs in; a query intersects and unites those
lists. The rows found may match and are to be verified; all others cannot.
Trigrams are taken over UTF-8 bytes with A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Alternatives followed at once while a pattern is read; beyond it, what is known so far is used.
MOST_STRINGS = 64


class All(NamedTuple):
    """Rows that satisfy every part. Without parts: all rows."""

    parts: tuple


class Any(NamedTuple):
    """Rows that satisfy some part."""

    parts: tuple


EVERYTHING = All(())


def trigram_query(pattern: str) -> All | Any | bytes:
    """What the text must contain for ``pattern`` to match; ``EVERYTHING`` if no trigram is sure."""
    parts, open_strings = _required(_parser.parse(pattern))
    return _all([*parts, _any_string(open_strings)])


def _required(items: Iterable) -> tuple[list, set[str]]:
    """Conditions already sure, and the strings of which one ends what was read last."""
    parts: list = []
    strings = {""}
    for item in items:
        choices = _choices(item)
        if choices is not None and len(choices) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, choices)}
            continue
        parts.append(_any_string(strings))
        strings = {""}
        if choices is not None:
            strings = choices
        elif item[0] in (_parser.MAX_REPEAT, _parser.MIN_REPEAT) and item[1][0] > 0:
            parts.append(_whole(item[1][2]))
        elif item[0] is _parser.SUBPATTERN:
            parts.append(_whole(item[1][3]))
        elif item[0] is _parser.BRANCH:
            parts.append(_any([_whole(branch) for branch in item[1][1]]))
    return parts, strings


def _whole(items: Iterable) -> All | Any | bytes:
    parts, strings = _required(items)
    return _all([*parts, _any_string(strings)])


def _choices(item: tuple) -> set[str] | None:
    """All strings the item can match, in lower case, or None if they are too many."""
    kind, value = item
    if kind is _parser.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is _parser.IN:
        found = set()
        for part, what in value:
            if part is _parser.LITERAL and what < 128:
                found.add(chr(what).lower())
            elif part is _parser.RANGE and what[1] < 128 and what[1] - what[0] < 4:
                found |= {chr(c).lower() for c in range(what[0], what[1] + 1)}
            else:
                return None
        return found if len(found) <= 5 else None
    if kind is _parser.AT:
        return {""}
    if kind is _parser.SUBPATTERN:
        return _sequence(value[3])
    if kind is _parser.BRANCH:
        branches = [_sequence(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is _parser.MAX_REPEAT and value[1] <= 3:
        once = _sequence(value[2])
        if once is None or len(once) ** int(value[1]) > MOST_STRINGS:
            return None
        return {"".join(x) for n in range(value[0], int(value[1]) + 1) for x in product(once, repeat=n)}
    return None


def _sequence(items: Iterable) -> set[str] | None:
    strings = {""}
    for item in items:
        choices = _choices(item)
        if choices is None or len(choices) * len(strings) > MOST_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, choices)}
    return strings


def _any_string(strings: set[str]) -> All | Any | bytes:
    return _any([_all([s[i : i + 3].encode() for i in range(len(s) - 2)]) for s in sorted(strings)])


def _all(parts: list) -> All | Any | bytes:
    kept = tuple(dict.fromkeys(p for p in parts if p != EVERYTHING))
    return kept[0] if len(kept) == 1 else All(kept)


def _any(parts: list) -> All | Any | bytes:
    if EVERYTHING in parts:
        return EVERYTHING
    kept = tuple(dict.fromkeys(parts))
    return kept[0] if len(kept) == 1 else Any(kept)


def trigrams_of(query: All | Any | bytes) -> set[bytes]:
    """The trigrams that the query asks for."""
    return {query} if isinstance(query, bytes) else set().union(*map(trigrams_of, query.parts))


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


class TrigramIndex:
    """For a batch of texts, the rows that hold each of the wanted trigrams."""

    def __init__(self, wanted: Iterable[bytes]):
        self.wanted = sorted(wanted)
        self.number = np.zeros(1 << 24, np.uint16)
        for k, gram in enumerate(self.wanted, 1):
            self.number[int.from_bytes(gram, "big")] = k

    def postings(self, texts: pa.Array) -> dict[bytes, np.ndarray]:
        """Sorted rows by trigram. ``texts`` has no nulls."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        if data is None or offsets[-1] - offsets[0] < 3:
            return {}
        folded = _FOLD[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]].astype(np.uint32)
        numbers = self.number[folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]]
        at = np.flatnonzero(numbers)
        rows = np.searchsorted(offsets[1:] - offsets[0], at, side="right")
        pairs = np.unique(numbers[at].astype(np.int64) * len(texts) + rows)
        found = np.searchsorted(pairs, np.arange(1, len(self.wanted) + 2) * len(texts))
        return {gram: pairs[found[k] : found[k + 1]] % len(texts) for k, gram in enumerate(self.wanted)}


def matching_rows(query: All | Any | bytes, postings: dict[bytes, np.ndarray], rows: int) -> np.ndarray:
    """Sorted rows of the batch that satisfy the query."""
    if isinstance(query, bytes):
        return postings.get(query, np.empty(0, np.int64))
    lists = [matching_rows(part, postings, rows) for part in query.parts]
    if isinstance(query, Any):
        return np.unique(np.concatenate(lists))
    found = np.arange(rows)
    for one in sorted(lists, key=len):
        found = np.intersect1d(found, one, assume_unique=True)
    return found
