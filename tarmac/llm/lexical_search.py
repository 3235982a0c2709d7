"""Rank documents for texts by the words they share, exactly.

Terms are runs of digits, letters and characters beyond ASCII, with A-Z as a-z.
A term weighs the more the fewer documents hold it, counts less with each
repetition, and counts less in long documents. All scores are whole numbers, so
they are the same on every machine.

Each task turns its documents into tries. A document is the list of the terms it
shares with any of the searched texts, most frequent terms first, so documents
that hold the same common terms share a path. Every node knows, for each term,
the most repetitions among the documents below it, and the shortest of them. That
bounds their scores from above, and a search goes down only where the bound
reaches the best documents found so far. Tasks hand on their best documents only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import whole_text
from tarmac.llm.words import slices, split_words
from tarmac.operators.ranking import top_per_group

#: Bytes of searched texts handled in one pass over the documents.
BLOCK_BYTES = 1 << 22
#: Documents times terms in one trie.
CELLS = 1 << 23
#: Documents below a node that is not divided further.
LEAF = 16

_FOLD = np.full(256, ord(" "), np.uint8)
_FOLD[128:] = np.arange(128, 256)
for _kept in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz"):
    _FOLD[list(_kept)] = list(_kept)
_FOLD[ord("A") : ord("Z") + 1] = _FOLD[ord("a") : ord("z") + 1]


def folded(texts: pa.Array) -> pa.Array:
    """The texts with A-Z as a-z and a space for every character that is in no term."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_FOLD[data]))


class Item(NamedTuple):
    """A searched text: its id, the numbers of its terms, and what each weighs in it."""

    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


class Corpus(NamedTuple):
    """Documents with a term, terms in all documents, and the documents that hold each searched term."""

    documents: int
    terms: int
    holders: dict[str, int]

    def weight(self, term: str) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holders.get(term, 0) + 1)))

    def length_share(self, lengths: np.ndarray) -> np.ndarray:
        """100 for a document of mean length, and less or more with a quarter of the difference."""
        return 75 + 25 * lengths * self.documents // max(1, self.terms)


def _vectors(texts: pa.Array, terms: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of the texts: the first one's number, how often each has each of the terms, and all its terms."""
    done, most = 0, max(1, CELLS // max(1, len(terms)))
    for part in slices(texts):
        words = split_words(folded(part))
        numbers = pc.fill_null(pc.index_in(words.distinct, terms), -1).to_numpy(zero_copy_only=False)[words.codes]
        for first in range(0, len(part), most):
            starts = words.starts[first : first + most + 1]
            within = numbers[starts[0] : starts[-1]]
            at = np.flatnonzero(within >= 0)
            rows = np.searchsorted(starts - starts[0], at, side="right") - 1
            count = len(starts) - 1
            often = np.bincount(rows * len(terms) + within[at], minlength=count * len(terms)).reshape(count, len(terms))
            yield done + first, often, np.diff(starts)
        done += len(part)


def _count(batches: Iterator[pa.RecordBatch], terms: pa.Array) -> Iterator[pa.RecordBatch]:
    """Holders of each term, by its number, and after them the documents with a term and their terms."""
    counts = np.zeros(len(terms) + 2, np.int64)
    for batch in batches:
        for _, often, lengths in _vectors(batch["text"], terms):
            counts += [*np.count_nonzero(often, axis=0), np.count_nonzero(lengths), lengths.sum()]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["number", "count"])


class Best:
    """The ``k`` best documents so far: highest score first, then smallest id, a null id last."""

    def __init__(self, k: int):
        self.k, self.rows, self.enough = k, [], 1

    def add(self, found: list[tuple[int, int | None]]) -> None:
        self.rows = sorted(self.rows + found, key=lambda row: (-row[0], row[1] is None, row[1]))[: self.k]
        if len(self.rows) == self.k:
            self.enough = self.rows[-1][0]


class Trie:
    """Documents in the order of their terms, and the nodes above them.

    ``often`` has a row for each document and a column for each term, frequent
    terms first; ``shares`` is each document's share for its length. A node
    stands for the documents from ``begins`` to ``ends`` and has two branches or
    none. ``most`` and ``least`` bound what is below it.
    """

    def __init__(self, often: np.ndarray, shares: np.ndarray):
        held = np.packbits(often > 0, axis=1)
        keys = [row.tobytes() for row in held]
        self.order = np.array(sorted(range(len(keys)), key=keys.__getitem__, reverse=True), np.int64)
        self.often, self.shares = often[self.order], shares[self.order]
        held = np.unpackbits(held[self.order], axis=1)
        apart = held[1:] != held[:-1]
        splits = np.where(apart.any(axis=1), apart.argmax(axis=1), apart.shape[1])
        self.begins, self.ends, self.branches = [0], [len(keys)], [None]
        node = 0
        while node < len(self.begins):
            begin, end = self.begins[node], self.ends[node]
            if end - begin > LEAF:
                middle = begin + 1 + int(splits[begin : end - 1].argmin())
                self.branches[node] = (len(self.begins), len(self.begins) + 1)
                self.begins += [begin, middle]
                self.ends += [middle, end]
                self.branches += [None, None]
            node += 1
        self.most = np.zeros((len(self.begins), often.shape[1]), np.int64)
        self.least = np.zeros(len(self.begins), np.int64)
        for node in reversed(range(len(self.begins))):
            if self.branches[node]:
                left, right = self.branches[node]
                np.maximum(self.most[left], self.most[right], out=self.most[node])
                self.least[node] = min(self.least[left], self.least[right])
            else:
                below = slice(self.begins[node], self.ends[node])
                self.most[node] = self.often[below].max(axis=0)
                self.least[node] = self.shares[below].min()

    def search(self, item: Item, ids: list, best: Best) -> None:
        """Add the documents to ``best`` that are good enough, the most promising branches first."""
        bounds = score(self.most[:, item.terms], self.least, item.weights).tolist()
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            if bounds[node] < best.enough:
                continue
            if self.branches[node]:
                open_nodes += sorted(self.branches[node], key=bounds.__getitem__)
            else:
                below = slice(self.begins[node], self.ends[node])
                scores = score(self.often[below, item.terms], self.shares[below], item.weights)
                good = np.flatnonzero(scores >= best.enough)
                if len(good):
                    best.add([(score, ids[row]) for row, score in zip(self.order[below][good].tolist(), scores[good].tolist(), strict=True)])


def score(often: np.ndarray, shares: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each row of term counts."""
    return (1_000_000_000 * often // (1000 * often + 12 * shares[:, None])) @ weights


def _search(batches: Iterator[pa.RecordBatch], terms: pa.Array, items: list[Item], corpus: Corpus, k: int) -> Iterator[pa.RecordBatch]:
    """The k best of a task's documents for each item."""
    best = [Best(k) for _ in items]
    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        for first, often, lengths in _vectors(batch["text"], terms):
            trie = Trie(often, corpus.length_share(lengths))
            for item, top in zip(items, best, strict=True):
                trie.search(item, ids[first : first + len(lengths)], top)
    rows = [{"item_id": item.item_id, "doc_id": doc_id, "score": score} for item, top in zip(items, best, strict=True) for score, doc_id in top.rows]
    yield pa.RecordBatch.from_pylist(rows, _FOUND)


_FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _blocks(items: DataFrame) -> Iterator[dict[int | None, Counter]]:
    """The terms of all items, about ``BLOCK_BYTES`` of text at a time."""
    texts = items.select(F.col("item_id").cast("bigint").alias("item_id"), whole_text("text").alias("text"))
    blocks = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    for block in range(blocks):
        found: dict[int | None, Counter] = {}
        for row in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            found.setdefault(row.item_id, Counter()).update(folded(pa.array([row.text]))[0].as_py().split())
        yield found


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank (from 1), doc_id, score.

    ``documents`` has doc_id and text, ``items`` has item_id and text. Equal scores
    are ranked by doc_id, a null one last; documents that score 0 are left out, so
    an item without terms gets no rows. A null text has no terms. Rows that share an
    item_id are one item with the terms of all; documents that share a doc_id are
    ranked each on its own.

    The searched texts are sent to every task, a block of bounded size at a time.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text("text").alias("text"))
    found = texts.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in _blocks(items):
        terms = pa.array(sorted(set().union(*block.values())), pa.string())
        counted = texts.select("text").mapInArrow(lambda batches, terms=terms: _count(batches, terms), "number bigint, count bigint")
        counts = dict(counted.groupBy("number").agg(F.sum("count")).collect())
        holders = sorted(((term, counts.get(i, 0)) for i, term in enumerate(terms.to_pylist())), key=lambda pair: (-pair[1], pair[0]))
        corpus = Corpus(counts.get(len(terms), 0), counts.get(len(terms) + 1, 0), dict(holders))
        place = {term: i for i, (term, _) in enumerate(holders)}
        searched = [
            Item(item_id, np.array([place[t] for t in often], np.int64), np.array([n * corpus.weight(t) for t, n in often.items()], np.int64))
            for item_id, often in block.items()
        ]
        search = lambda batches, terms=pa.array(place, pa.string()), items=searched, corpus=corpus: _search(batches, terms, items, corpus, k)
        found = found.union(texts.mapInArrow(search, found.schema))
    return top_per_group(found, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k).select("item_id", "rank", "doc_id", "score")
