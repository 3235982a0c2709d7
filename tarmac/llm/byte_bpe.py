"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split by a pattern and each piece is merged on its own: of all
neighbouring tokens whose union is in the vocabulary, the pair of the lowest
rank is merged first, the leftmost among equals. A segment tree over the byte
positions holds the lowest (rank, position) of every range, so the next merge is
at the root, and a merge changes three leaves and the nodes above them.

All distinct pieces of a batch with about the same length are merged at once:
the trees are rows of one array, and each step merges one pair in every row. Where
such pieces are few, as long ones mostly are, each has a tree of its own in a list.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import whole_text
from tarmac.llm.words import slices

#: How the vocabulary's texts were split: contractions, words, numbers, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""

#: Pieces whose ids a worker remembers; about 100 MB.
REMEMBERED = 500_000
#: Pieces of about the same length that are worth merging at once.
TOGETHER = 24
#: Byte positions merged at once.
CELLS = 1 << 21
NO_PAIR = np.iinfo(np.int64).max


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Vocabulary:
    """Tokens by rank, which is also their id, and the rank of every pair that makes a token."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = dict(zip(self.ranks.values(), self.ranks, strict=True))
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs))
        self.pair_ranks = np.array([pairs[pair] for pair in self.pairs.tolist()])
        self.known: dict[str, bytes] = {}

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or -1."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], -1)

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of pieces that are not known yet."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (whole := self.ranks.get(raw)) is not None:
                self.known[piece] = np.array([whole], "<u4").tobytes()
            else:
                by_width.setdefault(max(2, 1 << (len(raw) - 1).bit_length()), []).append((piece, raw))
        for width, group in by_width.items():
            if len(group) < TOGETHER:
                self.known.update((piece, self.merge_one(raw, width)) for piece, raw in group)
                continue
            step = max(1, CELLS // width)
            for first in range(0, len(group), step):
                part = group[first : first + step]
                self.known.update(zip((piece for piece, _ in part), self.merge([raw for _, raw in part], width), strict=True))

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes, a power of two."""
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(count, width)
        place = np.arange(width)
        ids = np.where(place < lengths[:, None], self.of_byte[raw], -1)
        after = np.tile(np.arange(1, width + 1), (count, 1))
        before = np.tile(np.arange(-1, width - 1), (count, 1))
        tree = np.full((count, 2 * width), NO_PAIR)
        ranks = self.rank_of(ids[:, :-1], np.maximum(ids[:, 1:], 0))
        tree[:, width:-1] = np.where((ranks >= 0) & (ids[:, 1:] >= 0), ranks * width + place[:-1], NO_PAIR)
        for level in (width >> k for k in range(1, width.bit_length())):
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(rows):
            merged, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            follower, leader = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = merged, -1
            after[rows, at] = follower
            follows, leads = follower < lengths[rows], leader >= 0
            before[rows[follows], follower[follows]] = at[follows]
            tree[rows, width + gone] = NO_PAIR
            tree[rows, width + at] = self._leaf(merged, ids[rows, np.minimum(follower, width - 1)], at, width, follows)
            leader = np.maximum(leader, 0)
            tree[rows, width + leader] = np.where(leads, self._leaf(ids[rows, leader], merged, leader, width, leads), tree[rows, width + leader])
            for leaf in (gone, at, leader):
                node = (width + leaf) >> 1
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node >> 1
            rows = rows[tree[rows, 1] != NO_PAIR]
        kept = ids >= 0
        ends = np.cumsum(kept.sum(axis=1)) * 4
        flat = ids[kept].astype("<u4").tobytes()
        return [flat[begin:end] for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def merge_one(self, piece: bytes, width: int) -> bytes:
        """Ids of one piece of at most ``width`` bytes, a power of two."""
        count, tokens, rank_of = len(piece), self.tokens, self.ranks.get
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        ranks = self.rank_of(ids[:-1], ids[1:])
        level = np.full(width, NO_PAIR)
        level[: count - 1] = np.where(ranks >= 0, ranks * width + np.arange(count - 1), NO_PAIR)
        levels = [level]
        while len(level) > 1:
            level = np.minimum(level[::2], level[1::2])
            levels.append(level)
        tree = np.concatenate(([NO_PAIR], *reversed(levels))).tolist()
        ids, after, before = ids.tolist(), list(range(1, count + 1)), list(range(-1, count - 1))

        def put(place: int, value: int) -> None:
            node = width + place
            while node and tree[node] != value:
                tree[node] = value
                beside = tree[node ^ 1]
                if beside < value:
                    value = beside
                node >>= 1

        def pair(left: int, right: int) -> int:
            rank = rank_of(tokens[ids[left]] + tokens[ids[right]])
            return NO_PAIR if rank is None else rank * width + left

        while (best := tree[1]) != NO_PAIR:
            merged, at = divmod(best, width)
            gone = after[at]
            follower, leader = after[gone], before[at]
            ids[at], ids[gone], after[at] = merged, -1, follower
            put(gone, NO_PAIR)
            if follower < count:
                before[follower] = at
                put(at, pair(at, follower))
            else:
                put(at, NO_PAIR)
            if leader >= 0:
                put(leader, pair(leader, at))
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int, exists: np.ndarray) -> np.ndarray:
        ranks = self.rank_of(left, np.maximum(right, 0))
        return np.where(exists & (ranks >= 0), ranks * width + at, NO_PAIR)

    def encode(self, texts: list[str], split: regex.Pattern) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [split.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(list(set().union(*pieces).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, piece)) for piece in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once in each worker."""
    return Vocabulary(path)


def encode_texts(texts: pa.Array, ranks: str, pattern: str = PATTERN) -> pa.Array:
    """Ids of each text as little-endian unsigned 32-bit integers; none for null or empty text."""
    split = regex.compile(pattern)
    return pa.array([ids for part in slices(texts) for ids in vocabulary(ranks).encode(part.to_pylist(), split)], pa.binary())


def encode_documents(documents: DataFrame, ranks: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """One row per document: doc_id and ``ids``, little-endian unsigned 32-bit integers; none for null or empty text."""
    path = ranks or default_ranks()
    encode = F.arrow_udf(lambda texts: encode_texts(texts, path, pattern), "binary")
    return documents.select("doc_id", encode(whole_text("text")).alias("ids"))


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``, the UTF-8 bytes of its ``ids``."""
    path = ranks or default_ranks()
    decode = F.arrow_udf(lambda ids: pa.array([vocabulary(path).decode(x or b"") for x in ids.to_pylist()], pa.binary()), "binary")
    return encoded.withColumn("decoded", decode("ids"))
