"""Token ids of whole texts by a word tokenizer.

The tokenizer drops white space and treats each word on its own, so a word has
the same ids wherever it stands. Each distinct word of a batch is encoded once
and its ids are copied to where it occurs.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tarmac.llm.words import slices, split_words

#: Words whose ids a worker remembers; about 100 MB.
REMEMBERED = 500_000
#: Stands between words that are encoded together; a word with this character is encoded alone.
MARK = "0"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Remembers the ids of words as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.mark = self._ids([MARK])[0][0]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        alone = [w for w in words if MARK in w]
        self.known.update(zip(alone, (ids.tobytes() for ids in self._ids(alone)), strict=True))
        others = [w for w in words if MARK not in w]
        groups = [others[i : i + 200] for i in range(0, len(others), 200)]
        for group, ids in zip(groups, self._ids([f" {MARK} ".join(g) for g in groups]), strict=True):
            ends = [*np.flatnonzero(ids == self.mark), len(ids)]
            begin = 0
            for word, end in zip(group, ends, strict=True):
                self.known[word] = ids[begin:end].tobytes()
                begin = end + 1

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word."""
        if missing := [w for w in words if w not in self.known]:
            self.learn(missing)
        if len(found := [self.known.get(w) for w in words]) and None in found:  # forgotten while the others were learned
            self.learn([w for w, ids in zip(words, found, strict=True) if ids is None])
            found = [self.known[w] for w in words]
        return found


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_texts(texts: pa.Array, path: str, end: int) -> pa.Array:
    """Ids of each text and then ``end``, as little-endian unsigned 32-bit integers; null counts as empty."""
    parts = [_encode_part(part, _encoder(path), end) for part in slices(texts)]
    return pa.chunked_array(parts, pa.binary()).combine_chunks() if parts else pa.array([], pa.binary())


def _encode_part(texts: pa.Array, encoder: WordEncoder, end: int) -> pa.Array:
    words = split_words(texts)
    encoded = encoder.encode(words.distinct.to_pylist())
    flat = np.frombuffer(b"".join(encoded), "<u4")
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    begins = np.cumsum(lengths) - lengths
    length, begin = lengths[words.codes], begins[words.codes]
    ends = np.concatenate(([0], np.cumsum(length)))
    ids = flat[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])]
    text_ends = ends[words.starts[1:]]
    counts = np.diff(text_ends, prepend=0)
    out = np.full(len(ids) + len(texts), end, "<u4")
    out[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), counts)] = ids
    offsets = np.concatenate(([0], np.cumsum(counts + 1))) * 4
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])
