"""Fingerprints by which changed copies of a text can be told, without the text.

A fingerprint is made of a text's improbable byte windows. How improbable a window
is follows from its entropy: over all texts, some values of entropy are common and
others rare, and rare ones are preferred. Of every run of neighbouring windows the
rarest is chosen, the leftmost among equals, so that a change in one place leaves
the choice elsewhere as it was. Chosen windows go into a Bloom filter, and when it
is full into the next one of a chain.

Two fingerprints are as alike as their filters share bits beyond what chance would
bring, each filter of the smaller one against its best match in the other.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import whole_text
from tarmac.llm.words import SLICE_BYTES, slices

#: Bytes of a window, neighbouring windows of which one is chosen, and how often a window must be the one to count.
WINDOW = 16
NEIGHBOURS = 16
CHOSEN = 4
#: Steps from no entropy to the most that a window can have.
LEVELS = 1000
#: Below this level a window hardly varies, such as a row of dashes, and tells nothing.
LEAST_LEVEL = 100
#: Bits of a filter, bits that a window sets, and windows that fill it.
BITS = 2048
HASHES = 5
FULL = 160
#: Bytes worked on at a time.
PART = 1 << 16
#: Ranges of doc_id for each shuffle partition when documents are put in order.
RANGES_PER_PARTITION = 4

_SPREAD = np.concatenate(([0], np.rint(np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1)) * (1 << 20)))).astype(np.int64)
_STEP = np.diff(_SPREAD)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy, from 0 to ``LEVELS``, of the window that begins at each byte.

    The entropy changes with each byte that enters or leaves the window by an
    amount that depends on how many equal bytes are in it, which is counted for
    all places at once.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    entered, left = np.cumsum(_STEP[before]), np.cumsum(_STEP[after])
    spread = entered[WINDOW - 1 :]
    spread[1:] -= left[: len(spread) - 1]
    return (_SPREAD[WINDOW] - spread) * LEVELS // _SPREAD[WINDOW]


def _parts(data: np.ndarray, overlap: int) -> Iterator[tuple[int, np.ndarray]]:
    """The bytes in parts that repeat the last ``overlap`` of the part before."""
    for first in range(0, max(0, len(data) - overlap), PART):
        yield first, data[first : first + PART + overlap]


def _ends_within(starts: np.ndarray, size: int) -> np.ndarray:
    """For texts end to end, whether the ``size`` bytes from each place on are of one text."""
    fits = np.ones(starts[-1], bool)
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        fits[max(start, end - size + 1) : end] = False
    return fits


def _flat(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes end to end, and where each text begins."""
    starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))))).astype(np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), starts


def count_levels(texts: list[bytes]) -> np.ndarray:
    """How many windows of the texts have each level of entropy."""
    data, starts = _flat(texts)
    fits, counts = _ends_within(starts, WINDOW), np.zeros(LEVELS + 1, np.int64)
    for first, part in _parts(data, WINDOW - 1):
        levels = entropy_levels(part)
        counts += np.bincount(levels[fits[first : first + len(levels)]], minlength=LEVELS + 1)
    return counts


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each level of entropy, 0 for the rarest; ``LEVELS + 1`` for levels that tell nothing."""
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS + 1)
    ranks[:LEAST_LEVEL] = LEVELS + 1
    return ranks


def _choose(data: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where the chosen windows begin."""
    span = WINDOW + NEIGHBOURS - 1
    fits, places, often = _ends_within(starts, span), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for first, part in _parts(data, span - 1):
        rank = ranks[entropy_levels(part)]
        least = rank << 32 | np.arange(len(rank))
        lag = 1
        while lag < NEIGHBOURS:
            least = np.minimum(least[:-lag], least[lag:])
            lag *= 2
        won = least[fits[first : first + len(least)] & (least >> 32 <= LEVELS)] & 0xFFFFFFFF
        place, times = np.unique(won, return_counts=True)
        places.append(place + first)
        often.append(times)
    place, owner = np.unique(np.concatenate(places), return_inverse=True)
    return place[np.bincount(owner, np.concatenate(often), len(place)) >= CHOSEN]


def _hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the window at each place."""
    words = data[places[:, None] + np.arange(WINDOW)].view(np.uint64)
    total = np.zeros(len(places), np.uint64)
    for column in words.T:
        total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def filters_of(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The chain of filters of each text, one in a row; an empty text has none.

    A text in which no window is chosen, such as a very short one, counts as one window.
    """
    data, starts = _flat(texts)
    places = _choose(data, starts, ranks)
    owners, hashes = np.searchsorted(starts, places, side="right") - 1, _hashes(data, places)
    counts = np.bincount(owners, minlength=len(texts))
    number = np.arange(len(places)) - (np.cumsum(counts) - counts)[owners]
    whole = np.flatnonzero((counts == 0) & (np.diff(starts) > 0))
    digests = [int.from_bytes(hashlib.sha256(texts[i]).digest()[:8], "little") for i in whole]
    owners, number = np.concatenate((owners, whole)), np.concatenate((number, np.zeros(len(whole), np.int64)))
    hashes = np.concatenate((hashes, np.array(digests, np.uint64)))
    counts[whole] = 1
    chains = np.concatenate(([0], np.cumsum(-(-counts // FULL))))
    bits = np.zeros((chains[-1], BITS), bool)
    for k in range(HASHES):
        bits[chains[owners] + number // FULL, (hashes >> np.uint64(11 * k) & np.uint64(BITS - 1)).astype(np.int64)] = True
    return np.split(np.packbits(bits, axis=1), chains[1:-1])[: len(texts)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How much two chains of filters have in common, from 0 to 1."""
    if np.array_equal(a, b):
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    small, large = sorted((a, b), key=lambda chain: (int(np.bitwise_count(chain).sum()), chain.tobytes()))
    large_bits, total, matched = np.bitwise_count(large).sum(axis=1, dtype=np.int64), 0, 0.0
    for one in small:
        bits = int(np.bitwise_count(one).sum())
        share, most = large_bits / BITS, np.minimum(bits, large_bits)
        # Two standard deviations above what chance brings, and more for the best of many filters.
        margin = 2 + np.sqrt(2 * np.log(len(large)))
        chance = np.minimum(most - 1, bits * share + margin * np.sqrt(bits * share * (1 - share)))
        shared = np.bitwise_count(large & one).sum(axis=1, dtype=np.int64)
        matched += bits * max(0.0, float(((shared - chance) / np.maximum(1, most - chance)).max()))
        total += bits
    return min(1.0, matched / total)


def learn_rarity(documents: DataFrame) -> np.ndarray:
    """Ranks of the levels of entropy over all texts; fingerprints compare only if made with the same ranks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                counts += count_levels(texts.cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(counts)], ["level", "windows"])

    found = documents.select(whole_text("text").alias("text")).mapInArrow(count, "level bigint, windows bigint")
    counts = dict(found.groupBy("level").agg(F.sum("windows")).collect())
    return rarity_ranks(np.array([counts.get(level, 0) for level in range(LEVELS + 1)]))


def spelled(chain: np.ndarray) -> str:
    """The fingerprint as text."""
    return base64.b64encode(chain.tobytes()).decode()


def read_fingerprint(text: str) -> np.ndarray:
    """The chain of filters that ``spelled`` was given."""
    return np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, BITS // 8)


def fingerprint_documents(documents: DataFrame, ranks: np.ndarray) -> DataFrame:
    """One row per document: doc_id and fingerprint; it is empty for a null or empty text."""

    def fingerprint(texts: pa.Array) -> pa.Array:
        chains = [chain for part in slices(texts) for chain in filters_of(part.cast(pa.binary()).to_pylist(), ranks)]
        return pa.array([spelled(chain) for chain in chains], pa.string())

    return documents.select("doc_id", F.arrow_udf(fingerprint, "string")(whole_text("text")).alias("fingerprint"))


def half_replaced(text: str, other: str) -> str:
    """The text with its last half, rounded down, replaced by as much of the beginning of the other."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _compare(batches: Iterator[pa.RecordBatch], ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Fingerprints of texts in order, each with the one after it in its range."""
    waiting: list[tuple] = []
    size = 0

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        texts = [text for _, _, _, text in rows]
        pairs = [i for i, (row, after) in enumerate(zip(rows, rows[1:])) if row[0] == after[0] and not row[1]]
        edited = [half_replaced(texts[i], texts[i + 1]) for i in pairs]
        chains = filters_of([text.encode() for text in texts + edited], ranks)
        found = [
            {
                "doc_id": rows[i][2],
                "n_chars": len(texts[i]),
                "edited_sha256": hashlib.sha256(changed.encode()).hexdigest(),
                "fingerprint": spelled(chains[i]),
                "edited_fingerprint": spelled(edited_chain),
                "near_edited": likeness(chains[i], edited_chain),
                "near_next": likeness(chains[i], chains[i + 1]),
            }
            for i, changed, edited_chain in zip(pairs, edited, chains[len(texts) :], strict=True)
        ]
        return pa.RecordBatch.from_pylist(found, _COMPARED)

    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("range", "follows", "doc_id", "text")), strict=True):
            waiting.append(row)
            size += len(row[3])
            if size > SLICE_BYTES // 4:
                yield compared(waiting)
                waiting, size = waiting[-1:], len(row[3])
    yield compared(waiting)


_COMPARED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def compare_with_edits(documents: DataFrame, ranks: np.ndarray) -> DataFrame:
    """How well fingerprints tell a half-replaced text from another one, for every document.

    The next document is the one with the next smaller doc_id; the smallest, and
    null ones after it, are followed by the largest. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness to the
    text whose last half is replaced by the beginning of the next one) and near_next
    (likeness to the next one).

    Documents are put in order within ranges of doc_id. Each range also gets the
    first document of the range after it, so every document meets its next one.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text("text").alias("text"))
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def range_of(ids: pa.Array) -> np.ndarray:
        found = np.searchsorted(cuts, ids.fill_null(0).to_numpy(zero_copy_only=False), side="left")
        return np.where(ids.is_null().to_numpy(zero_copy_only=False), -1, found)

    number = F.arrow_udf(lambda ids: pa.array(range_of(ids), pa.int64()), "bigint")
    firsts = rows.select("doc_id", number("doc_id").alias("range")).groupBy("range").agg(F.max("doc_id").alias("first")).orderBy(F.desc("range")).collect()
    follows = {after.first: [before.range] for before, after in zip(firsts[-1:] + firsts[:-1], firsts, strict=True)}

    def places(ids: pa.Array) -> pa.Array:
        own = zip(ids.to_pylist(), range_of(ids).tolist(), strict=True)
        listed = [[{"range": place, "follows": False}, *({"range": before, "follows": True} for before in follows.get(i, ()))] for i, place in own]
        return pa.array(listed, pa.list_(pa.struct([("range", pa.int64()), ("follows", pa.bool_())])))

    placed = rows.select("doc_id", "text", F.inline(F.arrow_udf(places, "array<struct<range: bigint, follows: boolean>>")("doc_id")))
    in_order = placed.repartition("range").sortWithinPartitions("range", "follows", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    kinds = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order.mapInArrow(lambda batches: _compare(batches, ranks), kinds)
