"""Group documents that share most of their word runs.

Two documents are linked when the sets of their word runs (shingles) overlap by
at least a given share of their union; linked documents form groups.

Candidates come from a multi-index join over signatures. A signature is 32
numbers of 16 bits, each the low bits of a minimum over the set, so two sets
that overlap by a share J agree in each number with chance J. It is cut into 8
chunks of 4 numbers. Signatures that differ in at most 15 numbers have, by the
pigeonhole principle, a chunk that differs in at most one, so each chunk is
looked up four times, each time leaving out another of its numbers: every pair
within that distance meets under some key. Two sets at J = 0.8 miss each other
with a chance of about one in a million. Every link is then confirmed on the
full sets.

A key shared by thousands of documents does not make all their pairs. First each
document is compared with one hub per key. Only where a key's documents are then
still in different groups are the documents of different groups compared with
each other, so no link between groups is lost.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.frames import nulls_last, stored, whole_text
from tarmac.llm.membership import member_filter
from tarmac.llm.words import slices, split_words, window_hashes, word_hashes

CHUNKS = 8
CHUNK_NUMBERS = 4
NUMBERS = CHUNKS * CHUNK_NUMBERS
#: One-bit minima in the sketch that rules out pairs before their full sets are compared.
SKETCH_BITS = 2048
_SEEDS, _SKETCH_SEEDS = (np.random.default_rng(seed).integers(1, 2**63, (count, 2), np.int64).astype(np.uint64) | np.uint64(1) for seed, count in ((7, NUMBERS), (8, SKETCH_BITS)))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the word runs of each text, end to end, and where each text's begin.

    A-Z count as a-z. A text with fewer words than ``size`` has one run, all
    its words; a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes, starts = word_hashes(words), words.starts
    runs, at = window_hashes(hashes, starts, size)
    n = np.diff(starts)
    short = np.flatnonzero((n > 0) & (n < size))
    whole = np.fromiter((xxhash.xxh3_64_intdigest(hashes[starts[i] : starts[i + 1]].tobytes()) for i in short), np.uint64, len(short))
    counts = np.where(n >= size, n - size + 1, n > 0)
    begins = np.concatenate(([0], np.cumsum(counts))).astype(np.int64)
    found = np.empty(begins[-1], np.uint64)
    from_short = np.zeros(begins[-1], bool)
    from_short[begins[short]] = True
    found[from_short], found[~from_short] = whole, runs
    fresh = np.ones(len(found), bool)
    for i in np.flatnonzero(counts > 1):
        found[begins[i] : begins[i + 1]].sort()
    fresh[1:] = found[1:] != found[:-1]
    fresh[begins[:-1][counts > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return found[fresh], kept[begins]


def _signatures(texts: pa.Array, size: int) -> pa.Array:
    """For each text: the size of its set, a hash of the whole set, and its signature."""
    parts = []
    for part in slices(texts):
        sets, starts = shingle_sets(part, size)
        n = np.diff(starts)
        full = n > 0
        numbers = np.zeros((len(part), NUMBERS), np.int64)
        if full.any():
            for k, (mask, factor) in enumerate(_SEEDS):
                numbers[full, k] = np.minimum.reduceat((sets ^ mask) * factor, starts[:-1][full]) & np.uint64(0xFFFF)
        parts.append(
            pa.StructArray.from_arrays(
                [pa.array(n), pa.array(_set_hashes(sets, starts)), pa.FixedSizeListArray.from_arrays(numbers.ravel(), NUMBERS).cast(pa.list_(pa.int64()))],
                ["n_shingles", "node", "signature"],
            )
        )
    return pa.chunked_array(parts, _SIGNATURE).combine_chunks() if parts else pa.array([], _SIGNATURE)


_SIGNATURE = pa.struct([("n_shingles", pa.int64()), ("node", pa.int64()), ("signature", pa.list_(pa.int64()))])


def _full_sets(texts: pa.Array, size: int) -> pa.Array:
    """For each text: the hash of its set, a sketch of ``SKETCH_BITS`` bits, and the set."""
    parts = []
    for part in slices(texts):
        sets, starts = shingle_sets(part, size)
        full = np.diff(starts) > 0
        bits = np.zeros((len(part), SKETCH_BITS), bool)
        if full.any():
            for k, (mask, factor) in enumerate(_SKETCH_SEEDS):
                bits[full, k] = np.minimum.reduceat((sets ^ mask) * factor, starts[:-1][full]) >> np.uint64(20) & np.uint64(1)
        sketches = np.packbits(bits, axis=1).view(np.int64)
        parts.append(
            pa.StructArray.from_arrays(
                [
                    pa.array(_set_hashes(sets, starts)),
                    pa.FixedSizeListArray.from_arrays(sketches.ravel(), SKETCH_BITS // 64).cast(pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(starts.astype(np.int32), sets.view(np.int64)),
                ],
                ["node", "sketch", "shingles"],
            )
        )
    return pa.chunked_array(parts, _FULL).combine_chunks() if parts else pa.array([], _FULL)


_FULL = pa.struct([("node", pa.int64()), ("sketch", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])


def _set_hashes(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    hashes = (xxhash.xxh3_64_intdigest(sets[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True))
    return np.fromiter(hashes, np.uint64, len(starts) - 1).view(np.int64)


def _keys(signature: Column) -> Column:
    """All chunks of the signature with one number left out, each marked with its place."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK_NUMBERS):
            rest = [signature[chunk * CHUNK_NUMBERS + i] for i in range(CHUNK_NUMBERS) if i != left_out]
            place = F.lit(chunk * CHUNK_NUMBERS + left_out).cast("bigint")
            keys.append(reduce(lambda key, number: F.shiftleft(key, 16).bitwiseOR(number), rest, place))
    return F.array(*keys)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the group it belongs to.

    Returns doc_id, text_hash, n_shingles, component_id (smallest doc_id of the
    group) and first (true for the one document of the group, by doc_id and then
    text, that stands for it). ``words`` is the length of a run and ``percent``
    the least overlap. A document without words is linked with nothing. Rows that
    share a doc_id are judged by their texts, each on its own.
    """
    text_hash = F.xxhash64(whole_text("text"))
    signed = F.arrow_udf(lambda texts: _signatures(texts, words), "struct<n_shingles: bigint, node: bigint, signature: array<bigint>>")
    marked = stored(
        documents.select("doc_id", text_hash.alias("text_hash"), signed(whole_text("text")).alias("set")).select("doc_id", "text_hash", "set.*"),
        "signatures",
    )
    nodes = marked.where("n_shingles > 0").groupBy("node").agg(F.first("text_hash").alias("text_hash"), F.first("signature").alias("signature"))
    nodes = stored(nodes, "nodes")
    keys = nodes.select("node", F.explode(_keys(F.col("signature"))).alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    keys = stored(keys.join(shared, "key"), "keys")
    sets = _sets_of(documents, nodes.join(keys.select("node").distinct(), "node").select("text_hash"), words)
    links = _confirm(_to_hubs(keys), sets, percent)
    groups = components(links)
    more = _confirm(_across_groups(keys, groups, nodes, sets, percent), sets, percent)
    if not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    return _members(marked, groups)


def _to_hubs(keys: DataFrame) -> DataFrame:
    """Pairs of each node with the hub of each of its keys.

    The hub is the node that shares most with others over all its keys: among
    edited copies of one text, the text itself or the copy nearest to it.
    """
    central = keys.groupBy("node").agg(F.sum("nodes").alias("shares"))
    ranked = keys.select("key", "node").join(central, "node")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("shares", "node")).alias("hub")).select("key", F.col("hub.node").alias("hub"))
    return keys.join(hubs, "key").where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))


def _sets_of(documents: DataFrame, text_hashes: DataFrame, words: int) -> DataFrame:
    """node, n, sketch and shingles of the texts with these hashes (and of a few others)."""
    full = F.arrow_udf(lambda texts: _full_sets(texts, words), "struct<node: bigint, sketch: array<bigint>, shingles: array<bigint>>")
    texts = documents.select(whole_text("text").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    texts = texts.where(member_filter(text_hashes)("text_hash")).dropDuplicates(["text_hash"])
    sets = texts.select(full("text").alias("set")).select("set.*")
    return stored(sets.select("node", F.size("shingles").alias("n"), "sketch", "shingles"), "sets")


def _may_link(percent: int) -> Column:
    """Whether the sizes and sketches of sides a and b leave room for a link.

    Sets that overlap by J differ in each bit with chance (1 - J) / 2. The bound
    is five standard deviations above that, which a pair at the threshold passes
    but for one in a million.
    """
    chance = (1 - percent / 100) / 2
    bound = lambda bits: int(bits * chance + 5 * (bits * chance * (1 - chance)) ** 0.5)
    differ = [F.bit_count(F.col(f"bits{i}_a").bitwiseXOR(F.col(f"bits{i}_b"))) for i in range(SKETCH_BITS // 64)]
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return sizes & (sum(differ[:8], F.lit(0)) <= bound(8 * 64)) & (sum(differ, F.lit(0)) <= bound(SKETCH_BITS))


def _side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    return df.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))


def _sketched_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """One side of a comparison by size and sketch.

    The sketch becomes plain columns that are never null: comparing them takes
    so little generated code that the JVM compiles it, unlike array lookups.
    """
    bits = [F.coalesce(F.get("sketch", F.lit(i)), F.lit(0)).alias(f"bits{i}") for i in range(SKETCH_BITS // 64)]
    return _side(df.select("node", "n", *columns, *bits), side, "n", *columns, *(f"bits{i}" for i in range(SKETCH_BITS // 64)))


def _across_groups(keys: DataFrame, groups: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that share a key but not yet a group, and may be linked; each pair once, under its least key."""
    grouped = keys.select("key", "node").join(groups, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    split = grouped.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most").select("key")
    rows = grouped.join(split, "key").join(sets.select("node", "n", "sketch"), "node").join(nodes.select("node", _keys(F.col("signature")).alias("all")), "node")
    rows = stored(rows, "open_keys")
    a, b = (_sketched_side(rows, side, "key", "root", "all") for side in "ab")
    apart = (F.col("key_a") == F.col("key_b")) & (F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b"))
    once = F.array_min(F.array_intersect("all_a", "all_b")) == F.col("key_a")
    return a.join(b, apart & _may_link(percent) & once).select("a", "b")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) whose full sets overlap enough."""
    pairs = pairs.distinct().join(_sketched_side(sets, "a"), "a").join(_sketched_side(sets, "b"), "b").where(_may_link(percent))
    pairs = stored(pairs.select("a", "b", "n_a", "n_b"), "pairs")
    needed = sets.select("node", "shingles").where(member_filter(pairs.select("a").union(pairs.select("b")))("node"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    both = pairs.join(_side(needed, "b", "shingles"), "b").join(_side(needed, "a", "shingles"), "a").select("a", "b", "n_a", "n_b", common.alias("common"))
    return stored(both.where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent).select("a", "b"), "links")


def _members(marked: DataFrame, groups: DataFrame) -> DataFrame:
    """Each document with the smallest document of its group."""
    alone = F.col("n_shingles") == 0
    order = F.struct(nulls_last("doc_id").alias("id"), "text_hash").alias("order")
    rooted = marked.join(groups, "node", "left").select("doc_id", "text_hash", "n_shingles", alone.alias("alone"), F.coalesce("root", "node").alias("root"), order)
    least = rooted.where(~F.col("alone")).groupBy("root").agg(F.min("order").alias("least"))
    return (
        rooted.join(least, "root", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_shingles",
            F.when(F.col("alone"), F.col("doc_id")).otherwise(F.col("least.id.value")).alias("component_id"),
            (F.col("alone") | (F.col("order") == F.col("least"))).alias("first"),
        )
    )


def distinct_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with all columns; run it after exact deduplication, since equal rows stay together."""
    chosen = near_duplicates(documents, words, percent).where("first").select(F.col("text_hash").alias("_text_hash"), F.col("doc_id").alias("_doc_id"))
    same = (F.xxhash64(whole_text(documents["text"])) == F.col("_text_hash")) & documents["doc_id"].eqNullSafe(F.col("_doc_id"))
    return documents.join(chosen.distinct(), same, "left_semi")
