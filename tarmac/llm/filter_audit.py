"""What each quality filter removes, alone and together with others, in every order.

A filter that runs late seems to remove little, since others came first. The
audit notes once for every document which filters it fails; how many documents
each order of filters removes at each step then follows from the number of
documents for each set of failed filters, of which there are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import whole_text
from tarmac.llm.text_tries import mark_repeats
from tarmac.llm.words import slices, split_words

#: Too few words, too few different words, too many capitals, marks of code or markup, a text seen before.
FILTERS = ("short", "repetitive", "capitals", "marks", "copy")
LEAST_WORDS = 200
LEAST_DIFFERENT = 50
MOST_CAPITALS = 3
MARKS = b"#$%&*|"

_CAPITAL, _MARK, _FIRST_BYTE = (np.zeros(256, np.int64) for _ in range(3))
_CAPITAL[ord("A") : ord("Z") + 1] = 1
_MARK[list(MARKS)] = 1
_FIRST_BYTE[:0x80] = _FIRST_BYTE[0xC0:] = 1


def _failed(texts: pa.Array) -> np.ndarray:
    """For each text, a bit for each of the first four filters that it fails."""
    words = split_words(texts)
    n = np.diff(words.starts)
    size = max(1, len(words.distinct))
    different = np.bincount(np.unique(np.repeat(np.arange(len(texts)), n) * size + words.codes) // size, minlength=len(texts))
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    count = lambda table: np.diff(np.concatenate(([0], np.cumsum(table[data])))[np.concatenate(([0], ends))])
    tests = n < LEAST_WORDS, 100 * different < LEAST_DIFFERENT * n, 100 * count(_CAPITAL) > MOST_CAPITALS * count(_FIRST_BYTE), count(_MARK) > 0
    return sum(test.astype(np.int64) << bit for bit, test in enumerate(tests))


def failed_filters(documents: DataFrame) -> DataFrame:
    """The documents without their text, and ``failed``: bit i is set if the document fails ``FILTERS[i]``.

    A null text is an empty one: too short, and a copy if a smaller doc_id has none either.
    """
    judge = F.arrow_udf(lambda texts: pa.array(np.concatenate([np.empty(0, np.int64), *map(_failed, slices(texts))])), "bigint")
    marked = mark_repeats(documents.withColumn("failed", judge(whole_text("text"))))
    return marked.withColumn("failed", F.col("failed") + F.col("repeated").cast("bigint") * (1 << FILTERS.index("copy"))).drop("repeated")


def _in_every_order(sets: list[dict], names: str) -> Iterator[dict]:
    """What each order of the filters removes at each step, from the documents for each set of failed filters."""
    total = sum(s["documents"] for s in sets)
    fails = {name: [s for s in sets if s["failed"] >> bit & 1] for bit, name in enumerate(names)}
    alone = {name: sum(s["documents"] for s in fails[name] if s["failed"].bit_count() == 1) for name in names}
    # Each failed filter of a document comes first in the same number of orders.
    shares = {name: sum(s["documents"] * factorial(len(names)) // s["failed"].bit_count() for s in fails[name]) for name in names}
    for order in permutations(names):
        earlier, kept = 0, total
        for step, name in enumerate(order, 1):
            here = [s for s in fails[name] if not s["failed"] & earlier]
            removed = sum(s["documents"] for s in here)
            kept -= removed
            earlier |= 1 << names.index(name)
            yield {
                "filter_order": "".join(order),
                "step": step,
                "kept": kept,
                "removed": removed,
                "redundant": sum(s["documents"] for s in fails[name]) - removed,
                "unique_fails": alone[name],
                "good_lost": sum(s["good"] for s in here),
                "toxic_lost": sum(s["toxic"] for s in here),
                "shapley": shares[name],
            }


_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def every_order(failed: DataFrame, names: str) -> DataFrame:
    """One row for each part, order of filters and step.

    ``failed`` has part, failed (bit i for filter ``names[i]``), good and toxic
    (whether such a document is lost). Returns part, filter_order, step, and the
    documents of the part that are kept after the step, removed by it, redundant
    (they fail its filter but were removed earlier), unique_fails (they fail no
    other filter), good_lost and toxic_lost among the removed, and shapley, what
    its filter removes in all orders together.
    """
    counts = failed.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    sets = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("sets"))  # at most 2 ** len(names)
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((name, pa.int64()) for name in _COUNTS)])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([{"part": row["part"]} | step for step in _in_every_order(row["sets"], names)], schema)

    return sets.mapInArrow(steps, "part string, filter_order string, step int, " + ", ".join(f"{name} bigint" for name in _COUNTS))


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang", names: str = "ABCDE") -> DataFrame:
    """``every_order`` of ``FILTERS``, called ``names``, for each value of the column ``part``; a null one is empty text.

    ``labels`` has doc_id, quality (1: good) and toxic (1: toxic). A document with
    several labels is good or toxic if one of them says so, one without is neither.
    """
    rows = documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    known = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return every_order(failed_filters(rows).join(known, "doc_id", "left"), names)
