"""Keep the documents that read like text, by statistics of each document.

Two fixed rules reject a document outright: fewer than ten words, or more than
a fifth of its words inside five-word runs that it repeats. The others are
judged by gradient-boosted trees over the statistics, learned from labelled
documents. More repetition, more symbols and more repeated lines can only make
a verdict worse, whatever the labels say.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.boosting import Trees, fit, score
from tarmac.llm.frames import free_name, whole_text
from tarmac.llm.words import slices, split_words, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
RUN_WORDS = 5
WHITE_SPACE = " \t\n\v\f\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_upper", "n_digits", "n_marks", "n_short")

#: Features of the trees and whether a higher value may only lower (-1) the score.
FEATURES = {
    "words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "words_per_line": 0,
    "distinct_words": 0,
    "upper_case": 0,
    "digits": 0,
    "marks_per_word": 0,
    "short_words": 0,
}


def count_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` for each text; no text has no words and no lines."""
    parts = [_counts(part) for part in slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)


def _counts(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    n = np.diff(words.starts)

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return sums[words.starts[1:]] - sums[words.starts[:-1]]

    def per_word(counts: pa.Array) -> np.ndarray:
        return per_text(counts.to_numpy(zero_copy_only=False)[words.codes])

    def matches(pattern: str) -> np.ndarray:
        return per_word(pc.count_substring_regex(words.distinct, pattern))

    chars = pc.utf8_length(words.distinct)
    lines = [[line for line in text.split("\n") if line.strip(WHITE_SPACE)] for text in texts.to_pylist()]
    n_lines = np.array([len(x) for x in lines], np.int64)
    distinct_lines = np.array([len(set(x)) for x in lines], np.int64)
    owners = np.repeat(np.arange(len(texts)), n)
    seen = np.unique(owners * max(1, len(words.distinct)) + words.codes)
    distinct = np.bincount(seen // max(1, len(words.distinct)), minlength=len(texts))
    return np.stack(
        [
            n,
            per_word(chars),
            matches(r"[#*$%&|<>]"),
            n_lines - distinct_lines,
            per_text(_in_repeated_runs(words, owners)),
            n_lines,
            distinct,
            matches(r"[A-Z]"),
            matches(r"[0-9]"),
            matches(r"[.,;:!?]"),
            per_text(chars.to_numpy(zero_copy_only=False)[words.codes] <= 3),
        ],
        axis=1,
    ).astype(np.int64)


def _in_repeated_runs(words, owners: np.ndarray) -> np.ndarray:
    """For each word, whether it stands in a run of five that its text has twice or more."""
    runs, at = window_hashes(word_hashes(words), words.starts, RUN_WORDS)
    keys = runs ^ ((owners[at].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    edges = np.zeros(len(owners) + 1, np.int64)
    if len(twice):
        found = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        edges[found] += 1
        edges[found + RUN_WORDS] -= 1
    return np.cumsum(edges[:-1]) > 0


def features(counts: np.ndarray) -> np.ndarray:
    """The rows of ``FEATURES`` for rows of ``COUNTS``."""
    c = dict(zip(COUNTS, counts.T.astype(float), strict=True))
    words, lines, chars = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1), np.maximum(c["word_chars"], 1)
    return np.stack(
        [
            c["n_words"],
            c["word_chars"] / words,
            c["n_symbols"] / words,
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words,
            c["n_words"] / lines,
            c["n_distinct"] / words,
            c["n_upper"] / chars,
            c["n_digits"] / chars,
            c["n_marks"] / words,
            c["n_short"] / words,
        ],
        axis=1,
    )


def learn(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Fit the trees to labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with a null
    are left out). At most ``sample`` labelled documents are used, taken by the
    hash of their id. Without labels of both kinds the trees pass every document.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )
    counted = F.arrow_udf(lambda texts: pa.array(list(count_statistics(texts)), pa.list_(pa.int64())), "array<bigint>")
    rows = (
        documents.select("doc_id", whole_text("text").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .limit(2 * sample)
        .select("quality", counted("text").alias("counts"))
        .toPandas()
    )
    counts = np.array(rows["counts"].tolist(), np.int64).reshape(-1, len(COUNTS))
    return fit(features(counts), rows["quality"].to_numpy(float), tuple(FEATURES.values()))


def verdict(model: Trees, least_score: float = 0.5) -> Callable[[Column], Column]:
    """A column function from text to its counts, score, ``base_failed`` and ``kept``."""

    def judge(texts: pa.Array) -> pa.Array:
        counts = count_statistics(texts)
        scores = score(model, features(counts)) if len(model.feature) else np.ones(len(counts))
        n_words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
        failed = (n_words < 10) | (100 * repeated > 20 * n_words)
        return pa.StructArray.from_arrays(
            [*(pa.array(x) for x in counts.T[:5]), pa.array(scores), pa.array(failed), pa.array(~failed & (scores >= least_score))],
            [*COUNTS[:5], "score", "base_failed", "kept"],
        )

    kinds = ", ".join(f"{name}: bigint" for name in COUNTS[:5])
    return F.arrow_udf(judge, f"struct<{kinds}, score: double, base_failed: boolean, kept: boolean>")


def judge_documents(documents: DataFrame, model: Trees) -> DataFrame:
    """One row per document: doc_id, its counts, score, ``base_failed`` and ``kept``. Null text has no words."""
    return documents.select("doc_id", verdict(model)(whole_text("text")).alias("judged")).select("doc_id", "judged.*")


def good_documents(documents: DataFrame, model: Trees) -> DataFrame:
    """The documents that pass, with all their columns."""
    judged = free_name(documents, "judged")
    return documents.withColumn(judged, verdict(model)(whole_text("text"))).where(f"{judged}.kept").drop(judged)
