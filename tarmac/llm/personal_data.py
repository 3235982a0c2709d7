"""Find personal data in whole texts, and the words that would give it away.

Addresses and numbers are found by form. Hiding them is not enough when words
of the same text occur with nothing else: such a word still tells the reader
whose address was hidden. How much a word tells about a value is measured over
all different texts: the value's information is log2(N / texts with the value),
and the word's disclosure is the pointwise mutual information of the two. A word
that discloses most of the value's information is marked wherever it stands in a
text with that value, to be removed or made general with it.

Values that occur in exactly the same texts are counted as one, and so are words.
A list of thousands of names and addresses then makes one pair, not millions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import stored, whole_text
from tarmac.llm.membership import member_filter
from tarmac.llm.secret_scan import redact
from tarmac.llm.words import slices, split_words

KINDS = ("email", "ip", "card", "phone")
#: Terms that a task counts before it hands the counts on.
MOST_COUNTS = 1_000_000
#: Terms in more than this share of the texts are few enough to send to every task.
COMMON = 0.001
PUNCTUATION = ".,;:!?\"'()[]{}<>|*#"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back over the name and on over the domain, so that long runs without @ cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def find_values(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, by kind and then start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


_SPANS_SQL = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_FOUND = pa.struct([("spans", _SPANS), ("values", pa.list_(pa.int64()))])


def _find(texts: pa.Array) -> pa.Array:
    """The values of each text, in place and as different hashes."""
    rows = []
    for text in texts.to_pylist():
        values = find_values(text)
        rows.append({"spans": [{"kind": k, "start": a, "end": b} for k, a, b in values], "values": list({_hash(f"{k}:{text[a:b]}") for k, a, b in values})})
    return pa.array(rows, _FOUND)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each different term of each text, as the number of the text and the hash of the term."""
    words = split_words(texts)
    terms = pc.utf8_trim(words.distinct, characters=PUNCTUATION).to_pylist()
    hashes = np.fromiter((_hash(t.lower()) for t in terms), np.int64, len(terms))
    at = np.flatnonzero(np.fromiter((len(t) > 2 for t in terms), bool, len(terms))[words.codes])
    distinct, number = np.unique(hashes[words.codes[at]], return_inverse=True)
    owners = np.searchsorted(words.starts, at, side="right") - 1
    size = max(1, len(distinct))
    once = np.unique(owners * size + number)
    return once // size, distinct[once % size]


def _added_up(terms: np.ndarray, counts: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row per term."""
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))[: len(terms)])
    if not len(first):
        return terms, counts, marks
    return terms[first], np.add.reduceat(counts[order], first), np.bitwise_xor.reduceat(marks[order], first)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each term, and the exclusive or of their hashes, added up over many texts at a time."""
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    rows = 0
    for batch in batches:
        hashes, done = batch["text_hash"].to_numpy(zero_copy_only=False), 0
        for part in slices(batch["text"]):
            owners, terms = _terms(part)
            parts.append(_added_up(terms, np.ones(len(terms), np.int64), hashes[done + owners]))
            done += len(part)
            rows += len(parts[-1][0])
            if rows > MOST_COUNTS:
                parts = [_added_up(*map(np.concatenate, zip(*parts, strict=True)))]
                rows = len(parts[0][0])
                if rows > MOST_COUNTS // 2:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, parts[0])), _COUNTED)
                    parts, rows = [], 0
    if parts:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _added_up(*map(np.concatenate, zip(*parts, strict=True))))), _COUNTED)


_COUNTED = ["term", "texts", "mark"]


def _list_terms(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The different terms of each text, without those in ``common``."""
    for batch in batches:
        hashes, done = batch["text_hash"].to_numpy(zero_copy_only=False), 0
        for part in slices(batch["text"]):
            owners, terms = _terms(part)
            rare = ~np.isin(terms, common)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[done + owners[rare]]), pa.array(terms[rare])], ["text_hash", "term"])
            done += len(part)


def _add_terms(texts: pa.Array, spans: pa.Array, terms: pa.Array) -> pa.Array:
    """The spans of each text, followed by those of its telling terms outside them."""
    rows = []
    for text, found, telling in zip(texts.to_pylist(), spans.to_pylist(), terms.to_pylist(), strict=True):
        if telling:
            telling, hidden = set(telling), bytearray(len(text))
            for span in found:
                hidden[span["start"] : span["end"]] = b"\1" * (span["end"] - span["start"])
            for word in _WORD.finditer(text):
                term = word[0].strip(PUNCTUATION)
                if _hash(term.lower()) in telling and hidden.find(1, *word.span()) < 0:
                    start = word.start() + word[0].index(term)
                    found.append({"kind": "term", "start": start, "end": start + len(term)})
        rows.append(found)
    return pa.array(rows, _SPANS)


def _different_texts(documents: DataFrame, hashes: DataFrame) -> DataFrame:
    """Each text of the documents once, with its ``text_hash``.

    ``hashes`` has the ``text_hash`` of every document; only texts that may have
    copies are shuffled.
    """
    copied = hashes.groupBy("text_hash").count().where("count > 1").select("text_hash")
    texts = documents.select(whole_text("text").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    may_repeat = member_filter(copied)("text_hash")
    return texts.where(~may_repeat).union(texts.where(may_repeat).dropDuplicates(["text_hash"]))


def _telling_terms(documents: DataFrame, found: DataFrame, disclosed: float) -> DataFrame:
    """text_hash and the ``terms`` that disclose a value of that text.

    Terms in too many texts to disclose even the most frequent value are dropped
    before anything is paired. ``value_mark`` and ``term_mark`` stand for the set
    of texts that hold a value or a term.
    """
    total = found.select("text_hash").distinct().count()
    most_texts = lambda with_value: F.lit(float(total)) * F.pow(with_value / F.lit(float(total)), F.lit(disclosed)) * (1 + 1e-9)
    values = found.select("text_hash", F.explode("values").alias("value")).distinct()
    counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("with_value"), F.bit_xor("text_hash").alias("value_mark")).where(F.col("with_value") < total)
    values = stored(values.join(counted, "value").select("text_hash", "with_value", "value_mark").distinct(), "personal_values")
    limit = values.agg(F.max(most_texts(F.col("with_value")))).first()[0] or 0.0

    counts = _different_texts(documents, found.select("text_hash")).mapInArrow(_count_terms, "term bigint, texts bigint, mark bigint")
    counts = stored(counts.groupBy("term").agg(F.sum("texts").alias("with_term"), F.bit_xor("mark").alias("term_mark")), "term_counts")
    common = counts.where(F.col("with_term") > max(limit, COMMON * total)).select("term").toPandas()["term"].to_numpy(np.int64)
    holders = found.where(F.size("values") > 0).select("text_hash", "text").dropDuplicates(["text_hash"])
    terms = holders.mapInArrow(lambda batches: _list_terms(batches, common), "text_hash bigint, term bigint")
    terms = stored(terms.join(counts.where(F.col("with_term") <= limit), "term"), "personal_terms")

    pairs = values.join(terms.select("text_hash", "with_term", "term_mark").distinct(), "text_hash").where(F.col("with_term") <= most_texts(F.col("with_value")))
    information = F.log2(F.lit(float(total)) / F.col("with_value"))
    mutual = F.log2(F.col("both") * F.lit(float(total)) / (F.col("with_term") * F.col("with_value")))
    both = pairs.groupBy("value_mark", "term_mark", "with_value", "with_term").agg(F.count(F.lit(1)).alias("both"))
    telling = pairs.join(both.where(mutual >= information * disclosed), ["value_mark", "term_mark"], "left_semi").select("text_hash", "term_mark").distinct()
    return terms.join(telling, ["text_hash", "term_mark"]).groupBy("text_hash").agg(F.collect_list("term").alias("terms"))


def _with_spans(documents: DataFrame, columns: list[str], disclosed: float) -> DataFrame:
    """One row per document: ``document``, a struct of the given columns, and its ``spans``."""
    text = whole_text("text")
    find = F.arrow_udf(_find, f"struct<spans: {_SPANS_SQL}, values: array<bigint>>")
    found = documents.select(F.struct(*columns).alias("document"), text.alias("text"), F.xxhash64(text).alias("text_hash"), find(text).alias("found"))
    found = stored(found.select("document", "text_hash", "found.*", F.when(F.size("found.values") > 0, F.col("text")).alias("text")), "personal_data")
    told = found.join(_telling_terms(documents, found, disclosed), "text_hash", "left")
    return told.select("document", F.arrow_udf(_add_terms, _SPANS_SQL)("text", "spans", "terms").alias("spans"))


def find_personal_data(documents: DataFrame, disclosed: float = 0.9) -> DataFrame:
    """One row per document: doc_id and ``spans`` (kind, start, end), by kind and then start.

    The kinds are ``KINDS`` and ``term``, a word that discloses at least the share
    ``disclosed`` of the information of a value in the same text. Documents with
    the same text count once, so that copies prove nothing. A null text has no spans.
    """
    return _with_spans(documents, ["doc_id"], disclosed).select("document.doc_id", "spans")


def without_personal_data(documents: DataFrame, disclosed: float = 0.9) -> DataFrame:
    """The documents with personal data and the words that disclose it replaced by their kind; a null text stays null."""

    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        in_order = ([(s["kind"], s["start"], s["end"]) for s in sorted(row, key=lambda s: s["start"])] for row in spans.to_pylist())
        return pa.array([redact(text, row) for text, row in zip(texts.to_pylist(), in_order, strict=True)], pa.string())

    found = _with_spans(documents, documents.columns, disclosed)
    return found.select(F.col("document").withField("text", F.arrow_udf(cleaned, "string")("document.text", "spans")).alias("document")).select("document.*")
