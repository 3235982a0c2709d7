"""Find credentials in whole texts.

Each rule is a regular expression. An inverted index of trigrams, built per
batch of texts, says which texts a rule can match at all; only those are
searched. A rule without sure trigrams, such as long hexadecimal runs, searches
every text. The index is built where the texts are, so nothing is shuffled.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import whole_text
from tarmac.llm.trigrams import TrigramIndex, matching_rows, trigram_query, trigrams_of
from tarmac.llm.words import slices


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: Assigned passwords and keys, cloud access keys, and long hexadecimal values.
GENERAL_RULES = (
    Rule(
        "assign",
        r"""((?:[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

#: Formats that services publish for their tokens.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

RULES = GENERAL_RULES + SERVICE_RULES

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


@cache
def _prepared(rules: tuple[Rule, ...]) -> tuple[TrigramIndex, list]:
    queries = [trigram_query(rule.pattern) for rule in rules]
    return TrigramIndex(set().union(*map(trigrams_of, queries))), [(rule, query, re.compile(rule.pattern)) for rule, query in zip(rules, queries, strict=True)]


def scan(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of all secrets in each text, by start and then in the order of the rules."""
    index, prepared = _prepared(rules)
    found: list[list] = []
    for part in slices(texts):
        postings = index.postings(part)
        spans: list[list] = [[] for _ in range(len(part))]
        strings = part.to_pylist()
        for rule, query, pattern in prepared:
            for row in matching_rows(query, postings, len(part)):
                spans[row] += [(rule.kind, *m.span()) for m in pattern.finditer(strings[row]) if m.end(rule.group) - m.start(rule.group) >= rule.least]
        found += [sorted(x, key=lambda span: span[1]) for x in spans]
    return found


def secret_spans(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of (kind, start, end) in code points, end exclusive; a null text has none."""

    def spans(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in row] for row in scan(texts, rules)]
        return pa.array(rows, pa.list_(SPAN))

    return F.arrow_udf(spans, "array<struct<kind: string, start: bigint, end: bigint>>")(whole_text(text))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id and its ``spans``."""
    return documents.select("doc_id", secret_spans("text", rules).alias("spans"))


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each secret replaced by its kind in brackets; secrets that overlap become one."""
    pieces, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            pieces += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*pieces, text[done:]]) if pieces else text


def without_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with secrets in their text replaced; a null text stays null."""

    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([redact(text, spans) for text, spans in zip(texts.to_pylist(), scan(texts, rules), strict=True)], pa.string())

    return documents.withColumn("text", F.arrow_udf(cleaned, "string")("text"))
