"""Write conversations in one template, with typed content and a loss mask.

A turn's content is a list of parts: text, or an attachment (image, audio or
document) with a reference and a size. Parts are written in order; an attachment
becomes a placeholder, and its reference and the tokens that will take its place
are recorded. The output reads ``<|turn|>role<|content|>...<|end|>`` for each turn.

Control strings inside a role or text are broken by a backslash after their
first character, and backslashes are doubled, so the template's own marks are
the only ones in the output and every text can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks of this template and of others that a tokenizer may take for control tokens.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"

#: What one unit of an attachment's size costs: a 28 x 28 image patch, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 800}

PARTS = "array<struct<kind: string, text: string, reference: string, size: bigint>>"

_TURN = re.compile(r"<\|turn\|>(.*?)<\|content\|>(.*?)<\|end\|>", re.S)


def escape(text: Column) -> Column:
    """The text with its control strings broken; null counts as empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    marks = "|".join(re.escape(mark) for mark in CONTROL_STRINGS)
    return F.regexp_replace(doubled, f"(?=(?:{marks}))(.)", r"$1\\")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def text_part(text: Column) -> Column:
    """Content that is one text."""
    missing = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), missing.alias("reference"), F.lit(None).cast("bigint").alias("size")))


def _placeholder(part: Column) -> Column:
    """What stands for an attachment, null for a text."""
    mark = F.lit(None).cast("string")
    for kind in TOKENS_PER_UNIT:
        mark = F.when(part.kind == kind, F.lit(f"<|{kind}|>")).otherwise(mark)
    return mark


def _content(parts: Column) -> Column:
    """The parts as they are written; a kind that is not known counts as text.

    Texts between two attachments are joined before they are escaped, so that no
    control string can be put together from pieces.
    """
    attached = F.filter(F.transform(parts, lambda part, i: F.when(_placeholder(part).isNotNull(), i)), lambda i: i.isNotNull())
    ends = F.concat(attached, F.array(F.size(parts)))

    def written(end: Column, number: Column) -> Column:
        start = F.coalesce(F.get(ends, number - 1) + 1, F.lit(0))
        texts = F.transform(F.slice(parts, start + 1, end - start), lambda part: F.coalesce(part.text, F.lit("")))
        return F.concat(escape(F.array_join(texts, "")), F.coalesce(_placeholder(F.get(parts, end)), F.lit("")))

    return F.array_join(F.transform(ends, written), "")


def _tokens(part: Column) -> Column:
    tokens = F.lit(0).cast("bigint")
    for kind, cost in TOKENS_PER_UNIT.items():
        tokens = F.when(part.kind == kind, F.coalesce(part.size, F.lit(0)) * cost).otherwise(tokens)
    return tokens


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, attachments.

    ``turns`` has conv_id, turn, role and ``parts`` (see ``PARTS``; null is no
    content). Turns stand in the order of ``turn``, null first, and equal ones by
    role and content. ``loss_spans`` are the code points (start, end; end
    exclusive) of what the role ``learn_from`` says. ``attachments`` lists kind,
    reference and expanded ``tokens`` in the order of their placeholders.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    attached = F.transform(
        F.filter(parts, lambda part: part.kind.isin(*TOKENS_PER_UNIT)),
        lambda part: F.struct(part.kind.alias("kind"), part.reference.alias("reference"), _tokens(part).alias("tokens")),
    )
    written = turns.select(
        "conv_id",
        "turn",
        (F.col("role") == learn_from).alias("learned"),
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(CONTENT)).alias("head"),
        _content(parts).alias("content"),
        attached.alias("attached"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "head", "content").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("content") + len(END)
    placed = written.withColumns({"start": F.coalesce(F.sum(length).over(in_order), F.lit(0)), "from": F.length("head")})
    span = F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("from") + F.length("content")).alias("end"))
    turn = F.struct("start", F.concat("head", "content", F.lit(END)).alias("text"), F.when(F.col("learned"), span).alias("loss"), "attached")
    gathered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.filter("turns.loss", lambda loss: loss.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    )


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, content) of each turn of a formatted conversation, unescaped; placeholders stay."""
    return ((unescape(role), unescape(content)) for role, content in _TURN.findall(formatted))
