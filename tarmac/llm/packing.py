"""Cut documents into sequences whose lengths are powers of two.

A document's tokens are cut as the binary digits of its length say: first as
many sequences of the greatest length as fit, then one for each binary digit of
the rest, longest first. Every sequence is full, so nothing is padded, and none
holds tokens of two documents. Sequences of one length form a bucket from which
batches are drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import whole_text
from tarmac.llm.token_ids import default_tokenizer, encode_texts

END_OF_DOCUMENT = 2
LONGEST = 4096


def binary_pieces(tokens: Column, longest: int = LONGEST) -> Column:
    """Array of (start, length) that covers ``tokens`` in order; ``longest`` is a power of two."""
    full = F.filter(F.sequence(F.lit(0).cast("bigint"), F.floor(tokens / longest)), lambda i: (i + 1) * longest <= tokens)
    lengths = F.array(*(F.lit(1 << bit).cast("bigint") for bit in reversed(range(longest.bit_length() - 1))))
    rest = F.filter(lengths, lambda length: tokens.bitwiseAND(length) != 0)
    piece = lambda start, length: F.struct(start.alias("start"), length.alias("length"))
    return F.concat(
        F.transform(full, lambda i: piece(i * longest, F.lit(longest).cast("bigint"))),
        F.transform(rest, lambda length: piece(tokens - tokens % (length * 2), length)),
    )


def pack_documents(documents: DataFrame, tokenizer: str | None = None, end: int = END_OF_DOCUMENT, longest: int = LONGEST) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are little-endian unsigned 32-bit integers. Each document ends with
    the token ``end``; one without text is that token alone. ``offset`` is the
    place in the sequence, always 0, since a sequence is one piece.
    """
    path = tokenizer or default_tokenizer()
    encode = F.arrow_udf(lambda texts: encode_texts(texts, path, end), "binary")
    encoded = documents.select("doc_id", encode(whole_text("text")).alias("all_ids")).select("doc_id", "all_ids", (F.octet_length("all_ids") / 4).cast("bigint").alias("doc_tokens"))
    ids = lambda piece: F.substring("all_ids", (piece.start * 4 + 1).cast("int"), (piece.length * 4).cast("int"))
    pieces = F.transform(binary_pieces(F.col("doc_tokens"), longest), lambda piece: F.struct(piece.start.alias("start"), piece.length.alias("length"), ids(piece).alias("ids")))
    return encoded.select("doc_id", "doc_tokens", F.inline(pieces)).select(
        "doc_id", "start", "length", "ids", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store the sequences with one folder for each length."""
    sequences.write.partitionBy("length").parquet(path)
