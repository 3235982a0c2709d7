"""Count the tokens of each document in flat token files that have no index.

A token file is nothing but token ids, with an end-of-document id after each
document. Files may be larger than any task can hold, so a file comes as many
blocks, each searched for that id by itself; a document may span many blocks.
What a block needs from those before it, the tokens and documents so far and the
end of the last document, comes from running sums and a running maximum over one
small row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.frames import stored

#: Tokens searched at once.
BLOCK = 1 << 20


def count_tokens(files: DataFrame, end: int, token_type: str = "<u2", block: int = BLOCK) -> DataFrame:
    """One row per document: path, document (from 0 in its file), start, n_tokens.

    ``files`` has ``path``, ``block`` (unique and rising in a file) and
    ``content``, the bytes of that block. All blocks of a file but the last hold
    whole tokens; anything else is an error. Without the column ``block``, each
    row is a whole file, as Spark's ``binaryFile`` source reads small ones.

    ``start`` and ``n_tokens`` count tokens, without the end id. What follows the
    last end id of a file is a document too; an empty or null file has none.
    Bytes after the last whole token of a file are left out.
    """
    width = np.dtype(token_type).itemsize

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, number, content in zip(batch["path"], batch["block"], batch["content"], strict=True):
                raw = content.as_buffer() if content.is_valid else b""
                tokens = np.frombuffer(raw, token_type, len(raw) // width)
                for first in range(0, max(1, len(tokens)), block):
                    part = tokens[first : first + block]
                    spare = len(raw) % width if first + block >= len(tokens) else 0
                    row = {"path": [path.as_py()], "block": [number.as_py()], "part": [first // block], "tokens": [len(part)], "spare": [spare], "ends": [np.flatnonzero(part == end) + 1]}
                    yield pa.RecordBatch.from_pydict(row, _ENDS)

    number = F.col("block").cast("bigint") if "block" in files.columns else F.lit(0).cast("bigint")
    found = files.select("path", number.alias("block"), "content").mapInArrow(ends, "path string, block bigint, part bigint, tokens bigint, spare bigint, ends array<bigint>")
    blocks = stored(found, "document_ends")
    in_order = Window.partitionBy("path").orderBy("block", "part")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda value: F.coalesce(value.over(earlier), F.lit(0))
    light = blocks.select("path", "block", "part", "tokens", "spare", F.size("ends").alias("count"), F.array_max("ends").alias("last"))
    light = light.select("*", before(F.sum("tokens")).alias("first"), before(F.sum("count")).alias("documents"), F.lead("part").over(in_order).isNull().alias("is_last"))
    broken = F.raise_error(F.concat(F.lit("a block before the last one ends within a token: "), "path", F.lit(", block "), "block")).cast("bigint")
    carried = light.select(
        "path", "block", "part", "documents", "is_last", F.when((F.col("spare") > 0) & ~F.col("is_last"), broken).otherwise(F.col("first")).alias("first"), before(F.max(F.col("first") + F.col("last"))).alias("begin")
    )
    joined = blocks.join(carried, ["path", "block", "part"])
    stops = F.transform("ends", lambda stop: stop + F.col("first"))
    size = F.col("first") + F.col("tokens")
    unended = F.col("is_last") & (size > F.greatest("begin", F.coalesce(F.array_max(stops), F.lit(0))))
    joined = joined.select("path", "documents", "begin", F.when(unended, F.concat(stops, F.array(size + 1))).otherwise(stops).alias("stops"))
    starts = F.concat(F.array("begin"), "stops")
    documents = F.transform("stops", lambda stop, i: F.struct((F.col("documents") + i).alias("document"), F.get(starts, i).alias("start"), (stop - F.get(starts, i) - 1).alias("n_tokens")))
    return joined.select("path", F.inline(documents))


_ENDS = pa.schema([("path", pa.string()), ("block", pa.int64()), ("part", pa.int64()), ("tokens", pa.int64()), ("spare", pa.int64()), ("ends", pa.list_(pa.int64()))])
