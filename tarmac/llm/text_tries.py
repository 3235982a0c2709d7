"""Mark texts that repeat the text of a document with a smaller id.

Texts go into compressed tries: a node holds a stretch of bytes that all texts
below it share, and a text ends at a node with the least id that has it. First
every task puts its own documents into tries, which settles most copies where
they are, so a text that fills a third of the corpus moves as one row for each
task. Then the texts that are left are divided into ranges by their beginnings;
where one beginning is too common for a range, a hash of the whole text divides
it further. Every range has its own tries, and what is left in them is first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tarmac.llm.frames import stored, whole_text
from tarmac.llm.words import SLICE_BYTES

#: Bytes of texts that a trie takes in before a task starts the next one.
TRIE_BYTES = 1 << 25
#: Characters of a text by which ranges are told apart.
BEGINNING = 32


class Node:
    """A stretch of bytes, the nodes that may follow, and the rows of the least id whose text ends here."""

    __slots__ = ("label", "follow", "least", "rows")

    def __init__(self, label: bytes):
        self.label, self.follow, self.least, self.rows = label, {}, None, []


def _shared(text: bytes, at: int, label: bytes) -> int:
    """How many bytes of ``label`` stand in ``text`` from ``at`` on; halving compares long runs at once."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Texts with the rows that have them."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def end_of(self, text: bytes) -> Node:
        """The node at which the text ends, made if it is new."""
        node, at = self.root, 0
        while at < len(text):
            after = node.follow.get(text[at])
            if after is None:
                after = node.follow[text[at]] = Node(text[at:])
                self.size += len(after.label)
            elif not text.startswith(after.label, at):
                shared = _shared(text, at, after.label)
                fork = Node(after.label[:shared])
                after.label = after.label[shared:]
                fork.follow[after.label[0]] = after
                after = node.follow[text[at]] = fork
            node, at = after, at + len(after.label)
        return node

    def add(self, text: bytes, doc_id: int | None, row: tuple) -> list[tuple]:
        """Put a row in; returns the rows now known to repeat a text of a smaller id. A null id is larger than all."""
        end, order = self.end_of(text), (doc_id is None, doc_id or 0)
        if end.least is not None and order > end.least:
            return [row]
        repeats = end.rows if end.least is not None and order < end.least else []
        end.rows = [row] if repeats or end.least is None else [*end.rows, row]
        end.least = order
        return repeats

    def first(self) -> Iterator[tuple[bytes, tuple]]:
        """Every text with the rows of its least id."""
        open_nodes = [(self.root, b"")]
        while open_nodes:
            node, before = open_nodes.pop()
            text = before + node.label
            for row in node.rows:
                yield text, row
            open_nodes += [(after, text) for after in node.follow.values()]


def _marked(batches: Iterator[pa.RecordBatch], kind: pa.DataType, last: bool) -> Iterator[pa.RecordBatch]:
    """Rows that repeat a text seen here, without it, and the first row of every text; the ``last`` to look needs no texts.

    A trie is given up for a new one where the text changes, so texts in order are all compared.
    """

    def rows_of(found: Iterator[tuple[bytes | None, dict]], repeated: bool) -> Iterator[pa.RecordBatch]:
        texts, rows, size = [], [], 0
        for text, row in found:
            texts.append(None if last else text)
            rows.append(row)
            size += len(text or b"") + 100
            if size > SLICE_BYTES:
                yield batch_of(texts, rows, repeated)
                texts, rows, size = [], [], 0
        yield batch_of(texts, rows, repeated)

    def batch_of(texts: list, rows: list, repeated: bool) -> pa.RecordBatch:
        columns = pa.array(texts, pa.binary()).cast(pa.string()), pa.array(rows, kind), pa.array([repeated] * len(rows), pa.bool_())
        return pa.RecordBatch.from_arrays(list(columns), ["text", "row", "repeated"])

    trie, before = TextTrie(), None
    for batch in batches:
        repeats = []
        for text, row in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["row"].to_pylist(), strict=True):
            if trie.size > TRIE_BYTES and text != before:
                yield from rows_of(trie.first(), False)
                trie = TextTrie()
            repeats += ((None, repeat) for repeat in trie.add(text, row["doc_id"], row))
            before = text
        yield from rows_of(repeats, True)
    yield from rows_of(trie.first(), False)


def mark_repeats(documents: DataFrame) -> DataFrame:
    """The documents without their text, and whether a smaller doc_id has the same (``repeated``).

    Texts are compared byte by byte; a null one counts as empty. A null doc_id is
    larger than all others; rows with the same doc_id and text don't repeat each other.
    """
    others = [c for c in documents.columns if c != "text"]
    rows = documents.select(whole_text("text").alias("text"), F.struct(*others).alias("row"))
    row = rows.schema["row"].dataType
    returned = StructType([StructField("text", StringType()), StructField("row", row), StructField("repeated", BooleanType())])
    kind = to_arrow_type(row)
    seen = stored(rows.mapInArrow(lambda batches: _marked(batches, kind, last=False), returned), "seen_texts")
    first = seen.where(~F.col("repeated")).repartitionByRange(F.substring("text", 1, BEGINNING), F.xxhash64("text")).sortWithinPartitions("text")
    settled = first.select("text", "row").mapInArrow(lambda batches: _marked(batches, kind, last=True), returned)
    return seen.where("repeated").union(settled).select("row.*", "repeated")
