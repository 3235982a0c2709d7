"""Leave out most rows that a later join would drop, before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 2 MB, whatever the data.
BITS = 1 << 24


def member_bits(keys: DataFrame) -> np.ndarray:
    """One bit for each hash slot that ``keys``, one column of 64-bit hashes, has; 32 slots in a number."""
    slot = F.pmod(F.col(keys.columns[0]), F.lit(BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 32).cast("int"))
    found = keys.groupBy((slot / 32).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(BITS // 32, np.uint32)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    return table


def member_filter(keys: DataFrame) -> Callable[[str], Column]:
    """A test for a column of 64-bit hashes: true for every hash in ``keys``, and for a few others.

    The filter has a fixed size, so it may be sent to every task; with very many
    keys it only passes more rows.
    """
    table = member_bits(keys)

    def test(hashes: pa.Array) -> pa.Array:
        slots = hashes.to_numpy(zero_copy_only=False) & (BITS - 1)
        return pa.array((table[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1 == 1)

    return F.arrow_udf(test, "boolean")
