"""Orderings, global top-k and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    """Total order of ``df``; with ``k`` only the first k rows.

    A sort with a limit plans as a single ``TakeOrderedAndProject``: each task
    keeps its own k best rows, so only k rows per task reach the final merge.
    """
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order``; keep ranks up to ``k``.

    ``order`` must end in a unique tie-break so the numbering is stable. A
    ``row_number() <= k`` filter lets Spark insert a per-partition group limit
    before the shuffle, so at most k rows per group and task are exchanged.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    return out.where(F.col(rank_col) <= k) if k is not None else out
