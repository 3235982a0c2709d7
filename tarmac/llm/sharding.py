"""Put rows into shards by key, so that adding shards moves as few rows as it can.

Jump consistent hashing (Lamping and Veach, 2014) walks through the shard counts
at which a key would have moved; the last one below the present count is its
shard. There is no table of shards. Going from n to n + 1 shards moves one row
in n + 1, and only into the new shard.

All of it is Spark expressions. The walk's generator multiplies modulo 2**64,
which is done here on 32-bit halves, since a product that overflows is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.frames import free_name, stored

MULTIPLIER = 2862933555777941757
LOW_32 = 0xFFFFFFFF
#: Steps that all but one key in 10**20 need at most, for up to a million shards.
USUAL_STEPS = 64


def _long(value: int | str | Column) -> Column:
    return (F.lit(value) if isinstance(value, int) else value).cast("bigint")


def _next(high: Column, low: Column) -> tuple[Column, Column]:
    """The halves of ``key * MULTIPLIER + 1`` modulo 2**64."""
    m_high, m_low, m_top, m_bottom = MULTIPLIER >> 32, MULTIPLIER & LOW_32, (MULTIPLIER & LOW_32) >> 16, MULTIPLIER & 0xFFFF
    mask = _long(LOW_32)
    top = low * _long(m_top)
    bottom = low * _long(m_bottom) + F.shiftleft(top.bitwiseAND(_long(0xFFFF)), 16) + _long(1)
    carry = F.shiftright(bottom, 32) + F.shiftright(top, 16)
    cross = (low * _long(m_high >> 16)).bitwiseAND(_long(0xFFFF))
    cross = F.shiftleft(cross, 16) + low * _long(m_high & 0xFFFF)
    other = (high * _long(m_low >> 16)).bitwiseAND(_long(0xFFFF))
    other = F.shiftleft(other, 16) + high * _long(m_low & 0xFFFF)
    return (carry + cross + other).bitwiseAND(mask), bottom.bitwiseAND(mask)


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key; null counts as key 0."""
    key = F.coalesce(key.cast("bigint"), _long(0))
    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(_long(LOW_32)).alias("low"), _long(-1).alias("shard"), _long(0).alias("jump")
    )

    def step(state: Column, _: Column) -> Column:
        high, low = _next(state.high, state.low)
        drawn = F.shiftright(high, 1) + _long(1)
        jump = F.floor((state.jump + 1) * (F.lit(float(1 << 31)) / drawn)).cast("bigint")
        moved = F.struct(high.alias("high"), low.alias("low"), state.jump.alias("shard"), jump.alias("jump"))
        return F.when(state.jump < shards, moved).otherwise(state)

    def walk(steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)

    if shards <= USUAL_STEPS:
        return walk(shards).shard.cast("int")
    usual = walk(USUAL_STEPS)
    return F.when(usual.jump >= shards, usual.shard).otherwise(walk(shards).shard).cast("int")


def shard_rows(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with the columns ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps, and ``grown_shard``
    is the shard with one shard more. Rows are numbered within the part of the
    input they came from and the parts are added up, so a shard or a key that
    holds much of the data is not brought to one task. ``rows`` is stored once;
    select the columns you need first. A column of ``rows`` that has one of
    these names is replaced.
    """
    part, place, before, size = (free_name(rows, name) for name in ("part", "place", "before", "part_rows"))
    placed = rows.withColumns({"shard": jump_hash(F.col(key), shards), "grown_shard": jump_hash(F.col(key), shards + 1)})
    placed = stored(placed.withColumns({part: F.spark_partition_id(), place: F.monotonically_increasing_id()}), "shards")
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", part).agg(F.count(F.lit(1)).alias(size))
    parts = parts.select("shard", part, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias(before))
    within = F.row_number().over(Window.partitionBy("shard", part).orderBy(place)) - 1
    return placed.withColumn(place, within).join(parts, ["shard", part]).withColumn("slot", F.col(before) + F.col(place)).select(
        *(c for c in rows.columns if c.lower() not in ("shard", "slot", "grown_shard")), "shard", "slot", "grown_shard"
    )
