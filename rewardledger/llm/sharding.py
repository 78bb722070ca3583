"""Stable assignment of rows to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone, without a ring table. When one shard
is added, a row either keeps its shard or moves into the new one, so only the fraction of rows that
the new shard should hold moves at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.positions import number_within

#: Multiplier of the generator in the published algorithm; its high and low 32 bits.
MULTIPLIER = 2862933555777941757
_HIGH, _LOW = MULTIPLIER >> 32, MULTIPLIER & 0xFFFFFFFF
_MASK = 0xFFFFFFFF


def _next_state(state: Column) -> Column:
    """``state * MULTIPLIER + 1`` modulo 2^64, out of products that never overflow, since checked
    arithmetic would raise an error on the wrap-around that the generator relies on."""
    low = state.bitwiseAND(F.lit(_MASK))
    high = F.shiftrightunsigned(state, 32)
    top, bottom = F.lit(_LOW >> 16) * low, F.lit(_LOW & 0xFFFF) * low + 1
    carried = F.shiftrightunsigned(bottom, 16) + top
    product_low = F.shiftleft(carried.bitwiseAND(F.lit(0xFFFF)), 16).bitwiseOR(bottom.bitwiseAND(F.lit(0xFFFF)))

    def low_product(a: int, b: Column) -> Column:
        """``a * b`` modulo 2^32 for 32-bit values."""
        return (F.shiftleft((F.lit(a >> 16) * b).bitwiseAND(F.lit(0xFFFF)), 16)
                + F.lit(a & 0xFFFF) * b).bitwiseAND(F.lit(_MASK))

    product_high = F.shiftrightunsigned(carried, 16) + low_product(_HIGH, low) + low_product(_LOW, high)
    return F.shiftleft(product_high, 32).bitwiseOR(product_low)


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a 64-bit integer key.

    Each jump draws the next shard count at which the key would move; the last jump below ``shards``
    is the answer. Jumps go up by one at least, so ``shards`` steps always suffice.
    """
    start = F.struct(key.cast("long").alias("state"), F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("jump"))

    def step(at: Column, _: Column) -> Column:
        state = _next_state(at["state"])
        jump = (F.floor((at["jump"] + 1).cast("double")
                        * (F.lit(float(1 << 31)) / (F.shiftrightunsigned(state, 33) + 1).cast("double")))).cast("long")
        return F.when(at["jump"] >= shards, at).otherwise(
            F.struct(state.alias("state"), at["jump"].alias("shard"), jump.alias("jump")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, step, lambda at: at["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot, grown_shard)`` for every row.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` numbers a shard's rows from 0 without gaps,
    and ``grown_shard`` is the shard after one more is added. A NULL text has size 1 and the checksum
    of no bytes. NULL ids share the shard of a fixed key; equal ids share a shard. Other columns are
    left out.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.xxhash64(id_col)
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), jump_hash(key, shards).alias("shard"),
                       jump_hash(key, shards + 1).alias("grown_shard"))
    return (number_within(rows, "shard", [id_col, "size", "text_crc32"], "slot")
            .select(id_col, "size", "text_crc32", "shard", "slot", "grown_shard"))
