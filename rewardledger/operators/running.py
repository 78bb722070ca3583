"""Running sums and previous values along the chain, for keys with any number of rows.

A window over all rows of a key would put them into one task, and one account can take part in a third of
all transfers. Rows are therefore windowed inside slices of the chain. A block holds a limited number of
events, so a slice does too, whatever its key. One row for each key and slice carries the result on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.session import materialize

SLICE_BLOCKS = 1_000


def _sliced(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their slice, stored because they are read twice. ``order`` begins with the block number."""
    return materialize(rows.withColumn("_slice", F.floor(F.col(order[0]) / SLICE_BLOCKS)), "sliced")


def running_sum(rows: DataFrame, keys: list[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to this one, included. Keys are never NULL,
    and ``order`` is a total order of a key's rows."""
    sliced = _sliced(rows, order)
    here = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_sum"))
               .select(*keys, "_slice", F.sum("_sum").over(earlier).alias("_before")))
    return (sliced.withColumn("_here", F.sum(value).over(here)).join(carried, [*keys, "_slice"])
            .withColumn(name, F.col("_here") + F.coalesce("_before", F.col("_here") - F.col("_here")))
            .drop("_slice", "_here", "_before"))


def previous_value(rows: DataFrame, keys: list[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value``, which is never NULL, in the key's row before this one; NULL in the first."""
    sliced = _sliced(rows, order)
    here = Window.partitionBy(*keys, "_slice").orderBy(*order)
    carried = (sliced.groupBy(*keys, "_slice").agg(F.max_by(value, F.struct(*order)).alias("_last"))
               .select(*keys, "_slice", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_before")))
    return (sliced.withColumn("_here", F.lag(value).over(here)).join(carried, [*keys, "_slice"])
            .withColumn(name, F.coalesce("_here", "_before")).drop("_slice", "_here", "_before"))
