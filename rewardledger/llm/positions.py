"""Gap-free row numbers within groups, for groups of any size.

A window over a whole group would put all its rows into one task. Rows are numbered inside small
buckets of their group instead, and each bucket starts where the buckets before it end.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 100_000


def number_within(rows: DataFrame, group: str, order: list[str], name: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each value of ``group``, which must not be NULL.

    The columns of ``order`` decide the bucket and the order inside it. Rows equal in all of them still
    get different numbers.
    """
    buckets = max(8, ceil(rows.count() / bucket_rows))
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (bucketed.withColumn("_number", F.row_number().over(inside) - 1)
            .join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_number"))
            .drop("_bucket", "_number", "_start"))
