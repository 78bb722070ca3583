"""Gap-free 0-based positions in a total order, without collecting into one partition.

Rows are range-partitioned on the order and sorted inside each partition; the partition id and
the row's rank inside its partition are staged once (so the range bounds are fixed), partition
sizes are prefix-summed (one row per partition, a proven bound), and each row's position is its
partition's offset plus its rank. ``monotonically_increasing_id`` alone would leave gaps, and any
change of index would change every Merkle leaf built from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.session import materialize, shuffle_partitions


def assign_index(df: DataFrame, order: list, name: str = "index", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based position when ordered by ``order`` (must be a total order)."""
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ranked = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rank", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    staged = materialize(ranked, "index-stage")
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("bigint").alias("_off"))
    return (staged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_rank"))
            .drop("_pid", "_rank", "_off"))


def with_file_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Number the rows of a file scan 0..n-1 in file order."""
    keyed = df.select("*", F.col("_metadata.file_name").alias("_f"),
                      F.col("_metadata.file_block_start").alias("_b"),
                      F.monotonically_increasing_id().alias("_m"))
    if "_metadata" in keyed.columns:
        keyed = keyed.drop("_metadata")
    keyed = materialize(keyed, "file-order-stage")
    return assign_index(keyed, [F.col("_f"), F.col("_b"), F.col("_m")], name).drop("_f", "_b", "_m")
