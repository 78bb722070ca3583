"""Tables that streams fill one micro-batch at a time: a Parquet folder for each batch.

Spark overwrites a batch's folder when the batch runs again after a failure or restart, so no row is kept
twice. A row that replaces an earlier one is written again, and readers take the one of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def prepare(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty table unless there is one."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch=-1")


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows, with the ``batch`` that wrote them."""
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)


def latest(rows: DataFrame, *keys: str) -> DataFrame:
    """Of each key, the row of the newest batch."""
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_row")).select(*keys, "_row.*")
