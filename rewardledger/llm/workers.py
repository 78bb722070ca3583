"""Setting up the Python workers that texts are sent to."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rewardledger.session import ship_package

#: Texts have any length, so the bytes of a batch bound a worker's memory where a number of rows doesn't.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable by the session's workers, and lower the size of the batches they get to
    ``BATCH_BYTES`` if the session allows more."""
    ship_package(spark)
    if not 0 < int(spark.conf.get(BATCH_SETTING).rstrip("b")) <= BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, f"{BATCH_BYTES}b")
