"""Session construction and shared scratch locations.

Jobs that must cut lineage or stage intermediate files write under the folder named by
``spark.checkpoint.dir``. On a cluster that folder is shared storage configured by the
operator; jobs read it from the session and never fall back to a machine-local folder there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact ANSI arithmetic, UTC wall clock, adaptive execution with
# skew-join splitting (hot wallets, hot tracks and hot campaigns are expected), Arrow transfer
# for the vectorised Python kernels.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rewardledger",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh private folder; a cluster session without it is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="rewardledger-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one job's staged files."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


__all__ = ["build_session", "ensure_checkpoint_dir", "work_dir", "shuffle_partitions",
           "DEFAULT_CONF"]


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as Parquet under the checkpoint folder and return the table read back.

    This cuts lineage like ``checkpoint()`` but computes the plan only once (a reliable RDD
    checkpoint of an un-persisted plan runs it twice), and the staged files live on the shared
    checkpoint storage, so losing an executor later loses nothing.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    # The schema is known, so the read-back skips Parquet schema inference (itself a Spark job).
    return spark.read.schema(df.schema).parquet(path)


def materialize_by(df, key: str, buckets: int, purpose: str = "stage"):
    """Like ``materialize``, with the rows stored in ``buckets`` by ``key``.

    Joins and groupings by ``key`` then read the stored rows where they lie instead of shuffling them. Every
    partition writes a file for each bucket it has rows of, so ``df`` should be partitioned the same way. Only the
    catalog can describe buckets: the table is registered until it has been looked up.
    """
    spark = df.sparkSession
    name = f"stage_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).option("path", work_dir(spark, purpose)).format("parquet").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")    # the files of a table with a path of its own stay
    return stored


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    The vectorised kernels run inside Python workers, which must import this package; the
    package is zipped from the driver's copy and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="rewardledger-pyfiles-"), "rewardledger.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
