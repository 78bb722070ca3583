"""Running play count and last play time per item while plays stream in.

Replayed plays (same id, same values) must count once however late they arrive, so the stream
deduplicates on ``id`` with no watermark: that state holds every id seen, spread over the state
store's partitions by id hash (RocksDB-backed when configured). Late plays are ordinary rows; the
count is exact and ``last_played_at`` is a running maximum. Each micro-batch stores the items that
changed, and the newest row of an item counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.schemas import PLAYS
from rewardledger.streaming.batches import latest, prepare, read_batches, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep state on disk, unless the session names a state store of its own.

    To report how many rows the state has, RocksDB would look up every key again before storing it. That
    is left out unless the session asks for it.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            "HDFSBackedStateStoreProvider" in spark.conf.get("spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    if spark.conf.get(COUNT_STATE_ROWS, None) is None:
        spark.conf.set(COUNT_STATE_ROWS, "false")


def play_counts_query(plays: DataFrame) -> DataFrame:
    return (plays.dropDuplicates(["id"]).groupBy("play_item_id")
            .agg(F.count(F.lit(1)).alias("plays"), F.max("created_at").alias("last_played_at")))


class PlayCountStream:
    SCHEMA = "play_item_id bigint, plays bigint, last_played_at timestamp_ntz"

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out
        prepare(spark, out, self.SCHEMA)

    def handle(self, updates: DataFrame, batch_id: int) -> None:
        write_batch(updates, self.out, batch_id)

    def result(self) -> DataFrame:
        return latest(read_batches(self.spark, self.out, self.SCHEMA), "play_item_id")


def run_play_counts(spark: SparkSession, source_dir: str, out: str, checkpoint: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> PlayCountStream:
    use_rocksdb(spark)
    reader = spark.readStream.schema(PLAYS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    job = PlayCountStream(spark, out)
    query = (play_counts_query(reader.parquet(source_dir)).writeStream.outputMode("update")
             .foreachBatch(job.handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job
