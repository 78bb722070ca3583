"""Listening sessions kept current while plays stream in, however late they arrive.

A session is a run of one user's plays with pauses shorter than a given length. Time is cut into windows of
that length, so the plays of a user in one window always belong together. Each micro-batch adds the first and
last play and the number of plays of every user, window and item: sums that can be pre-aggregated, also for a
user with a large share of all plays. Sessions then join a user's windows, whose number depends on the time
covered and not on the plays. A late play changes its window, and with it the sessions on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardledger.schemas import PLAYS
from rewardledger.streaming.batches import prepare, read_batches, write_batch
from rewardledger.streaming.plays import use_rocksdb

WINDOW_SCHEMA = "user_id bigint, window_start timestamp_ntz, play_item_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, plays bigint"


def listening_windows(plays: DataFrame, pause: str) -> DataFrame:
    """First play, last play and number of plays of each user, window of time and item."""
    return (plays.groupBy("user_id", F.window("created_at", pause).alias("window"), "play_item_id")
            .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("plays"))
            .select("user_id", F.col("window.start").alias("window_start"), "play_item_id", "first_at", "last_at", "plays"))


def join_windows(windows: DataFrame, pause: str) -> DataFrame:
    """Sessions: ``(user_id, started_at, ended_at, plays, tracks)``."""
    spans = windows.groupBy("user_id", "window_start").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    by_time = Window.partitionBy("user_id").orderBy("window_start")
    joined = F.col("first_at") < F.lag("last_at").over(by_time) + F.expr(f"INTERVAL {pause}")
    session = (spans.withColumn("opens", F.when(F.coalesce(joined, F.lit(False)), None).otherwise(F.col("first_at")))
               .select("user_id", "window_start", F.max("opens").over(by_time).alias("started_at")))
    # Items are counted once per session before they are added up, so no task holds a session's items.
    items = (windows.join(session, ["user_id", "window_start"]).groupBy("user_id", "started_at", "play_item_id")
             .agg(F.max("last_at").alias("last_at"), F.sum("plays").alias("plays")))
    return items.groupBy("user_id", "started_at").agg(
        F.max("last_at").alias("ended_at"), F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("tracks"))


class SessionStream:
    def __init__(self, spark: SparkSession, out: str, pause: str = "30 minutes"):
        self.spark, self.out, self.pause = spark, out, pause
        prepare(spark, out, WINDOW_SCHEMA)

    def handle(self, plays: DataFrame, batch_id: int) -> None:
        write_batch(listening_windows(plays, self.pause), self.out, batch_id)

    def sessions(self) -> DataFrame:
        """The sessions of all plays seen so far."""
        return join_windows(read_batches(self.spark, self.out, WINDOW_SCHEMA), self.pause)


def run_listening_sessions(spark: SparkSession, source: str, out: str, checkpoint: str, pause: str = "30 minutes",
                           max_files_per_trigger: int | None = None) -> SessionStream:
    """Consume the plays available now. Plays without a user are left out, and copies (same id) count once.

    A stream that resumes from ``checkpoint`` must keep its ``out`` and ``pause``.
    """
    use_rocksdb(spark)
    reader = spark.readStream.schema(PLAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    job = SessionStream(spark, out, pause)
    plays = reader.parquet(source).where("user_id IS NOT NULL").select("id", "user_id", "play_item_id", "created_at").dropDuplicates(["id"])
    query = (plays.writeStream.foreachBatch(job.handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job
