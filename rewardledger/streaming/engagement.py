"""Engagement scores kept current as activity rows stream in.

Follows, saves, reposts and plays arrive as streams; users, tracks and playlists are the static versioned
dimensions. Each micro-batch stores how many live rows it brought for every edge (a follow, save or repost) and
block height, whether the edge was deleted there, and how often each item was played. A deletion ends the edge's
rows from lower blocks, in whatever order they arrive, so an unfollow takes its point away. Apart from such rows,
which a table marks as no longer current, the scores equal those of all rows seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardledger import schemas
from rewardledger.operators import activity, scoring
from rewardledger.policy import DEFAULT_POLICY, ScoringPolicy
from rewardledger.streaming.batches import prepare, read_batches, write_batch

SEEN_SCHEMA = "kind string, a bigint, b bigint, item_type string, blocknumber bigint, live bigint, deleted boolean"
EDGE = ("kind", "a", "b", "item_type")


def _events(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    def stream(name: str):
        r = spark.readStream.schema(schemas.TABLES[name])
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")    # a file, a folder of parts, or several

    def edges(name: str, kind: str, a: str, b: str, item_type=F.lit(None).cast("string")):
        return stream(name).select(F.lit(kind).alias("kind"), F.col(a).alias("a"), F.col(b).alias("b"),
                                   item_type.alias("item_type"), "blocknumber", "is_current", "is_delete")

    none = F.lit(None).cast("bigint")
    plays = stream("plays").where("id IS NOT NULL").select(
        F.lit("play").alias("kind"), none.alias("a"), F.col("play_item_id").alias("b"), F.lit(None).cast("string").alias("item_type"),
        none.alias("blocknumber"), F.lit(True).alias("is_current"), F.lit(False).alias("is_delete"))
    return (edges("follows", "follow", "followee_user_id", "follower_user_id")
            .unionByName(edges("saves", "save", "user_id", "save_item_id", F.col("save_type")))
            .unionByName(edges("reposts", "repost", "user_id", "repost_item_id", F.col("repost_type")))
            .unionByName(plays))


def seen(events: DataFrame) -> DataFrame:
    """Live rows and deletions of each edge and block, and the plays of each item."""
    deleted = F.coalesce("is_delete", F.lit(False))
    return (events.where("is_current AND b IS NOT NULL").groupBy(*EDGE, "blocknumber")
            .agg(F.count(F.when(F.col("is_delete") == F.lit(False), 1)).alias("live"), F.max(deleted).alias("deleted")))


def still_live(rows: DataFrame) -> DataFrame:
    """Rows of edges without those that a deletion at a higher block ended."""
    deleted_at = F.max(F.when(F.col("deleted"), F.col("blocknumber"))).over(Window.partitionBy(*EDGE))
    return (rows.withColumn("deleted_at", deleted_at).where("live > 0 AND (deleted_at IS NULL OR blocknumber >= deleted_at)")
            .drop("deleted_at"))


def activity_totals(rows: DataFrame, tracks: DataFrame, playlists: DataFrame) -> DataFrame:
    """The five activity counts of each user, ``uid``."""
    edges, plays = still_live(rows.where("kind <> 'play'")), rows.where("kind = 'play'")

    def per_item(found: DataFrame) -> DataFrame:
        return found.groupBy(F.col("b").alias("item")).agg(F.sum("live").alias("live"))

    saved = per_item(edges.where((F.col("kind") == "save") & F.col("item_type").isin(*activity.COLLECTION_TYPES)))
    received = (activity.live_rows(playlists).join(saved, F.col("playlist_id") == F.col("item"))
                .select(F.lit("saved").alias("kind"), F.col("playlist_owner_id").alias("uid"), "live"))
    streams = (activity.live_rows(tracks).join(per_item(plays), F.col("track_id") == F.col("item"))
               .select(F.lit("stream").alias("kind"), F.col("owner_id").alias("uid"), "live"))
    kinds = ("follow", "saved", "repost", "save", "stream")    # in the order of the feature columns
    return (edges.select("kind", F.col("a").alias("uid"), "live").unionByName(received).unionByName(streams).groupBy("uid")
            .agg(*[F.sum(F.when(F.col("kind") == kind, F.col("live"))).alias(metric)
                   for kind, metric in zip(kinds, activity.FEATURE_COLUMNS[1:6])]))


class EngagementStream:
    def __init__(self, spark: SparkSession, users: DataFrame, tracks: DataFrame, playlists: DataFrame, out: str):
        self.spark, self.users, self.tracks, self.playlists, self.out = spark, users, tracks, playlists, out
        prepare(spark, out, SEEN_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(seen(batch), self.out, batch_id)

    def scores(self, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
        counts = activity_totals(read_batches(self.spark, self.out, SEEN_SCHEMA), self.tracks, self.playlists)
        users = activity.current_users(self.users)
        metrics = activity.FEATURE_COLUMNS[1:6]
        features = users.join(counts, users.user_id == counts.uid, "left").select(
            "user_id", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics],
            *activity.PROFILE_COLUMNS)
        return scoring.engagement_scores(features, policy)


def run_engagement_stream(spark: SparkSession, source_dir: str, users: DataFrame, tracks: DataFrame,
                          playlists: DataFrame, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> EngagementStream:
    job = EngagementStream(spark, users, tracks, playlists, out)
    query = (_events(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(job.handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return job
