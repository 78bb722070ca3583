"""Allocation jobs over the seven activity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.operators import activity, allocation as alloc, explanations, influence, scoring
from rewardledger.policy import DEFAULT_POLICY, ScoringPolicy
from rewardledger.session import work_dir
from rewardledger.sources.allocation_csv import write_allocation_csv
from rewardledger.sources.tables import load_activity, read_table


def current_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.current_users(read_table(spark, root, "users"))


def live_follows(spark: SparkSession, root: str) -> DataFrame:
    return activity.live_follows(read_table(spark, root, "follows"))


def collection_saves(spark: SparkSession, root: str) -> DataFrame:
    return activity.collection_saves(read_table(spark, root, "saves"))


def follower_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.follower_counts(read_table(spark, root, "follows"))


def playlist_saves_received(spark: SparkSession, root: str) -> DataFrame:
    return activity.playlist_saves_received(read_table(spark, root, "playlists"), read_table(spark, root, "saves"))


def track_play_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.track_play_counts(read_table(spark, root, "plays"), read_table(spark, root, "tracks"))


def tracks_with_plays(spark: SparkSession, root: str) -> DataFrame:
    return activity.tracks_with_plays(read_table(spark, root, "tracks"), read_table(spark, root, "plays"))


def owner_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.owner_stream_counts(read_table(spark, root, "tracks"), read_table(spark, root, "plays"))


def repost_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.repost_counts(read_table(spark, root, "reposts"))


def save_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.save_counts(read_table(spark, root, "saves"))


def user_features(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_features(load_activity(spark, root))


def engagement_scores(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return scoring.engagement_scores(activity.user_features(load_activity(spark, root)), policy)


def eligible_users(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return alloc.eligible_rows(load_activity(spark, root), policy).select(
        "user_id", "wallet", "blocknumber", "points", "score")


def allocation_totals(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return alloc.totals(alloc.eligible_rows(load_activity(spark, root), policy), policy)


def pro_rata_tokens(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return alloc.pro_rata_tokens(load_activity(spark, root), policy)


def wallet_dedup_losers(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return alloc.wallet_dedup_losers(load_activity(spark, root), policy)


def allocation(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Score every current user, split the pool pro rata over eligible rows, one row per wallet
    (computed only; nothing is written)."""
    return alloc.allocation_dataset(load_activity(spark, root), policy)


def publish_allocation(allocation_rows: DataFrame, out: str) -> DataFrame:
    """Write the allocation table (Parquet) and the allocation CSV (header row, newest
    ``created_at`` first with NULL first, then user id) under ``out``; returns the table as written.
    The CSV is produced from the written table, so the allocation is computed once."""
    spark = allocation_rows.sparkSession
    allocation_rows.write.mode("errorifexists").parquet(f"{out}/table")
    table = spark.read.schema(allocation_rows.schema).parquet(f"{out}/table")
    write_allocation_csv(table, f"{out}/csv")
    return table


def allocation_dataset(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY,
                       out: str | None = None) -> DataFrame:
    """The allocation job: read the seven tables with declared schemas, compute the allocation, and
    publish it as a table and a CSV (see ``publish_allocation``)."""
    return publish_allocation(allocation(spark, root, policy), out or work_dir(spark, "allocation"))


def allocation_rejects(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return alloc.allocation_rejects(allocation(spark, root, policy))


def wallet_case_conflicts(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return alloc.wallet_case_conflicts(allocation(spark, root, policy))


def allocation_explanations(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """What the allocation gives each user, or why it gives nothing, to answer questions after a release."""
    return explanations.allocation_explanations(load_activity(spark, root), policy)


def follower_influence(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """Followers weighed by their own standing, so that followers nobody follows count for little."""
    return influence.follower_influence(read_table(spark, root, "follows"), damping)


def payout_shortfall(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return alloc.payout_shortfall(load_activity(spark, root), policy)


# Alternative policies compared with the production one: a stricter threshold, a stream-heavy
# weighting with lower caps, and a doubled pool.
WHAT_IF_POLICIES = (
    DEFAULT_POLICY,
    ScoringPolicy(policy_id="threshold_0.01", threshold="0.01"),
    ScoringPolicy(policy_id="streams_heavy", weights=("0.025", "0.025", "0.05", "0.8", "0.1"),
                  caps=(50, 50, 100, 1000, 500)),
    ScoringPolicy(policy_id="pool_100m", pool=100_000_000),
)


def policy_what_if(spark: SparkSession, root: str, policies=WHAT_IF_POLICIES) -> DataFrame:
    return alloc.policy_what_if(activity.user_features(load_activity(spark, root)), policies)


def allocation_as_of_block(spark: SparkSession, root: str, block: int | None = None,
                           policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """The allocation recomputed on the tables as they stood at ``block`` (by default the 90th
    percentile of user profile block heights)."""
    from rewardledger.operators.snapshot import tables_as_of
    t = load_activity(spark, root)
    if block is None:    # found once, so that every table is cut at the same height
        block = t.users.agg(F.percentile_approx("blocknumber", 0.9)).first()[0]
    h = F.lit(block).cast("bigint")
    return alloc.allocation_dataset(tables_as_of(t, h), policy).withColumn("as_of_block", h)


def activity_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from rewardledger.operators.quality import activity_quality_report as report
    return report(load_activity(spark, root))


def versioning_anomalies(spark: SparkSession, root: str) -> DataFrame:
    from rewardledger.operators.quality import versioning_anomalies as anomalies
    return anomalies(load_activity(spark, root))


def wallet_changes(spark: SparkSession, root: str) -> DataFrame:
    from rewardledger.operators.quality import wallet_changes as changes
    return changes(read_table(spark, root, "users"))
