"""Standing of users among the users who follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.operators.activity import live_rows
from rewardledger.session import materialize_by

#: Links stored in one bucket.
BUCKET_LINKS = 200_000


def follower_influence(follows: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """``(user_id, followers, influence)`` of everyone who follows or is followed.

    A user hands ``damping`` of their influence to those they follow, in equal parts, or to everyone if they
    follow nobody; the rest, ``1 - damping``, each user has from the start. Repeated follows count once and
    follows of oneself not at all. Influences sum to the number of users.

    Influence that changed is handed on step by step. A user waits until what has gathered is worth handing on, so
    that later steps only read the links of the few users whose influence still changes. Links and users are stored
    by user, and only the sums that users receive are shuffled, pre-aggregated, so a user whom everyone follows
    is an ordinary key.

    No influence is off by more than its own share of ``tolerance``: if nobody holds back over ``share * (1 - damping)``,
    all that is still to come adds at most ``share`` times the influence itself. Scaling to the right sum can double that.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    held_back = tolerance / (2 + tolerance) * (1 - damping)
    live = live_rows(follows).select(F.col("follower_user_id").alias("follower"), F.col("followee_user_id").alias("followee")).dropna()
    buckets = 1 + live.count() // BUCKET_LINKS
    pairs = materialize_by(live.repartition(buckets, "follower").distinct(), "follower", buckets, "follow-pairs")
    links = pairs.where("follower <> followee")
    linked = F.when(F.col("follower") != F.col("followee"), 1).otherwise(0).cast("bigint")
    none = F.lit(0).cast("bigint")
    # Everyone starts with 1 and hands it on; ``rest`` is what the equation of a user still lacks besides that.
    now = materialize_by(
        pairs.select(F.col("followee").alias("user_id"), linked.alias("followers"), none.alias("followed"))
        .union(pairs.select("follower", none, linked))
        .groupBy("user_id").agg(F.sum("followers").alias("followers"), F.sum("followed").alias("followed")).repartition(buckets, "user_id")
        .select("*", F.lit(1.0).alias("influence"), F.lit(1.0).alias("handed"), F.lit(-damping).alias("rest")), "user_id", buckets, "influence")
    while True:
        users, total, idle, open_users = now.agg(
            F.count(F.lit(1)), F.sum("influence"), F.sum(F.when(F.col("followed") == 0, F.col("handed"))), F.count_if(F.col("handed") != 0)).first()
        if not open_users:
            break
        parts = now.where("followed > 0 AND handed <> 0").select(F.col("user_id").alias("follower"), (F.col("handed") / F.col("followed")).alias("part"))
        received = links.join(parts, "follower").groupBy(F.col("followee").alias("user_id")).agg(F.sum("part").alias("received"))
        rest = F.col("rest") + damping * (F.coalesce("received", F.lit(0.0)) + (idle or 0.0) / users)
        gathered = now.join(received.repartition(buckets, "user_id"), "user_id", "left").withColumn("rest", rest)
        handed = F.when(F.abs("rest") > held_back, F.col("rest")).otherwise(0.0)
        now = materialize_by(gathered.select("user_id", "followers", "followed", (F.col("influence") + handed).alias("influence"),
                                             handed.alias("handed"), (F.col("rest") - handed).alias("rest")), "user_id", buckets, "influence")
    # With the rest, each influence is what its equation gives for those of the followers, scaled to their right sum.
    from_others = F.col("influence") + F.col("rest") - (1 - damping)
    return now.select("user_id", "followers", ((1 - damping) + from_others * (users / (total or 1.0))).alias("influence"))
