"""What the allocation gives each user, or why it gives nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.operators import activity, allocation as alloc, scoring
from rewardledger.policy import DEFAULT_POLICY, ScoringPolicy
from rewardledger.session import materialize
from rewardledger.sources.tables import ActivityTables


def allocation_explanations(t: ActivityTables, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per user: ``(user_id, outcome, points, missing_points, tokens, kept_user_id)``.

    The outcome is the first that applies:

    * ``claimable``: at least one of the user's current profiles becomes a claim; ``tokens`` sums them;
    * ``no_current_profile``: only older versions of the profile are left;
    * ``below_threshold``: ``missing_points`` more were needed;
    * ``unusable_wallet``: no current profile names a well-formed address;
    * ``zero_tokens``: the share of the pool rounds down to nothing;
    * ``wallet_taken``: ``kept_user_id`` has the same wallet and was preferred.
    """
    scored = materialize(scoring.with_points(activity.user_features(t), policy), "scored-users")
    shares = alloc.kept_and_dropped(alloc.with_tokens(scoring.eligible(scored, policy), policy))
    usable = alloc.wallet_is_address()
    paid = usable & F.col("kept") & (F.col("tokens") > 0)
    share = shares.groupBy("user_id").agg(
        F.sum(F.when(paid, F.col("tokens"))).cast("bigint").alias("claimed"),
        F.max("tokens").alias("share"),
        F.max(usable).alias("usable"),
        F.min(F.when(usable & ~F.col("kept"), F.col("kept_user_id"))).alias("keeper"))
    points = scored.groupBy("user_id").agg(F.max("points").alias("points"))
    outcome = (F.when(F.col("claimed").isNotNull(), "claimable")
               .when(F.col("points").isNull(), "no_current_profile")
               .when(F.col("points") < policy.threshold_points, "below_threshold")
               .when(~F.col("usable"), "unusable_wallet")
               .when(F.col("share") == 0, "zero_tokens")
               .otherwise("wallet_taken"))
    none = F.lit(0).cast("bigint")
    return (t.users.select("user_id").distinct().join(points, "user_id", "left").join(share, "user_id", "left")
            .withColumn("outcome", outcome)
            .select("user_id", "outcome", "points",
                    F.when(F.col("outcome") == "below_threshold", policy.threshold_points - F.col("points")).otherwise(none)
                    .cast("bigint").alias("missing_points"),
                    F.coalesce("claimed", none).alias("tokens"),
                    F.when(F.col("outcome") == "wallet_taken", F.col("keeper")).alias("kept_user_id")))
