"""Releases of claim lists and features, and reports on who profits from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.functions.amounts import WEI_PER_TOKEN
from rewardledger.operators import activity, linked
from rewardledger.operators import allocation as alloc
from rewardledger.operators.indexing import assign_index
from rewardledger.plans.audit import unclaimed_entitlements
from rewardledger.plans.exports import entitlement_list_build
from rewardledger.policy import DEFAULT_POLICY, ScoringPolicy
from rewardledger.session import work_dir
from rewardledger.sources import claims_manifest
from rewardledger.sources.tables import load_activity


def claims_release(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY, out: str | None = None) -> DataFrame:
    """From raw activity to the published claims: allocate, list the claims, commit them to one root and
    write them as JSON with a proof each.

    Nothing is published if a proof, the numbering or the total is wrong; an empty list is an error.
    """
    committed = claims_manifest.commit_claims(entitlement_list_build(spark, root, policy))
    summary = claims_manifest.check_claims(committed, most=int(policy.pool) * WEI_PER_TOKEN)
    path = f"{out or work_dir(spark, 'claims-release')}/claims.json"
    claims_manifest.write_claims(committed, summary, path)
    return claims_manifest.read_claims(spark, path)


def unpaid_claims(unclaimed: DataFrame) -> DataFrame:
    """One new claim per account over all its unpaid entitlements in swept campaigns."""
    owed = (unclaimed.where("swept").groupBy(F.lower("account").alias("account"))
            .agg(F.sum("amount").cast("decimal(38,0)").alias("amount")))
    return assign_index(owed, [F.col("account")], "claim_index").select("claim_index", "account", "amount")


def claims_reissue(spark: SparkSession, root: str) -> DataFrame:
    """A new claim list, with root and proofs, for everyone whose campaign was swept before they were paid."""
    return claims_manifest.commit_claims(unpaid_claims(unclaimed_entitlements(spark, root)), require_nonempty=False)


def user_features_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The features of all current users as Parquet files in user order; returns the files read back."""
    rows = assign_index(activity.user_features(load_activity(spark, root)), [F.col("user_id")], "position")
    ordered = rows.select("position", *activity.FEATURE_COLUMNS).repartitionByRange("position").sortWithinPartitions("position")
    path = f"{out or work_dir(spark, 'feature-export')}/features"
    ordered.write.mode("errorifexists").parquet(path)
    return spark.read.schema(ordered.schema).parquet(path)


def linked_user_payouts(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Groups of users tied together by shared wallets, and what the allocation would pay each group."""
    t = load_activity(spark, root)
    return linked.linked_payouts(t.users, alloc.allocation_dataset(t, policy))


def self_engagement_impact(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every user's tokens with and without activity on themselves and their own content."""
    t = load_activity(spark, root)
    return linked.compare_tokens(alloc.allocation_dataset(t, policy),
                                 alloc.allocation_dataset(linked.without_self_activity(t), policy))
