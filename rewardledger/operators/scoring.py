"""Capped weighted engagement score and eligibility, in exact integer points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.policy import DEFAULT_POLICY, METRICS, ScoringPolicy


def points_expr(policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """``sum(coef_i * least(count_i, cap_i))``. Counts must already be coalesced to 0: capping a
    NULL with ``least`` would give the cap, i.e. full marks to an inactive user."""
    terms = [F.least(F.col(m), F.lit(int(cap)).cast("bigint")) * F.lit(k).cast("bigint")
             for m, k, cap in zip(METRICS, policy.coefficients, policy.caps) if k]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def score_expr(points: Column, scale: int, precision: int = 10) -> Column:
    """``points / scale`` as a decimal with four places."""
    return (points.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")).cast(f"decimal({precision},4)")


def with_points(features: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return (features.withColumn("points", points_expr(policy))
            .withColumn("score", score_expr(F.col("points"), policy.scale)))


def engagement_scores(features: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return with_points(features, policy).select("user_id", "wallet", "blocknumber", "points", "score")


def eligible(scored: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows whose score reaches the threshold; the bound is inclusive."""
    return scored.filter(F.col("points") >= F.lit(policy.threshold_points))
