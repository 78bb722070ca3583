"""Pro-rata token allocation over eligible users, one row per wallet.

Semantics kept on purpose:

* totals are taken after the threshold and *before* wallet dedup, so rows dropped by the dedup
  still dilute everyone and still count toward the snapshot marks;
* ``tokens = floor(points * pool / total_points)`` is computed multiply-first in exact integers;
  remainders and the tokens of dropped rows are not redistributed;
* wallets are grouped as raw text (case and blanks matter, all NULL wallets form one group); the
  kept row has the most tokens, then the lowest user id, then the highest block number.

The dedup is an aggregate (``max`` of an ordered struct per wallet) rather than a window, so a
wallet shared by a third of all rows is reduced map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.operators import activity, scoring
from rewardledger.policy import DEFAULT_POLICY, ScoringPolicy
from rewardledger.session import materialize
from rewardledger.sources.tables import ActivityTables

ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}\z"

ALLOCATION_COLUMNS = (
    "user_id", "num_users_following_user", "num_saves_of_users_playlists", "num_reposts_by_user",
    "num_saves_by_user", "num_streams_of_users_tracks", "handle", "is_creator", "is_verified", "wallet",
    "blocknumber", "created_at", "updated_at", "score", "total_score", "tokens", "row_number",
    "max_blocknumber", "max_created_at",
)


def eligible_rows(t: ActivityTables, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Feature rows with points and score, filtered by the threshold.

    The result is staged once: the denominator, the snapshot marks and the per-row tokens all read
    it, and each scalar subquery would otherwise aggregate the activity tables again (adaptive
    execution plans subqueries separately, so their exchanges are not shared with the main plan).
    """
    return materialize(scoring.eligible(scoring.with_points(activity.user_features(t), policy), policy),
                       "eligible-users")


def totals(eligible: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row: eligible_rows, total_points, total_score, max_blocknumber, max_created_at."""
    return eligible.agg(
        F.count(F.lit(1)).alias("eligible_rows"),
        F.sum("points").cast("bigint").alias("total_points"),
        F.max("blocknumber").alias("max_blocknumber"),
        F.max("created_at").alias("max_created_at"),
    ).select("eligible_rows", "total_points",
             scoring.score_expr(F.col("total_points"), policy.scale, 20).alias("total_score"),
             "max_blocknumber", "max_created_at")


def with_tokens(eligible: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``tokens`` (and ``total_points``) to every eligible row.

    The denominator is a scalar subquery over the same eligible set, which Spark evaluates once
    and inlines as a literal; no row-level join or cross product is involved.
    """
    total_points = eligible.agg(F.sum("points").cast("bigint")).scalar()
    return (eligible.withColumn("total_points", total_points)
            .withColumn("tokens", exact_floor_div(F.col("points").cast("decimal(38,0)")
                                                  * F.lit(int(policy.pool)).cast("decimal(38,0)"),
                                                  F.col("total_points")).cast("bigint")))


def exact_floor_div(numerator: Column, denominator: Column) -> Column:
    """Floor of a non-negative decimal(38,0) quotient without any rounded intermediate."""
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    return ((n - n % d) / d).cast("decimal(38,0)")


def _order_key(prefix: str = "") -> Column:
    """Preference order inside a wallet group, largest first: most tokens, lowest user id, highest
    block number, then the remaining profile columns so the choice is total and deterministic."""
    return F.struct(
        F.col("tokens").alias("k_tokens"),
        (-F.col("user_id")).alias("k_user"),
        F.col("blocknumber").alias("k_block"),
        F.col("created_at").alias("k_created"),
        F.col("updated_at").alias("k_updated"),
        F.col("handle").alias("k_handle"),
        F.col("is_creator").alias("k_creator"),
        F.col("is_verified").alias("k_verified"),
    )


def best_row_per_wallet(rows: DataFrame) -> DataFrame:
    """Keep the preferred row of every raw wallet text (NULL wallets form one group)."""
    payload = [c for c in rows.columns if c != "wallet"]
    best = (rows.groupBy("wallet")
            .agg(F.max(F.struct(_order_key().alias("key"), F.struct(*payload).alias("row"))).alias("best")))
    return best.select("wallet", *[F.col(f"best.row.{c}").alias(c) for c in payload]).select(*rows.columns)


def kept_and_dropped(rows: DataFrame) -> DataFrame:
    """Every row with ``kept`` (true for its wallet's preferred row) and ``kept_user_id``.

    The per-wallet winner (one row per wallet) is joined back on the wallet text with a
    NULL-safe equality; adaptive execution splits a hot wallet's partition on the row side.
    """
    winners = (rows.groupBy("wallet").agg(F.max(_order_key()).alias("win"))
               .withColumnRenamed("wallet", "w_wallet"))
    joined = rows.join(winners, rows.wallet.eqNullSafe(winners.w_wallet), "inner")
    return (joined.withColumn("kept", _order_key().eqNullSafe(F.col("win")))
            .withColumn("kept_user_id", -F.col("win.k_user"))
            .drop("w_wallet", "win"))


def allocation_dataset(t: ActivityTables, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """The allocation: one row per wallet with its tokens, score, totals and snapshot marks."""
    elig = eligible_rows(t, policy)
    marks = elig.agg(F.sum("points").cast("bigint").alias("tp"), F.max("blocknumber").alias("mb"),
                     F.max("created_at").alias("mc"))
    tokens = with_tokens(elig, policy)
    kept = best_row_per_wallet(tokens)
    return kept.select(
        *ALLOCATION_COLUMNS[:13],
        "score",
        scoring.score_expr(F.col("total_points"), policy.scale, 20).alias("total_score"),
        "tokens",
        F.lit(1).alias("row_number"),
        marks.select("mb").scalar().alias("max_blocknumber"),
        marks.select("mc").scalar().alias("max_created_at"),
    )


def pro_rata_tokens(t: ActivityTables, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return with_tokens(eligible_rows(t, policy), policy).select("user_id", "wallet", "blocknumber", "points", "tokens")


def wallet_dedup_losers(t: ActivityTables, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    rows = with_tokens(eligible_rows(t, policy), policy)
    return (kept_and_dropped(rows).filter(~F.col("kept"))
            .select("user_id", "wallet", "blocknumber", "tokens", "kept_user_id"))


def wallet_is_address() -> Column:
    return F.coalesce(F.col("wallet").rlike(ADDRESS_PATTERN), F.lit(False))


def allocation_rejects(allocation: DataFrame) -> DataFrame:
    """Positive allocations whose wallet cannot receive a claim."""
    reason = (F.when(F.col("wallet").isNull(), "null_wallet")
              .when(F.col("wallet") == "", "empty_wallet")
              .otherwise("malformed_wallet"))
    return (allocation.filter((F.col("tokens") > 0) & ~wallet_is_address())
            .select("user_id", "wallet", "tokens", reason.alias("reason")))


def wallet_case_conflicts(allocation: DataFrame) -> DataFrame:
    """Well-formed wallets that differ only in letter case, grouped by their lower-case form."""
    return (allocation.filter(wallet_is_address())
            .groupBy(F.lower("wallet").alias("account"))
            .agg(F.count_distinct("wallet").alias("spellings"), F.count(F.lit(1)).alias("rows"),
                 F.sum("tokens").cast("bigint").alias("total_tokens"))
            .filter(F.col("spellings") >= 2))


def payout_shortfall(t: ActivityTables, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Why the payout falls short of the pool: rounding, wallet dedup and unusable wallets.

    One pass over the eligible rows flagged kept/dropped yields all four sums.
    """
    rows = kept_and_dropped(with_tokens(eligible_rows(t, policy), policy))
    tok = F.col("tokens").cast("decimal(38,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    usable = wallet_is_address()
    sums = rows.agg(
        F.coalesce(F.sum(tok), zero).alias("all_tokens"),
        F.coalesce(F.sum(F.when(~F.col("kept"), tok)), zero).alias("dedup_loss"),
        F.coalesce(F.sum(F.when(F.col("kept"), tok)), zero).alias("paid"),
        F.coalesce(F.sum(F.when(F.col("kept") & (F.col("tokens") > 0) & ~usable, tok)), zero).alias("unusable"),
    )
    return sums.select(
        F.lit(int(policy.pool)).cast("bigint").alias("pool"),
        (F.lit(int(policy.pool)).cast("decimal(38,0)") - F.col("all_tokens")).cast("bigint").alias("rounding_loss"),
        F.col("dedup_loss").cast("bigint"), F.col("paid").cast("bigint"), F.col("unusable").cast("bigint"))


def policy_what_if(features: DataFrame, policies) -> DataFrame:
    """Allocation outcomes under several scoring policies from one scan of the features.

    Each feature row carries one struct per policy (points, threshold, pool), exploded into
    (policy, row) pairs; the number of policies is a parameter, so the per-policy totals table is
    proven small and broadcast. Dedup keeps one row per (policy, raw wallet text).
    """
    spark = features.sparkSession
    dec = lambda v: F.lit(str(int(v))).cast("decimal(38,0)")
    per_policy = F.array(*[
        F.struct(F.lit(p.policy_id).alias("policy_id"),
                 scoring.points_expr(p).cast("decimal(38,0)").alias("points"),
                 dec(p.threshold_points).alias("thr"), dec(p.pool).alias("pool"))
        for p in policies])
    pairs = (features.select("user_id", "wallet", "blocknumber", F.explode(per_policy).alias("p"))
             .select("user_id", "wallet", "blocknumber", "p.*"))
    # The eligible pairs feed the totals, the tokens and the final join; staging them once keeps
    # the activity tables from being aggregated once per consumer.
    elig = materialize(pairs.filter(F.col("points") >= F.col("thr")), "what-if-eligible")
    totals = F.broadcast(elig.groupBy("policy_id").agg(F.sum("points").alias("total"),
                                                       F.count(F.lit(1)).alias("eligible_rows")))
    tokens = elig.join(totals, "policy_id").withColumn(
        "tokens", exact_floor_div(F.col("points") * F.col("pool"), F.col("total")))
    kept = (tokens.groupBy("policy_id", "wallet")
            .agg(F.max(F.struct(F.col("tokens").alias("t"), (-F.col("user_id")).alias("u"),
                                F.col("blocknumber").alias("b"))).alias("k"))
            .groupBy("policy_id").agg(F.count(F.lit(1)).alias("output_rows"),
                                      F.sum("k.t").alias("paid_tokens"), F.max("k.t").alias("max_tokens")))
    listed = spark.createDataFrame([(p.policy_id,) for p in policies], "policy_id string")
    return (listed.join(totals, "policy_id", "left").join(kept, "policy_id", "left")
            .select("policy_id",
                    F.coalesce("eligible_rows", F.lit(0)).cast("bigint").alias("eligible_rows"),
                    F.coalesce("output_rows", F.lit(0)).cast("bigint").alias("output_rows"),
                    F.coalesce("paid_tokens", F.lit(0)).cast("bigint").alias("paid_tokens"),
                    F.col("max_tokens").cast("bigint").alias("max_tokens")))
