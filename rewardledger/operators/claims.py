"""Claim settlement rules applied to a whole log of distributor calls at once.

A distributor pays each claim index at most once, after checking the claim's Merkle proof
against the campaign root; after an inclusive deadline block anyone may sweep the whole remaining
balance to the campaign's sweep address, after which further claims fail for lack of funds.

For a campaign funded up front, these rules have a set-based form that needs no serial replay:

1. the *sweep* is the first withdraw (by ``(block_number, tx_index)``) at or after the deadline;
2. a claim is *payable* if its proof folds to the root and it precedes the sweep;
3. the *winner* of an index is its earliest payable claim;
4. claims after the winner are ``already_claimed``; otherwise a bad proof is ``invalid_proof``,
   the winner ``accepted`` and any other claim ``insufficient_funds``.

Only the per-index winner needs a shuffle on ``(campaign_id, claim_index)``; the sweep, root and
settings are one row per campaign, which Spark broadcasts while they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.operators import merkle
from rewardledger.session import materialize, ship_package, shuffle_partitions

DEFAULT_WITHDRAW_BLOCK = 120
CLAIM_OUTCOMES = ("accepted", "already_claimed", "invalid_proof", "insufficient_funds")
AUDIT_COLUMNS = ("tx_hash", "campaign_id", "block_number", "tx_index", "kind", "claim_index", "account",
                 "amount", "outcome", "moved")


def seq() -> Column:
    """Call order within a campaign; the hash breaks ties deterministically."""
    return F.struct(F.col("block_number").alias("b"), F.col("tx_index").alias("t"), F.col("tx_hash").alias("h"))


def campaign_settings(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_id", "distributor",
        F.coalesce("withdraw_block", F.lit(DEFAULT_WITHDRAW_BLOCK).cast("bigint")).alias("withdraw_block"),
        "withdraw_address", "funding")


def calls_with_campaign(decoded: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Decoded calls of known campaigns with the effective deadline, sweep receiver and funding."""
    settings = campaign_settings(campaigns)
    return decoded.join(settings, "campaign_id", "inner").select(
        "tx_hash", "campaign_id", "block_number", "tx_index", "kind", "distributor", "withdraw_block",
        "withdraw_address", "funding")


def verify_claims(claims: DataFrame, roots: DataFrame, hash_name: str = "keccak256") -> DataFrame:
    """Add ``proof_valid``: the supplied proof folds from the claim's leaf to its campaign root.
    Claims of campaigns without a root are never valid."""
    ship_package(claims.sparkSession)
    # Spread the Python hashing over all task slots (see merkle.entitlement_tree).
    spread = claims.repartition(shuffle_partitions(claims.sparkSession))
    with_leaf = merkle.with_leaf(spread, hash_name, strict=False)
    proof_bin = F.transform("proof", lambda p: F.unhex(F.substring(p, 3, 64)))
    folded = with_leaf.withColumn("folded", merkle.fold_column(F.col("leaf"), proof_bin, hash_name))
    r = roots.select(F.col("campaign_id").alias("r_campaign"), "root")
    joined = folded.join(r, folded.campaign_id == r.r_campaign, "left")
    return joined.withColumn("proof_valid", F.coalesce(F.col("folded") == F.col("root"), F.lit(False))) \
        .drop("r_campaign", "root", "folded", "leaf")


def verified_calls(decoded: DataFrame, campaigns: DataFrame, roots: DataFrame, hash_name: str = "keccak256") -> DataFrame:
    """Decoded calls with their campaign's deadline and funding (``known`` false when the campaign
    is unknown) and, for claims of known campaigns, ``proof_valid``. Proof folding is the only
    Python step of the audit and runs once per call.

    All calls take one path. Splitting them by ``kind`` would decode the log once for each part, and Spark would
    evaluate the split by decoding the raw input again inside the filter.
    """
    settings = campaign_settings(campaigns).drop("distributor").withColumn("known", F.lit(True))
    calls = decoded.join(settings, "campaign_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    known_roots = roots.join(settings.select("campaign_id"), "campaign_id", "left_semi")
    is_claim = F.col("known") & (F.col("kind") == "claim")
    # Without a proof nothing is folded.
    checked = verify_claims(calls.withColumn("proof", F.when(is_claim, F.col("proof"))), known_roots, hash_name)
    return checked.withColumn("proof_valid", F.when(is_claim, F.col("proof_valid"))).drop("proof")


def first_sweeps(calls: DataFrame) -> DataFrame:
    """``(s_campaign, sweep_seq)``: the place of the first withdraw at or after each campaign's deadline."""
    return (calls.filter(F.col("known") & (F.col("kind") == "withdraw") & (F.col("block_number") >= F.col("withdraw_block")))
            .groupBy(F.col("campaign_id").alias("s_campaign")).agg(F.min(seq()).alias("sweep_seq")))


def settle(calls: DataFrame, strict_funding: bool = True, paid_elsewhere: DataFrame | None = None) -> DataFrame:
    """Outcome and amount moved for every verified call (one row per tx_hash), by the set-based
    rule: sweep, payable claims, earliest payable claim per index, then labels.

    ``calls`` may be a part of the log that holds all calls of some claim indices and all withdraws of
    their campaigns. ``paid_elsewhere`` then has the ``paid_total`` per ``campaign_id`` of the other indices.
    """
    known = F.col("known")
    claims = calls.filter(known & (F.col("kind") == "claim"))
    withdraws = calls.filter(known & (F.col("kind") == "withdraw"))
    sweeps = first_sweeps(calls)
    claims = claims.join(sweeps, claims.campaign_id == sweeps.s_campaign, "left").drop("s_campaign")
    payable = F.col("proof_valid") & (F.col("sweep_seq").isNull() | (seq() < F.col("sweep_seq")))
    winners = (claims.filter(payable)
               .groupBy(F.col("campaign_id").alias("w_campaign"), F.col("claim_index").alias("w_index"))
               .agg(F.min(seq()).alias("win_seq")))
    labelled = claims.join(winners, (claims.campaign_id == winners.w_campaign)
                           & (claims.claim_index == winners.w_index), "left")
    outcome = (F.when(F.col("win_seq").isNotNull() & (seq() > F.col("win_seq")), "already_claimed")
               .when(~F.col("proof_valid"), "invalid_proof")
               .when(seq() == F.col("win_seq"), "accepted")
               .otherwise("insufficient_funds"))
    zero = F.lit(0).cast("decimal(38,0)")
    claim_rows = labelled.withColumn("outcome", outcome).withColumn(
        "moved", F.when(F.col("outcome") == "accepted", F.col("amount")).otherwise(zero))

    payments = claim_rows.filter(F.col("outcome") == "accepted").select("campaign_id", "moved", "funding")
    if paid_elsewhere is not None:
        payments = payments.union(paid_elsewhere.select("campaign_id", "paid_total", F.lit(None).cast("decimal(38,0)")))
    paid = (payments.groupBy(F.col("campaign_id").alias("p_campaign"))
            .agg(F.sum("moved").alias("paid"), F.max("funding").alias("p_funding")))
    w = (withdraws.join(sweeps, withdraws.campaign_id == sweeps.s_campaign, "left")
         .join(paid, withdraws.campaign_id == paid.p_campaign, "left"))
    remaining = F.col("funding") - F.coalesce(F.col("paid"), zero)
    is_sweep = F.coalesce(seq() == F.col("sweep_seq"), F.lit(False))
    withdraw_rows = (w.withColumn("outcome", F.when(F.col("block_number") < F.col("withdraw_block"), "too_early")
                                  .otherwise("swept"))
                     .withColumn("moved", F.when(is_sweep, remaining).otherwise(zero).cast("decimal(38,0)")))

    other_rows = (calls.filter(~(known & F.col("kind").isin("claim", "withdraw")))
                  .withColumn("outcome", F.when(F.col("kind") == "malformed", "malformed").otherwise("unknown_campaign"))
                  .withColumn("moved", zero))
    cols = list(AUDIT_COLUMNS)
    settled = (claim_rows.select(*cols).unionByName(withdraw_rows.select(*cols))
               .unionByName(other_rows.select(*cols)))
    if not strict_funding:
        return settled
    return settled.unionByName(_overpaid(paid.toDF("campaign_id", "paid", "funded"), settled))


def require_funding(audit_rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The same rows, but reading them fails if a campaign's accepted claims exceed its funding."""
    paid = (audit_rows.filter(F.col("outcome") == "accepted").groupBy("campaign_id").agg(F.sum("moved").alias("paid"))
            .join(campaigns.select("campaign_id", F.col("funding").alias("funded")), "campaign_id"))
    return audit_rows.unionByName(_overpaid(paid, audit_rows))


def _overpaid(paid: DataFrame, like: DataFrame) -> DataFrame:
    """No rows, with the columns of ``like``, unless a campaign paid out more than it had; then reading one
    is an error. The condition stands in one expression with the error, which could be moved before the sums
    on its own."""
    error = F.raise_error(F.concat(F.lit("accepted claims exceed the funding of campaign "), F.col("campaign_id").cast("string")))
    overpaid = paid.filter(F.when(F.col("paid") > F.col("funded"), error).isNotNull())
    return overpaid.select(*[F.lit(None).cast(kind).alias(name) for name, kind in like.dtypes])


def audit(decoded: DataFrame, campaigns: DataFrame, roots: DataFrame, hash_name: str = "keccak256",
          strict_funding: bool = True) -> DataFrame:
    """Outcome and amount moved for every decoded call (one row per tx_hash)."""
    # The verified calls feed the winner search, the labels and the paid totals; staging them once
    # keeps the proof fold from running once per consumer and keeps the settlement plan small.
    calls = materialize(verified_calls(decoded, campaigns, roots, hash_name), "verified-calls")
    return settle(calls, strict_funding)


def claim_outcomes(audit_rows: DataFrame) -> DataFrame:
    return (audit_rows.filter(F.col("kind") == "claim").filter(F.col("outcome").isin(*CLAIM_OUTCOMES))
            .select("tx_hash", "campaign_id", "block_number", "tx_index", "claim_index", "outcome"))


def claimed_events(audit_rows: DataFrame) -> DataFrame:
    return (audit_rows.filter(F.col("outcome") == "accepted")
            .select("campaign_id", "claim_index", "account", "amount", "tx_hash", "block_number", "tx_index"))


def withdraw_outcomes(audit_rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    settings = campaigns.select("campaign_id", F.col("withdraw_address").alias("recipient"))
    return (audit_rows.filter(F.col("outcome").isin("too_early", "swept"))
            .join(settings, "campaign_id")
            .select("tx_hash", "campaign_id", "block_number", "tx_index", "outcome", "recipient", "moved"))


def claim_status(entitlements: DataFrame, events: DataFrame) -> DataFrame:
    keys = entitlements.select("campaign_id", "claim_index").distinct()
    ev = events.select("campaign_id", "claim_index", F.col("block_number").alias("claimed_block"),
                       F.col("tx_hash").alias("claimed_tx"))
    return (keys.join(ev, ["campaign_id", "claim_index"], "left")
            .select("campaign_id", "claim_index", F.col("claimed_tx").isNotNull().alias("is_claimed"),
                    "claimed_block", "claimed_tx"))


def claimed_bitmap(events: DataFrame) -> DataFrame:
    """The distributor's claimed-flag words: bit ``index mod 256`` of word ``index div 256``.

    A 256-bit word is assembled from four 64-bit limbs, each the ``bit_or`` of its set bits, and
    printed most significant limb first as 64 hex digits.
    """
    bit = F.col("claim_index") % 256
    one_bit = F.expr("shiftleft(1L, CAST(pmod(claim_index, 64) AS INT))")
    limb_bits = [F.bit_or(F.when((bit / 64).cast("int") == i, one_bit)
                          .otherwise(F.lit(0).cast("bigint"))).alias(f"l{i}") for i in range(4)]
    words = events.groupBy("campaign_id", F.shiftright("claim_index", 8).alias("word_index")) \
        .agg(*limb_bits)
    hex16 = lambda c: F.lpad(F.lower(F.hex(F.col(c))), 16, "0")
    return words.select("campaign_id", "word_index", F.concat(hex16("l3"), hex16("l2"), hex16("l1"), hex16("l0")).alias("word"))


def account_balances(campaigns: DataFrame, events: DataFrame, withdraws: DataFrame) -> DataFrame:
    """Net token balance of every distributor, paid claimant and sweep receiver."""
    dist = campaigns.select(F.lower("distributor").alias("account"), F.col("funding").alias("delta"))
    ev = events.select("campaign_id", F.lower("account").alias("account"), "amount")
    dist_of = campaigns.select("campaign_id", F.lower("distributor").alias("distributor"))
    paid_out = ev.join(dist_of, "campaign_id").select(F.col("distributor").alias("account"), (-F.col("amount")).alias("delta"))
    received = ev.select("account", F.col("amount").alias("delta"))
    sweeps = withdraws.filter(F.col("moved") > 0)
    swept_out = sweeps.join(dist_of, "campaign_id").select(F.col("distributor").alias("account"), (-F.col("moved")).alias("delta"))
    swept_in = sweeps.select(F.lower("recipient").alias("account"), F.col("moved").alias("delta"))
    moves = dist.unionByName(paid_out).unionByName(received).unionByName(swept_out).unionByName(swept_in)
    return moves.groupBy("account").agg(F.sum("delta").cast("decimal(38,0)").alias("balance"))


def distinct_entitlements(entitlements: DataFrame) -> DataFrame:
    return merkle.entitlement_rows(entitlements)


def entitled_totals(entitlements: DataFrame) -> DataFrame:
    return distinct_entitlements(entitlements).groupBy("campaign_id").agg(F.sum("amount").alias("entitled_total"))


def paid_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("accepted_claims"), F.sum("amount").alias("paid_total"))


def swept_totals(withdraws: DataFrame) -> DataFrame:
    return withdraws.groupBy("campaign_id").agg(F.sum("moved").alias("swept_total"))


def campaign_balances(campaigns: DataFrame, entitled: DataFrame, paid: DataFrame, swept: DataFrame) -> DataFrame:
    """Funded, entitled, paid, swept and remaining per campaign; paid + swept + remaining = funding.
    A campaign without a row in one of the totals has 0 there."""
    zero = F.lit(0).cast("decimal(38,0)")
    j = (campaigns.select("campaign_id", "funding").join(entitled, "campaign_id", "left")
         .join(paid, "campaign_id", "left").join(swept, "campaign_id", "left"))
    c = lambda name: F.coalesce(F.col(name), zero).cast("decimal(38,0)")
    return j.select(
        "campaign_id", "funding", c("entitled_total").alias("entitled_total"),
        F.coalesce("accepted_claims", F.lit(0).cast("bigint")).alias("accepted_claims"),
        c("paid_total").alias("paid_total"), c("swept_total").alias("swept_total"),
        (F.col("funding") - c("paid_total") - c("swept_total")).cast("decimal(38,0)").alias("remaining"),
        (c("entitled_total") - c("paid_total")).cast("decimal(38,0)").alias("unclaimed_total"))


def campaign_reconciliation(campaigns: DataFrame, entitlements: DataFrame, events: DataFrame,
                            withdraws: DataFrame) -> DataFrame:
    """The balances of all campaigns after all payments and sweeps."""
    return campaign_balances(campaigns, entitled_totals(entitlements), paid_totals(events), swept_totals(withdraws))


def unclaimed_entitlements(entitlements: DataFrame, events: DataFrame, withdraws: DataFrame) -> DataFrame:
    swept = withdraws.filter(F.col("outcome") == "swept").select("campaign_id").distinct().withColumn("swept", F.lit(True))
    return (distinct_entitlements(entitlements)
            .join(events.select("campaign_id", "claim_index"), ["campaign_id", "claim_index"], "left_anti")
            .join(swept, "campaign_id", "left")
            .select("campaign_id", "claim_index", "account", "amount",
                    F.coalesce("swept", F.lit(False)).alias("swept")))


def claim_outcome_counts(audit_rows: DataFrame) -> DataFrame:
    return audit_rows.groupBy("campaign_id", "outcome").agg(
        F.count_distinct("tx_hash").alias("txs"), F.sum("moved").cast("decimal(38,0)").alias("amount_moved"))


def account_claim_summary(entitlements: DataFrame, audit_rows: DataFrame) -> DataFrame:
    """Per campaign and lower-case account: entitled, attempted, received and rejected."""
    zero = F.lit(0).cast("decimal(38,0)")
    zl = F.lit(0).cast("bigint")
    ent = distinct_entitlements(entitlements).select(
        "campaign_id", "account", F.lit(1).cast("bigint").alias("ei"), F.col("amount").alias("ea"),
        zl.alias("ca"), zero.alias("aa"), zl.alias("ra"))
    claims = audit_rows.filter((F.col("kind") == "claim") & F.col("outcome").isin(*CLAIM_OUTCOMES)).select(
        "campaign_id", F.lower("account").alias("account"), zl.alias("ei"), zero.alias("ea"),
        F.lit(1).cast("bigint").alias("ca"),
        F.when(F.col("outcome") == "accepted", F.col("amount")).otherwise(zero).alias("aa"),
        F.when(F.col("outcome") != "accepted", 1).otherwise(0).cast("bigint").alias("ra"))
    return ent.unionByName(claims).groupBy("campaign_id", "account").agg(
        F.sum("ei").alias("entitled_indices"), F.sum("ea").cast("decimal(38,0)").alias("entitled_amount"),
        F.sum("ca").alias("claim_attempts"), F.sum("aa").cast("decimal(38,0)").alias("accepted_amount"),
        F.sum("ra").alias("rejected_attempts"))


def relayed_claims(events: DataFrame, decoded: DataFrame) -> DataFrame:
    """Paid claims whose transaction was sent by an address other than the paid account."""
    bare = lambda c: F.lower(F.regexp_replace(c, "^0[xX]", ""))
    s = decoded.select("tx_hash", bare(F.col("sender")).alias("s"))
    return (events.join(s, "tx_hash")
            .filter(~F.col("s").eqNullSafe(bare(F.col("account"))))
            .select("tx_hash", "campaign_id", "claim_index", "account",
                    F.concat(F.lit("0x"), F.col("s")).alias("sender"), "amount"))


def entitlement_validation(entitlements: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: repeated rows, conflicting and missing indices, bad accounts and amounts, funding."""
    is_addr = F.coalesce(F.col("account").rlike(r"^0x[0-9a-fA-F]{40}\z"), F.lit(False))
    per_index = entitlements.groupBy("campaign_id", "claim_index").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("account", "amount")).alias("n_versions"),
        F.sum(F.when(~is_addr, 1).otherwise(0)).alias("bad_acc"),
        F.sum(F.when(F.col("amount") <= 0, 1).otherwise(0)).alias("bad_amt"))
    distinct_rows = entitlements.distinct()
    totals = distinct_rows.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("distinct_rows"),
                                                     F.sum("amount").alias("entitled_total"))
    per_campaign = per_index.groupBy("campaign_id").agg(
        F.sum("n_rows").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("n_versions") >= 2, 1).otherwise(0)).cast("bigint").alias("conflicting_indices"),
        (F.max("claim_index") + 1 - F.count(F.lit(1))).cast("bigint").alias("missing_indices"),
        F.sum("bad_acc").cast("bigint").alias("bad_accounts"),
        F.sum("bad_amt").cast("bigint").alias("bad_amounts"))
    ids = entitlements.select("campaign_id").unionByName(campaigns.select("campaign_id")).distinct()
    zl = F.lit(0).cast("bigint")
    j = (ids.join(per_campaign, "campaign_id", "left").join(totals, "campaign_id", "left")
         .join(campaigns.select("campaign_id", "funding"), "campaign_id", "left"))
    entitled = F.coalesce(F.col("entitled_total"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)")
    funded = F.coalesce(F.col("funding") >= entitled, F.lit(False))
    out = j.select(
        "campaign_id", F.coalesce("rows", zl).alias("rows"),
        (F.coalesce("rows", zl) - F.coalesce("distinct_rows", zl)).alias("repeated_rows"),
        F.coalesce("conflicting_indices", zl).alias("conflicting_indices"),
        F.coalesce("missing_indices", zl).alias("missing_indices"),
        F.coalesce("bad_accounts", zl).alias("bad_accounts"),
        F.coalesce("bad_amounts", zl).alias("bad_amounts"),
        entitled.alias("entitled_total"), funded.alias("funded"))
    valid = ((F.col("conflicting_indices") == 0) & (F.col("missing_indices") == 0) & (F.col("bad_accounts") == 0)
             & (F.col("bad_amounts") == 0) & F.col("funded"))
    return out.withColumn("valid", valid)


def claim_timeline(audit_rows: DataFrame, entitlements: DataFrame, window_blocks: int = 10_000) -> DataFrame:
    """Payout progress per campaign and block window: accepted claims and amount paid in the
    window, the running totals, and the share of the entitled total paid so far.

    The audit is first reduced to one row per (campaign, window); the running sum is a window
    over those rows per campaign, so a campaign contributes at most one row per block window to
    any task however many claims it has.
    """
    paid = (audit_rows.filter(F.col("outcome") == "accepted")
            .groupBy("campaign_id", F.floor(F.col("block_number") / window_blocks).cast("bigint").alias("window"))
            .agg(F.count(F.lit(1)).alias("accepted_claims"), F.sum("amount").cast("decimal(38,0)").alias("paid")))
    entitled = (distinct_entitlements(entitlements).groupBy("campaign_id")
                .agg(F.sum("amount").cast("decimal(38,0)").alias("entitled_total")))
    running = Window.partitionBy("campaign_id").orderBy("window").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("paid").over(running).cast("decimal(38,0)")
    out = paid.join(entitled, "campaign_id", "left").select(
        "campaign_id", (F.col("window") * window_blocks).alias("from_block"),
        ((F.col("window") + 1) * window_blocks - 1).alias("to_block"), "accepted_claims", "paid",
        F.sum("accepted_claims").over(running).alias("cumulative_claims"), cum.alias("cumulative_paid"),
        "entitled_total")
    share = F.when(F.col("entitled_total") > 0,
                   (F.col("cumulative_paid") / F.col("entitled_total")).cast("decimal(10,6)"))
    return out.withColumn("share_paid", share)
