"""Claim-log audit jobs over campaigns, entitlements and raw distributor transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rewardledger.functions import calldata
from rewardledger.operators import claims, merkle
from rewardledger.session import materialize, work_dir
from rewardledger.sources.tables import load_claims, read_table


@dataclass
class AuditInputs:
    campaigns: DataFrame
    entitlements: DataFrame
    decoded: DataFrame
    audit: DataFrame


def audit_inputs(spark: SparkSession, root: str, hash_name: str = "keccak256") -> AuditInputs:
    """Decode the log, rebuild every campaign's root and label every call; the audit table is
    staged once so that the several reports derived from it do not re-verify proofs."""
    t = load_claims(spark, root)
    decoded = calldata.decode_calls(t.claim_txs)
    roots = merkle.entitlement_roots(t.entitlements, hash_name, require_nonempty=False)
    rows = materialize(claims.audit(decoded, t.campaigns, roots, hash_name), "claim-audit")
    return AuditInputs(t.campaigns, t.entitlements, decoded, rows)


def claim_calldata_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed calls; malformed rows are also written with their raw input to a quarantine table."""
    decoded = calldata.decode_calls(read_table(spark, root, "claim_txs"), keep_input=True)
    calldata.quarantine(decoded).write.parquet(f"{work_dir(spark, 'calldata-decode')}/quarantine")
    return decoded.drop("input")


def calls_with_campaign(spark: SparkSession, root: str) -> DataFrame:
    t = load_claims(spark, root)
    return claims.calls_with_campaign(calldata.decode_calls(t.claim_txs), t.campaigns)


def claim_audit(spark: SparkSession, root: str, hash_name: str = "keccak256") -> DataFrame:
    """Label every distributor transaction; writes the outcome table and the quarantine of
    malformed call data, and returns the outcome table as written."""
    t = load_claims(spark, root)
    decoded = calldata.decode_calls(t.claim_txs, keep_input=True)
    out = work_dir(spark, "claim-audit")
    calldata.quarantine(decoded).write.mode("overwrite").parquet(f"{out}/quarantine")
    roots = merkle.entitlement_roots(t.entitlements, hash_name, require_nonempty=False)
    claims.audit(decoded.drop("input"), t.campaigns, roots, hash_name).write.mode("overwrite") \
        .parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes").select(*claims.AUDIT_COLUMNS)


def claim_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_outcomes(audit_inputs(spark, root).audit)


def claimed_events(spark: SparkSession, root: str) -> DataFrame:
    return claims.claimed_events(audit_inputs(spark, root).audit)


def claim_status(spark: SparkSession, root: str) -> DataFrame:
    a = audit_inputs(spark, root)
    return claims.claim_status(a.entitlements, claims.claimed_events(a.audit))


def claimed_bitmap(spark: SparkSession, root: str) -> DataFrame:
    return claims.claimed_bitmap(claims.claimed_events(audit_inputs(spark, root).audit))


def withdraw_outcomes(spark: SparkSession, root: str) -> DataFrame:
    a = audit_inputs(spark, root)
    return claims.withdraw_outcomes(a.audit, a.campaigns)


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    a = audit_inputs(spark, root)
    return claims.account_balances(a.campaigns, claims.claimed_events(a.audit),
                                   claims.withdraw_outcomes(a.audit, a.campaigns))


def campaign_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    a = audit_inputs(spark, root)
    return claims.campaign_reconciliation(a.campaigns, a.entitlements, claims.claimed_events(a.audit),
                                          claims.withdraw_outcomes(a.audit, a.campaigns))


def unclaimed_entitlements(spark: SparkSession, root: str) -> DataFrame:
    a = audit_inputs(spark, root)
    return claims.unclaimed_entitlements(a.entitlements, claims.claimed_events(a.audit),
                                         claims.withdraw_outcomes(a.audit, a.campaigns))


def claim_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_outcome_counts(audit_inputs(spark, root).audit)


def account_claim_summary(spark: SparkSession, root: str) -> DataFrame:
    a = audit_inputs(spark, root)
    return claims.account_claim_summary(a.entitlements, a.audit)


def relayed_claims(spark: SparkSession, root: str) -> DataFrame:
    a = audit_inputs(spark, root)
    return claims.relayed_claims(claims.claimed_events(a.audit), a.decoded)


def entitlement_validation(spark: SparkSession, root: str) -> DataFrame:
    t = load_claims(spark, root)
    return claims.entitlement_validation(t.entitlements, t.campaigns)


def claim_timeline(spark: SparkSession, root: str, window_blocks: int = 10_000) -> DataFrame:
    """Per campaign and block window: claims paid, amount paid and cumulative progress."""
    a = audit_inputs(spark, root)
    return claims.claim_timeline(a.audit, a.entitlements, window_blocks)
