"""Merkle commitment jobs: leaves, layers, roots, proofs, manifests and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.functions import calldata, words
from rewardledger.operators import merkle
from rewardledger.operators.claims import verify_claims
from rewardledger.session import work_dir
from rewardledger.sources import manifest as manifest_io
from rewardledger.sources.tables import read_table

HEX_PROOF = lambda c: F.transform(c, lambda p: words.hex32(p))


def _entitlements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "entitlements")


def merkle_leaves(spark: SparkSession, root: str, hash_name: str = "keccak256") -> DataFrame:
    rows = merkle.with_leaf(merkle.entitlement_rows(_entitlements(spark, root)), hash_name)
    return rows.select("campaign_id", "claim_index", "account", "amount", words.hex32(F.col("leaf")).alias("leaf"))


def merkle_sorted_leaves(spark: SparkSession, root: str, hash_name: str = "keccak256") -> DataFrame:
    rows = merkle.with_leaf(merkle.entitlement_rows(_entitlements(spark, root)), hash_name)
    return merkle.sorted_leaves(rows).select("campaign_id", "pos", words.hex32(F.col("leaf")).alias("leaf"))


def merkle_layers(spark: SparkSession, root: str, hash_name: str = "keccak256") -> DataFrame:
    _, tree = merkle.entitlement_tree(_entitlements(spark, root), hash_name)
    return tree.layers.select("campaign_id", "level", "pos", words.hex32(F.col("node")).alias("node"))


def merkle_root(spark: SparkSession, root: str, hash_name: str = "keccak256") -> DataFrame:
    return merkle.entitlement_roots(_entitlements(spark, root), hash_name).select("campaign_id", words.hex32(F.col("root")).alias("root"), "n_leaves", "depth")


def merkle_root_sha256(spark: SparkSession, root: str) -> DataFrame:
    """The same tree with SHA-256, checkable by tools without Keccak."""
    return merkle_root(spark, root, "sha256").drop("depth")


def proof_table(entitlements: DataFrame, hash_name: str = "keccak256") -> DataFrame:
    """Every distinct entitlement with its leaf and proof as 0x-hex strings."""
    rows, tree = merkle.entitlement_tree(entitlements, hash_name)
    return merkle.proofs_per_entry(rows, tree).select(
        "campaign_id", "claim_index", "account", "amount", words.hex32(F.col("leaf")).alias("leaf"),
        HEX_PROOF(F.col("proof")).alias("proof"), F.size("proof").cast("int").alias("proof_length"))


def merkle_proofs(spark: SparkSession, root: str, hash_name: str = "keccak256") -> DataFrame:
    return proof_table(_entitlements(spark, root), hash_name)


def merkle_commitment(spark: SparkSession, root: str, hash_name: str = "keccak256") -> DataFrame:
    """Commit every campaign's list; writes the manifest and summary and returns the summary."""
    out = work_dir(spark, "merkle-commitment")
    manifest_io.commit(_entitlements(spark, root), out, hash_name)
    return manifest_io.read_summary(spark, out)


def claim_calldata_export(spark: SparkSession, root: str, hash_name: str = "keccak256") -> DataFrame:
    proofs = proof_table(_entitlements(spark, root), hash_name)
    return proofs.select("campaign_id", "claim_index",
                         calldata.encode_claim(F.col("claim_index"), F.col("account"), F.col("amount"),
                                               F.col("proof")).alias("calldata"))


def _claim_requests(spark: SparkSession, root: str) -> DataFrame:
    return calldata.decode_calls(read_table(spark, root, "claim_txs")).filter(F.col("kind") == "claim")


def lookup_proofs(requests: DataFrame, entitlements: DataFrame, hash_name: str = "keccak256", strict: bool = False) -> DataFrame:
    """``requests``, which have a campaign, claim index, account and amount, with ``found`` and ``proof``.

    A request is found if exactly that entry is in its campaign's list; account case doesn't matter. With
    ``strict``, reading a request that isn't found fails.
    """
    _, tree = merkle.entitlement_tree(entitlements, hash_name, require_nonempty=False)
    published = (tree.leaves.select("campaign_id", "leaf", "pos").join(tree.proofs, ["campaign_id", "pos"])
                 .select("campaign_id", "leaf", HEX_PROOF(F.col("proof")).alias("proof")))
    looked_up = merkle.with_leaf(requests, hash_name, strict=False).join(published, ["campaign_id", "leaf"], "left")
    found = F.col("proof").isNotNull()
    if strict:
        entry = F.concat_ws(", ", *(F.col(c).cast("string") for c in ("campaign_id", "claim_index", "account", "amount")))
        found = F.when(found, True).otherwise(F.raise_error(F.concat(F.lit("no such entry in the list: "), entry)).cast("boolean"))
    return looked_up.select(*requests.columns, found.alias("found"), "proof")


def merkle_proof_lookup(spark: SparkSession, root: str, hash_name: str = "keccak256") -> DataFrame:
    """Look up the published proof of each claim's (index, account, amount)."""
    requests = _claim_requests(spark, root).select("tx_hash", "campaign_id", "claim_index", "account", "amount")
    return lookup_proofs(requests, _entitlements(spark, root), hash_name)


def merkle_verify(spark: SparkSession, root: str, hash_name: str = "keccak256") -> DataFrame:
    """Fold each claim's supplied proof and compare with its campaign's root."""
    roots = merkle.entitlement_roots(_entitlements(spark, root), hash_name, require_nonempty=False)
    checked = verify_claims(_claim_requests(spark, root), roots, hash_name)
    return checked.select("tx_hash", "campaign_id", "claim_index", "proof_valid")
