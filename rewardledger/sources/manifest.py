"""The published proof manifest and its per-campaign summary, plus incremental refresh.

Layout under a commitment folder:

* ``manifest/campaign_id=<id>/`` - one row per entry: claim_index, account, amount, leaf, proof
  (0x-hex strings); partitioned by campaign so a refresh rewrites only changed campaigns;
* ``summary/`` - one row per campaign: root, n_leaves, total_amount, max_proof_length, and a
  content fingerprint of the campaign's list used to detect changes without rebuilding trees.

The summary is the source of truth: readers of the manifest keep only campaigns it lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.functions import words
from rewardledger.operators import merkle
from rewardledger.session import ship_package

SUMMARY_COLUMNS = ("campaign_id", "root", "n_leaves", "total_amount", "max_proof_length")


class ConflictingEntitlementError(ValueError):
    """An index of a campaign carries two different accounts or amounts."""


def fingerprints(entitlements: DataFrame) -> DataFrame:
    """Order-independent content fingerprint of every campaign's distinct entitlement rows."""
    rows = merkle.entitlement_rows(entitlements)
    h1 = F.xxhash64("claim_index", "account", "amount").cast("decimal(38,0)")
    h2 = F.hash("claim_index", "account", "amount").cast("decimal(38,0)")
    return rows.groupBy("campaign_id").agg(
        F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.sum(h1).cast("string"), F.sum(h2).cast("string"),
                    F.sum("amount").cast("string")).alias("fingerprint"))


def check_conflicts(entitlements: DataFrame) -> None:
    rows = merkle.entitlement_rows(entitlements)
    bad = (rows.groupBy("campaign_id", "claim_index").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > 1).limit(1).collect())
    if bad:
        raise ConflictingEntitlementError(
            f"campaign {bad[0]['campaign_id']} index {bad[0]['claim_index']} carries different accounts or amounts")


def build(entitlements: DataFrame, hash_name: str = "keccak256"):
    """(manifest rows, summary rows) for the given entitlements."""
    check_conflicts(entitlements)
    rows, tree = merkle.entitlement_tree(entitlements, hash_name, require_nonempty=False)
    entries = merkle.proofs_per_entry(rows, tree)
    manifest = entries.select(
        "campaign_id", "claim_index", "account", "amount", words.hex32(F.col("leaf")).alias("leaf"),
        F.transform("proof", lambda p: words.hex32(p)).alias("proof"))
    stats = entries.groupBy("campaign_id").agg(
        F.sum("amount").cast("decimal(38,0)").alias("total_amount"),
        F.max(F.size("proof")).cast("int").alias("max_proof_length"))
    summary = (tree.roots.join(stats, "campaign_id")
               .join(fingerprints(entitlements), "campaign_id")
               .select("campaign_id", words.hex32(F.col("root")).alias("root"), "n_leaves", "total_amount",
                       "max_proof_length", "fingerprint"))
    return manifest, summary


def write_entries(manifest: DataFrame, out: str) -> None:
    """Replace the entries of the given campaigns, one file for each run of 65,536 claim indices."""
    (manifest.repartition("campaign_id", F.shiftright("claim_index", 16))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("campaign_id").parquet(f"{out}/manifest"))


def write(manifest: DataFrame, summary: DataFrame, out: str) -> None:
    write_entries(manifest, out)
    summary.write.mode("overwrite").parquet(f"{out}/summary")


def commit(entitlements: DataFrame, out: str, hash_name: str = "keccak256") -> None:
    """Build and write the manifest and summary of every campaign."""
    manifest, summary = build(entitlements, hash_name)
    write(manifest, summary, out)


def read_summary(spark: SparkSession, out: str, with_fingerprint: bool = False) -> DataFrame:
    df = spark.read.parquet(f"{out}/summary")
    return df if with_fingerprint else df.select(*SUMMARY_COLUMNS)


def read_manifest(spark: SparkSession, out: str) -> DataFrame:
    """Manifest rows of the campaigns the summary lists."""
    m = spark.read.parquet(f"{out}/manifest").withColumn("campaign_id", F.col("campaign_id").cast("bigint"))
    live = read_summary(spark, out).select("campaign_id")
    return m.join(live, "campaign_id", "left_semi").select(
        "campaign_id", "claim_index", "account", "amount", "leaf", "proof")


def refresh(entitlements: DataFrame, out: str, hash_name: str = "keccak256") -> DataFrame:
    """Bring a commitment folder up to date with ``entitlements``, rebuilding only changed campaigns.

    Campaigns whose fingerprint is unchanged keep their manifest and summary rows as written.
    Changed or new campaigns get new trees, their manifest partitions are replaced and their
    summary rows upserted; campaigns without entitlements leave the summary. Returns the new
    summary with ``changed`` (no previous row, or a different root).
    """
    spark = entitlements.sparkSession
    previous = read_summary(spark, out, with_fingerprint=True)
    current_fp = fingerprints(entitlements)
    prev_fp = previous.select("campaign_id", F.col("fingerprint").alias("prev_fp"))
    dirty = (current_fp.join(prev_fp, "campaign_id", "left")
             .filter(F.col("prev_fp").isNull() | (F.col("prev_fp") != F.col("fingerprint")))
             .select("campaign_id"))
    dirty_ents = entitlements.join(dirty, "campaign_id", "left_semi")
    manifest, fresh = build(dirty_ents, hash_name)
    fresh = merkle._checkpoint(fresh)
    prev_roots = previous.select("campaign_id", F.col("root").alias("prev_root"))
    kept = (previous.join(current_fp.select("campaign_id"), "campaign_id", "left_semi")
            .join(fresh.select("campaign_id"), "campaign_id", "left_anti")
            .withColumn("changed", F.lit(False)))
    rebuilt = (fresh.join(prev_roots, "campaign_id", "left")
               .withColumn("changed", F.col("prev_root").isNull() | (F.col("prev_root") != F.col("root")))
               .drop("prev_root"))
    summary = merkle._checkpoint(kept.unionByName(rebuilt))
    write_entries(manifest, out)
    summary.drop("changed").write.mode("overwrite").parquet(f"{out}/summary")
    return summary.select(*SUMMARY_COLUMNS, "changed")


def audit_manifest(manifest: DataFrame, stated_roots: DataFrame, hash_name: str = "keccak256") -> DataFrame:
    """Check a manifest before release, per campaign.

    The root is rebuilt from the manifest's own distinct (index, account, amount) rows; every row's
    proof is folded from its leaf and compared with that root; indices must be unique; the rebuilt
    root must equal the stated one.
    """
    ship_package(manifest.sparkSession)
    entries = manifest.select("campaign_id", "claim_index", "account", "amount", "proof")
    ents = entries.select("campaign_id", "claim_index", "account", "amount")
    rows, tree = merkle.entitlement_tree(ents, hash_name, require_nonempty=False, strict=False)
    roots = tree.roots.select("campaign_id", "root")
    leafed = merkle.with_leaf(entries.withColumn("account", F.lower("account")), hash_name, strict=False)
    proof_bin = F.transform("proof", lambda p: words.unhex32(p))
    folded = (leafed.withColumn("folded", merkle.fold_column(F.col("leaf"), proof_bin, hash_name))
              .join(roots, "campaign_id", "left")
              .withColumn("ok", F.coalesce(F.col("folded") == F.col("root"), F.lit(False))))
    dup = (entries.groupBy("campaign_id", "claim_index").agg(F.count(F.lit(1)).alias("c"))
           .groupBy("campaign_id").agg(F.sum(F.when(F.col("c") > 1, F.col("c")).otherwise(0)).cast("bigint")
                                       .alias("duplicate_indices")))
    per = folded.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum(F.col("ok").cast("int")).cast("bigint").alias("valid_proofs"),
        F.sum("amount").cast("decimal(38,0)").alias("total_amount"))
    stated = stated_roots.select("campaign_id", F.lower("root").alias("stated_root"))
    j = (per.join(dup, "campaign_id").join(roots, "campaign_id", "left").join(stated, "campaign_id", "left"))
    root_hex = words.hex32(F.col("root"))
    passed = ((F.col("valid_proofs") == F.col("n_entries")) & (F.col("duplicate_indices") == 0)
              & F.coalesce(root_hex == F.col("stated_root"), F.lit(False)))
    return j.select("campaign_id", "n_entries", "duplicate_indices", "valid_proofs", "total_amount",
                    root_hex.alias("root"), passed.alias("passed"))
