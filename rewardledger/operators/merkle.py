"""Sorted-pair Merkle trees over entitlement lists, built as distributed Spark jobs.

Tree rules: leaves are the distinct hashes of ``(index, account, amount)`` sorted as unsigned
bytes; each level pairs positions ``2j`` and ``2j+1`` and hashes the smaller then the larger
32 bytes; an unpaired last node moves up unchanged; the single top node is the root. A proof lists,
from the leaf upward, the sibling of the current node at every level where one exists.

Distribution:

* **Positions** come from a bucketed rank: leaves are bucketed by their first two bytes (uniform
  for hashes), bucket counts are prefix-summed per campaign (at most 65,536 rows per campaign) and
  a ``row_number`` inside each bucket finishes the rank. No step sees a whole campaign at once.
* **Levels** are built in *tiers*: aligned blocks of ``2^k`` positions are grouped and each
  block's subtree (``k`` levels) is built in one task by a vectorised kernel; the block roots feed
  the next tier. A tier is one shuffle, so a tree of ``2^(k*t)`` leaves needs ``t`` shuffles
  instead of one per level, and no group ever exceeds ``2^k`` rows however large a campaign is.
* **Proofs** are the in-block sibling path of a node followed by the full proof of its block root,
  attached by a join on the block id whose fan-in is at most ``2^k``.

Each tier's output is checkpointed to the session's checkpoint folder, which cuts lineage and
keeps the hashing from being recomputed by the several consumers of a tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardledger.functions import arrowbin, keccak, words
from rewardledger.session import materialize, ship_package, shuffle_partitions

DEFAULT_BLOCK_BITS = 14
BUCKET_BYTES = 2


class EmptyTreeError(ValueError):
    """A tree was requested over no leaves."""


def entitlement_rows(entitlements: DataFrame) -> DataFrame:
    """Distinct entitlement rows with the account in lower case."""
    return (entitlements.select("campaign_id", "claim_index", F.lower("account").alias("account"), "amount")
            .distinct())


def with_leaf(rows: DataFrame, hash_name: str = "keccak256", index_col: str = "claim_index",
              account_col: str = "account", amount_col: str = "amount", strict: bool = True) -> DataFrame:
    """Add ``leaf``: the hash of the 84 packed bytes of (index, account, amount).

    In strict mode a row that cannot be packed (malformed account, negative index, amount out of
    range) fails the job; otherwise its leaf is NULL.
    """
    ship_package(rows.sparkSession)
    idx, acct, amt = F.col(index_col), F.col(account_col), F.col(amount_col)
    ok = (idx.isNotNull() & (idx >= 0) & words.is_address(acct) & words.valid_amount(amt))
    leaf = words.hash_bytes(words.leaf_preimage(idx, acct, amt), hash_name)
    if strict:
        bad = F.raise_error(F.concat(F.lit("cannot pack entitlement at index "), idx.cast("string")))
        return rows.withColumn("leaf", F.when(ok, leaf).otherwise(bad.cast("binary")))
    return rows.withColumn("leaf", F.when(ok, leaf))


def _checkpoint(df: DataFrame, purpose: str = "merkle-stage") -> DataFrame:
    return materialize(df, purpose)


def sorted_leaves(leaves: DataFrame) -> DataFrame:
    """Distinct leaves per campaign with their 0-based position in unsigned byte order, plus the
    campaign's leaf count ``n`` and tree height ``top``.

    Columns: campaign_id, pos, leaf, n, top.
    """
    distinct = leaves.select("campaign_id", "leaf").distinct().withColumn(
        "bucket", F.conv(F.hex(F.substring("leaf", 1, BUCKET_BYTES)), 16, 10).cast("int"))
    counts = distinct.groupBy("campaign_id", "bucket").agg(F.count(F.lit(1)).alias("cnt"))
    per_campaign = Window.partitionBy("campaign_id")
    before = per_campaign.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "campaign_id", "bucket",
        F.coalesce(F.sum("cnt").over(before), F.lit(0)).cast("bigint").alias("offset"),
        F.sum("cnt").over(per_campaign).cast("bigint").alias("n"))
    in_bucket = Window.partitionBy("campaign_id", "bucket").orderBy("leaf")
    ranked = (distinct.join(offsets, ["campaign_id", "bucket"])
              .withColumn("pos", F.col("offset") + F.row_number().over(in_bucket) - 1))
    height = F.when(F.col("n") <= 1, F.lit(0)).otherwise(F.length(F.bin(F.col("n") - 1))).cast("int")
    return ranked.select("campaign_id", "pos", "leaf", "n", height.alias("top"))


TIER_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()), T.StructField("level", T.IntegerType()),
    T.StructField("pos", T.LongType()), T.StructField("node", T.BinaryType()),
    T.StructField("path", T.ArrayType(T.BinaryType())), T.StructField("n", T.LongType()),
    T.StructField("top", T.IntegerType()), T.StructField("is_input", T.BooleanType()),
])


def build_block(table: pa.Table, base: int, k: int, hash_name: str, roots_only: bool = False) -> pa.Table:
    """Build the subtree of one aligned block of ``2^k`` positions at level ``base``.

    Emits the block's nodes at levels ``base+1 .. min(base+k, top)`` (``is_input`` false) and every
    input node again with its sibling path inside the block (``is_input`` true). All hashing and
    path assembly is vectorised over the block's byte matrix. With ``roots_only`` the block's top node is
    the only row, without a path.
    """
    pos = table.column("pos").to_numpy()
    order = np.argsort(pos, kind="stable")
    pos = pos[order]
    raw, offsets, _, _ = arrowbin.binary_parts(table.column("node"))
    cur = arrowbin.gather(raw, offsets[:-1], 32)[order]
    cid = int(table.column("campaign_id")[0].as_py())
    n = int(table.column("n")[0].as_py())
    top = int(table.column("top")[0].as_py())
    last = min(base + k, top)
    r0 = len(pos)
    rel = np.arange(r0)
    sibs, masks, out_level, out_pos, out_node = [], [], [], [], []
    cur_start = int(pos[0])
    for j in range(base, last):
        r = cur.shape[0]
        if not roots_only:
            sib = (rel >> (j - base)) ^ 1
            exists = sib < r
            sibs.append(cur[np.minimum(sib, r - 1)])
            masks.append(exists)
        pairs = r // 2
        hashed = keccak.hash_pairs_sorted(cur[0:2 * pairs:2], cur[1:2 * pairs:2], hash_name)
        cur = np.concatenate([hashed, cur[2 * pairs:]]) if r % 2 else hashed
        cur_start >>= 1
        if roots_only:
            continue
        out_level.append(np.full(cur.shape[0], j + 1, dtype=np.int32))
        out_pos.append(cur_start + np.arange(cur.shape[0], dtype=np.int64))
        out_node.append(cur)
    if roots_only:
        return pa.table({
            "campaign_id": pa.array([cid], pa.int64()), "level": pa.array([last], pa.int32()), "pos": pa.array([cur_start], pa.int64()),
            "node": arrowbin.matrix_to_binary(cur), "path": pa.array([[]], pa.list_(pa.binary())), "n": pa.array([n], pa.int64()),
            "top": pa.array([top], pa.int32()), "is_input": pa.array([False])})
    if sibs:
        mask = np.stack(masks, axis=1)
        values = np.stack(sibs, axis=1)[mask]
        counts = mask.sum(axis=1)
    else:
        values, counts = np.zeros((0, 32), dtype=np.uint8), np.zeros(r0, dtype=np.int64)
    m = int(sum(len(x) for x in out_pos))
    produced_nodes = np.concatenate(out_node) if out_node else np.zeros((0, 32), dtype=np.uint8)
    all_nodes = np.concatenate([produced_nodes, arrowbin.gather(raw, offsets[:-1], 32)[order]])
    path = arrowbin.list_of_binary(np.concatenate([np.zeros(m, dtype=np.int64), counts]), values)
    return pa.table({
        "campaign_id": pa.array(np.full(m + r0, cid, dtype=np.int64)),
        "level": pa.array(np.concatenate(out_level + [np.full(r0, base, dtype=np.int32)]).astype(np.int32)),
        "pos": pa.array(np.concatenate(out_pos + [pos.astype(np.int64)])),
        "node": arrowbin.matrix_to_binary(all_nodes),
        "path": path,
        "n": pa.array(np.full(m + r0, n, dtype=np.int64)),
        "top": pa.array(np.full(m + r0, top, dtype=np.int32)),
        "is_input": pa.array(np.concatenate([np.zeros(m, dtype=bool), np.ones(r0, dtype=bool)])),
    })


def _block_builder(base: int, k: int, hash_name: str, roots_only: bool = False):
    def build(table: pa.Table) -> pa.Table:
        return build_block(table, base, k, hash_name, roots_only)
    return build


@dataclass
class MerkleTree:
    """A built forest of per-campaign trees.

    ``leaves``: campaign_id, pos, leaf, n, top. ``layers``: campaign_id, level, pos, node (binary).
    ``proofs``: campaign_id, pos, proof (array<binary>) for every leaf position.
    ``roots``: campaign_id, root (binary), n_leaves, depth.
    """

    leaves: DataFrame
    layers: DataFrame
    proofs: DataFrame
    roots: DataFrame


def _build_tiers(leaves: DataFrame, hash_name: str, k: int, require_nonempty: bool,
                 roots_only: bool = False) -> list[tuple[int, DataFrame]]:
    """``(base level, staged rows)`` of every tier.

    The first tier reads the bucketed ranks directly; every tier's output is written once as a
    stage. After each tier one small query over that stage decides whether any campaign needs
    another tier, so no pass over the leaves is spent on planning.
    """
    if k < 1:
        raise ValueError("block_bits must be at least 1")
    ship_package(leaves.sparkSession)
    current = sorted_leaves(leaves).select("campaign_id", F.lit(0).alias("level"), "pos",
                                           F.col("leaf").alias("node"), "n", "top")
    tiers: list[tuple[int, DataFrame]] = []
    base = 0
    while True:
        parts = shuffle_partitions(leaves.sparkSession)
        blocks = current.withColumn("block", F.shiftright("pos", k)).repartition(parts, "campaign_id", "block")
        tier = blocks.groupBy("campaign_id", "block").applyInArrow(_block_builder(base, k, hash_name, roots_only), TIER_SCHEMA)
        tier = _checkpoint(tier, "merkle-tier")
        tiers.append((base, tier))
        base += k
        going_on = tier.filter(~F.col("is_input") & (F.col("level") == F.lit(base)) & (F.col("top") > F.lit(base)))
        if len(tiers) == 1 and require_nonempty and tier.isEmpty():
            raise EmptyTreeError("empty tree")
        if going_on.isEmpty():
            return tiers
        current = going_on.select("campaign_id", "level", "pos", "node", "n", "top")


def _roots(nodes: DataFrame) -> DataFrame:
    return (nodes.filter((F.col("level") == F.col("top")) & (F.col("pos") == 0))
            .select("campaign_id", F.col("node").alias("root"), F.col("n").alias("n_leaves"), F.col("top").alias("depth")))


def build_tree(leaves: DataFrame, hash_name: str = "keccak256", block_bits: int = DEFAULT_BLOCK_BITS,
               require_nonempty: bool = True) -> MerkleTree:
    """Build every campaign's tree from rows carrying ``campaign_id`` and ``leaf``."""
    k = block_bits
    tiers = _build_tiers(leaves, hash_name, k, require_nonempty)

    first = tiers[0][1]
    ordered = first.filter(F.col("is_input")).select(
        "campaign_id", "pos", F.col("node").alias("leaf"), "n", "top")
    layers = first.filter(F.col("is_input")).select("campaign_id", "level", "pos", "node", "n", "top")
    for _, tier in tiers:
        layers = layers.unionByName(
            tier.filter(~F.col("is_input")).select("campaign_id", "level", "pos", "node", "n", "top"))

    # Full proofs, top tier first: a node's proof is its in-block path followed by the proof of
    # its block root one tier up (a join whose fan-in per key is at most 2^k).
    full = None
    for b, tier in reversed(tiers):
        part = tier.filter(F.col("is_input")).select("campaign_id", "pos", "path")
        if full is None:
            full = part.withColumnRenamed("path", "proof")
            continue
        up = full.select(F.col("campaign_id").alias("u_campaign"), F.col("pos").alias("u_pos"),
                         F.col("proof").alias("u_proof"))
        joined = part.join(up, (part.campaign_id == up.u_campaign)
                           & (F.shiftright(part.pos, k) == up.u_pos), "left")
        full = joined.select("campaign_id", "pos",
                             F.concat("path", F.coalesce("u_proof", F.array().cast("array<binary>"))).alias("proof"))
    return MerkleTree(ordered, layers.select("campaign_id", "level", "pos", "node"), full, _roots(layers))


def fold_arrays(leaf: pa.Array, proof: pa.Array, hash_name: str = "keccak256") -> pa.Array:
    """The root each proof leads to from its leaf (sorted-pair hashing), vectorised one proof step
    at a time over the whole batch. NULL where the leaf or any proof entry is not 32 bytes."""
    proof = proof.combine_chunks() if isinstance(proof, pa.ChunkedArray) else proof
    ldata, loff, llen, lvalid = arrowbin.binary_parts(leaf)
    n = len(lvalid)
    list_off = np.frombuffer(proof.buffers()[1], dtype=np.int32)[proof.offset: proof.offset + n + 1]
    pvalid = ~np.asarray(proof.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    vdata, voff, vlen, vvalid = arrowbin.binary_parts(proof.values)
    bad_entry = ((vlen != 32) | ~vvalid).astype(np.int64)
    bad_cum = np.concatenate([[0], np.cumsum(bad_entry)])
    bad_rows = bad_cum[list_off[1:]] - bad_cum[list_off[:-1]]
    ok = lvalid & pvalid & (llen == 32) & (bad_rows == 0)
    cur = np.zeros((n, 32), dtype=np.uint8)
    rows_ok = np.nonzero(ok)[0]
    cur[rows_ok] = arrowbin.gather(ldata, loff[rows_ok], 32)
    lengths = np.diff(list_off)
    steps = int(lengths[ok].max()) if len(rows_ok) else 0
    for step in range(steps):
        rows = np.nonzero(ok & (lengths > step))[0]
        sib = arrowbin.gather(vdata, voff[list_off[rows] + step], 32)
        cur[rows] = keccak.hash_pairs_sorted(cur[rows], sib, hash_name)
    return arrowbin.matrix_to_binary(cur, ok)


@F.arrow_udf(T.BinaryType())
def fold_keccak(leaf: pa.Array, proof: pa.Array) -> pa.Array:
    """The root a Keccak-256 proof leads to from its leaf."""
    return fold_arrays(leaf, proof, "keccak256")


@F.arrow_udf(T.BinaryType())
def fold_sha256(leaf: pa.Array, proof: pa.Array) -> pa.Array:
    return fold_arrays(leaf, proof, "sha256")


def fold_column(leaf, proof, hash_name: str = "keccak256"):
    return (fold_keccak if hash_name == "keccak256" else fold_sha256)(leaf, proof)


def _leaf_rows(entitlements: DataFrame, hash_name: str, strict: bool = True) -> DataFrame:
    # Hashing is CPU-bound Python work on few bytes: spread it explicitly (adaptive execution would
    # coalesce it by size into few tasks) and stage the result once for its several consumers.
    parts = shuffle_partitions(entitlements.sparkSession)
    rows = with_leaf(entitlement_rows(entitlements).repartition(parts), hash_name, strict=strict)
    return _checkpoint(rows if strict else rows.filter(F.col("leaf").isNotNull()), "merkle-leaves")


def entitlement_tree(entitlements: DataFrame, hash_name: str = "keccak256",
                     block_bits: int = DEFAULT_BLOCK_BITS, require_nonempty: bool = True, strict: bool = True):
    """(leaf rows, tree) for an entitlements table; leaf rows are checkpointed once. Without
    ``strict``, rows that cannot be packed are left out of the tree instead of failing the job."""
    rows = _leaf_rows(entitlements, hash_name, strict)
    return rows, build_tree(rows, hash_name, block_bits, require_nonempty)


def entitlement_roots(entitlements: DataFrame, hash_name: str = "keccak256", block_bits: int = DEFAULT_BLOCK_BITS,
                      require_nonempty: bool = True) -> DataFrame:
    """``(campaign_id, root, n_leaves, depth)`` alone: no layers or proofs are written, only one node per
    block of leaves."""
    tiers = _build_tiers(_leaf_rows(entitlements, hash_name), hash_name, block_bits, require_nonempty, roots_only=True)
    return _roots(reduce(DataFrame.unionByName, [tier for _, tier in tiers]))


def proofs_per_entry(rows: DataFrame, tree: MerkleTree) -> DataFrame:
    """Every entitlement row with its leaf position and proof."""
    pos = tree.leaves.select("campaign_id", "leaf", "pos")
    return (rows.join(pos, ["campaign_id", "leaf"]).join(tree.proofs, ["campaign_id", "pos"]))
