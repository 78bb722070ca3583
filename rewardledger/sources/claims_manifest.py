"""One claim list with its Merkle root and proofs, published as a JSON object.

The object is written as ordered text parts, one claim per line. Joined in the order of their names
they are one JSON document: root, number of claims, total amount, and the claims by index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.functions import words
from rewardledger.operators import merkle
from rewardledger.session import materialize
from rewardledger.sources.earnings_json import write_json_array

COLUMNS = ("claim_index", "account", "amount", "proof", "root")
CLAIM = "index bigint, account string, amount string, proof array<string>"


class ReleaseCheckError(ValueError):
    """A claim list failed its checks and was not published."""


def commit_claims(claims: DataFrame, hash_name: str = "keccak256", require_nonempty: bool = True) -> DataFrame:
    """``claim_index, account, amount`` rows with their proofs and the common root, staged once."""
    rows, tree = merkle.entitlement_tree(claims.withColumn("campaign_id", F.lit(0).cast("bigint")), hash_name,
                                         require_nonempty=require_nonempty)
    root = tree.roots.select(words.hex32(F.col("root"))).scalar()
    committed = merkle.proofs_per_entry(rows, tree).select(
        "claim_index", "account", "amount", F.transform("proof", lambda p: words.hex32(p)).alias("proof"), root.alias("root"))
    return materialize(committed, "committed-claims")


def check_claims(committed: DataFrame, most: int | None = None, hash_name: str = "keccak256") -> dict:
    """Verify every proof, the numbering and the total of a committed list, which must not be empty.

    Returns its ``root``, number of ``claims`` and ``total``; raises ``ReleaseCheckError`` otherwise.
    """
    leafed = merkle.with_leaf(committed, hash_name, strict=False)
    folded = merkle.fold_column(F.col("leaf"), F.transform("proof", lambda p: words.unhex32(p)), hash_name)
    found = leafed.withColumn("ok", F.coalesce(words.hex32(folded) == F.col("root"), F.lit(False))).agg(
        F.count(F.lit(1)).alias("claims"), F.count_distinct("claim_index").alias("indices"), F.min("claim_index").alias("first"),
        F.max("claim_index").alias("last"), F.count_if("ok").alias("proven"), F.sum("amount").alias("total"),
        F.min("root").alias("root"), F.max("root").alias("other_root")).first()
    n = found["claims"]
    if not n or found["proven"] != n or found["root"] != found["other_root"]:
        raise ReleaseCheckError(f"{n} claims, of which {found['proven']} have a valid proof")
    if (found["indices"], found["first"], found["last"]) != (n, 0, n - 1):
        raise ReleaseCheckError(f"the {n} claims are not numbered from 0 to {n - 1}")
    if most is not None and found["total"] > most:
        raise ReleaseCheckError(f"the claims add up to {found['total']}, more than {most}")
    return {"root": found["root"], "claims": n, "total": str(int(found["total"]))}


def write_claims(committed: DataFrame, summary: dict, path: str) -> None:
    claim = F.to_json(F.struct(F.col("claim_index").alias("index"), "account", F.col("amount").cast("string").alias("amount"), "proof"))
    head = f'{{"root":"{summary["root"]}","claims":{summary["claims"]},"total":"{summary["total"]}","entries":['
    write_json_array(committed.select(F.col("claim_index").alias("position"), claim.alias("element")), path, opening=head, closing="]}")


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a published list, as ``commit_claims`` gave them."""
    lines = spark.read.text(path)
    root = (lines.where(F.col("value").startswith('{"root":'))
            .agg(F.max(F.get_json_object(F.concat("value", F.lit("]}")), "$.root"))).scalar())
    claim = F.from_json(F.regexp_replace("value", "^,", ""), CLAIM)
    return (lines.where(F.ltrim("value", F.lit(",")).startswith('{"index":')).select(claim.alias("c"))
            .select(F.col("c.index").alias("claim_index"), "c.account", F.col("c.amount").cast("decimal(38,0)").alias("amount"),
                    "c.proof", root.alias("root")))
