"""Claim audit and campaign balances kept current while distributor transactions stream in.

Transactions arrive in file order, not block order, and with repeats. Every micro-batch:

1. decodes its calls, verifies each claim's proof once, and stores them; malformed call data goes to a
   quarantine table with its raw input;
2. settles anew the claim indices that the batch can change, from all their calls so far: those it claims,
   since a late-arriving earlier claim can replace a later winner, and those with claims after a sweep
   that it brings;
3. stores the outcomes of these indices, and the balances of their campaigns, which replace earlier ones.
   What the other indices were paid is known from the balances before the batch.

Each batch has its own folder in every table (see ``batches``), so a batch that runs again changes nothing,
and a restart resumes from the stream's checkpoint without loss or double payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.functions.calldata import decode_calls, quarantine
from rewardledger.operators import claims, merkle
from rewardledger.schemas import CLAIM_TXS
from rewardledger.session import materialize
from rewardledger.streaming.batches import latest, prepare, read_batches, write_batch

CALL = "tx_hash string, campaign_id bigint, block_number bigint, tx_index int, "
ENTRY = "kind string, claim_index bigint, account string, amount decimal(38,0), "
TABLES = {
    "calls": CALL + ENTRY + "withdraw_block bigint, withdraw_address string, funding decimal(38,0), known boolean, proof_valid boolean",
    "quarantine": CALL + "sender string, input string",
    "outcomes": CALL + ENTRY + "outcome string, moved decimal(38,0)",
    "balances": ("campaign_id bigint, funding decimal(38,0), entitled_total decimal(38,0), accepted_claims bigint, paid_total decimal(38,0), "
                 "swept_total decimal(38,0), remaining decimal(38,0), unclaimed_total decimal(38,0)"),
}
INDEX = ["campaign_id", "claim_index"]


def changed_indices(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """The claim indices whose outcomes new calls can change. A sweep changes nothing that came before it."""
    swept = (earlier.where("kind = 'claim'").join(claims.first_sweeps(new), F.col("campaign_id") == F.col("s_campaign"))
             .where(claims.seq() > F.col("sweep_seq")))
    return new.where("kind = 'claim'").select(*INDEX).union(swept.select(*INDEX)).distinct()


def sum_payments(parts: DataFrame) -> DataFrame:
    return parts.groupBy("campaign_id").agg(F.sum("accepted_claims").alias("accepted_claims"),
                                            F.sum("paid_total").cast("decimal(38,0)").alias("paid_total"))


class ClaimAuditStream:
    """foreachBatch handler holding the static inputs: campaigns, entitlements and their roots."""

    def __init__(self, spark: SparkSession, campaigns: DataFrame, entitlements: DataFrame, out: str,
                 hash_name: str = "keccak256"):
        self.spark, self.campaigns, self.out, self.hash_name = spark, campaigns, out, hash_name
        self.roots = merkle._checkpoint(merkle.entitlement_roots(entitlements, hash_name, require_nonempty=False), "stream-roots")
        self.entitled = materialize(claims.entitled_totals(entitlements), "stream-entitled")
        for name, schema in TABLES.items():
            prepare(spark, f"{out}/{name}", schema)

    def read(self, name: str) -> DataFrame:
        return read_batches(self.spark, f"{self.out}/{name}", TABLES[name])

    def store(self, name: str, rows: DataFrame, batch_id: int) -> None:
        columns = self.spark.createDataFrame([], TABLES[name]).columns
        write_batch(rows.select(*columns), f"{self.out}/{name}", batch_id)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_calls(batch, keep_input=True).persist()
        self.store("quarantine", quarantine(decoded), batch_id)
        self.store("calls", claims.verified_calls(decoded.drop("input"), self.campaigns, self.roots, self.hash_name), batch_id)
        decoded.unpersist()
        new = self.read("calls").where(F.col("batch") == batch_id)
        earlier = self.read("calls").where(F.col("batch") < batch_id)
        touched = new.select("campaign_id").distinct()
        indices = changed_indices(earlier, new).persist()
        elsewhere = self.paid_elsewhere(touched, indices, batch_id).persist()
        calls = (new.union(earlier.where("kind = 'claim'").join(indices, INDEX, "left_semi").select(new.columns))
                 .union(earlier.where("kind = 'withdraw'").join(touched, "campaign_id", "left_semi").select(new.columns))
                 .drop("batch").dropDuplicates(["tx_hash"]))
        # A sweep may still be missing that turns away claims beyond the funding, so that is tested on reading.
        self.store("outcomes", claims.settle(calls, strict_funding=False, paid_elsewhere=elsewhere), batch_id)
        current = self.read("outcomes").where(F.col("batch") == batch_id)
        paid = sum_payments(elsewhere.union(claims.paid_totals(claims.claimed_events(current))))
        swept = claims.swept_totals(claims.withdraw_outcomes(current, self.campaigns))
        self.store("balances", claims.campaign_balances(self.campaigns.join(touched, "campaign_id", "left_semi"),
                                                        self.entitled, paid, swept), batch_id)
        elsewhere.unpersist()
        indices.unpersist()

    def paid_elsewhere(self, touched: DataFrame, indices: DataFrame, batch_id: int) -> DataFrame:
        """Accepted claims and their sum, before this batch, in the touched campaigns but for the given indices."""
        balances = self.read("balances").where(F.col("batch") < batch_id).join(touched, "campaign_id", "left_semi")
        outcomes = self.read("outcomes").where((F.col("batch") < batch_id) & (F.col("kind") == "claim")).join(indices, INDEX, "left_semi")
        replaced = claims.paid_totals(claims.claimed_events(latest(outcomes, "tx_hash")))
        return sum_payments(latest(balances, "campaign_id").select("campaign_id", "accepted_claims", "paid_total")
                            .union(replaced.select("campaign_id", -F.col("accepted_claims"), -F.col("paid_total"))))

    def outcome_table(self) -> DataFrame:
        """The outcome of every call so far. Reading it fails if a campaign paid more than its funding."""
        rows = latest(self.read("outcomes"), "tx_hash").select(*claims.AUDIT_COLUMNS)
        return claims.require_funding(rows, self.campaigns)

    def balance_table(self) -> DataFrame:
        """Per-campaign balances: the newest ones, or the full funding of a campaign without calls."""
        written = latest(self.read("balances"), "campaign_id")
        untouched = self.campaigns.join(written, "campaign_id", "left_anti")
        none = written.limit(0)
        return written.unionByName(claims.campaign_balances(
            untouched, self.entitled, none.select("campaign_id", "accepted_claims", "paid_total"), none.select("campaign_id", "swept_total")))


def claim_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Distributor transactions read as a file stream."""
    reader = spark.readStream.schema(CLAIM_TXS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_claim_audit_stream(spark: SparkSession, source_dir: str, campaigns: DataFrame, entitlements: DataFrame,
                           out: str, checkpoint: str, file_glob: str = "*.parquet",
                           max_files_per_trigger: int | None = None) -> ClaimAuditStream:
    """Consume everything available now (in one or more micro-batches) and stop."""
    job = ClaimAuditStream(spark, campaigns, entitlements, out)
    query = (claim_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream
             .foreachBatch(job.handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job
