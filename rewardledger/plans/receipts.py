"""Jobs over the receipts of token and service provider transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardledger.operators import receipts as ops
from rewardledger.session import materialize, work_dir
from rewardledger.sources.tables import read_table


def receipt_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event of every receipt, and an error row for each log or receipt without one."""
    return ops.receipt_events(read_table(spark, root, "receipts"))


def provider_uptime(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each service provider was registered."""
    return ops.provider_periods(read_table(spark, root, "receipts"))


def transfer_balance_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every token holder's balance after each transfer. Transfers that can't be used, for a malformed
    address or value, are written to ``<out>/unusable_transfers`` with their arguments as they were."""
    found = materialize(ops.transfers(read_table(spark, root, "receipts")), "transfers")
    out = out or work_dir(spark, "transfer-balances")
    found.where("amount IS NULL").drop("amount").write.parquet(f"{out}/unusable_transfers")
    return ops.balance_history(found)
