"""Events and their arguments from transaction receipts, and what follows from their order.

A receipt lists its logs in order, each with an event name and named arguments, all of them text. Copies
of a receipt, rows with the same ``receipt_id``, count once. Event names are compared as they are, letter
case included; if a log names an argument twice, the first entry counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.words import is_address
from rewardledger.operators.running import previous_value, running_sum

REGISTERED, DEREGISTERED = "RegisteredServiceProvider", "DeregisteredServiceProvider"
ORDER = ("block_number", "receipt_id", "log_index")


def receipt_events(receipts: DataFrame, mode: str = "all", name: str | None = None, strict: bool = False) -> DataFrame:
    """``(receipt_id, tx_hash, block_number, log_index, name, args, error)`` of the chosen logs.

    Modes: ``first`` log of each receipt, ``all`` of them, or the first one ``named`` so. A receipt without
    logs, without that event, or with a log that has no event name gives a row with an ``error`` instead;
    with ``strict`` reading such a row fails.
    """
    once = receipts.dropDuplicates(["receipt_id"])
    ids = ["receipt_id", "tx_hash", "block_number"]
    empty = F.coalesce(F.size("logs"), F.lit(0)) <= 0
    if mode == "all":
        rows = once.select(*ids, empty.alias("empty"), F.posexplode_outer("logs").alias("log_index", "log"))
    elif mode == "first":
        rows = once.select(*ids, empty.alias("empty"), F.when(~empty, 0).alias("log_index"), F.get("logs", F.lit(0)).alias("log"))
    elif mode == "named":
        if not name:
            raise ValueError("mode 'named' needs an event name")
        place = F.array_position(F.transform("logs", lambda log: F.coalesce(log["event"] == name, F.lit(False))), F.lit(True))
        index = F.when(place > 0, (place - 1).cast("int"))
        rows = once.select(*ids, empty.alias("empty"), index.alias("log_index"), F.get("logs", index).alias("log"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    missing = F.lit(f"no event named {name}") if mode == "named" else F.lit("missing event name in receipt log")
    error = F.when(F.col("empty"), "invalid receipt: no logs").when(F.col("log.event").isNull(), missing)
    if strict:
        failed = F.raise_error(F.concat(F.lit("receipt "), F.col("receipt_id").cast("string"), F.lit(": "), error))
        error = F.when(error.isNotNull(), failed).cast("string")
    return rows.select(*ids, "log_index", F.col("log.event").alias("name"), F.col("log.args").alias("args"), error.alias("error"))


def argument(name: str) -> Column:
    """The value of a log's first argument of that name, NULL if there is none."""
    return F.get(F.filter("args", lambda a: a["name"] == name), F.lit(0))["value"]


def named_logs(receipts: DataFrame, *names: str) -> DataFrame:
    """``(receipt_id, block_number, log_index, event, args)`` of every log with one of the names."""
    logs = receipts.select("receipt_id", "block_number", F.posexplode("logs").alias("log_index", "log"))
    return (logs.where(F.col("log.event").isin(*names)).select("receipt_id", "block_number", "log_index", "log.*")
            .dropDuplicates(["receipt_id", "log_index"]))


def provider_periods(receipts: DataFrame) -> DataFrame:
    """``(sp_id, owner, period, start_block, end_block, endpoint)``: when each service provider was registered.

    A registration opens a period unless one is open, and a deregistration closes an open one; other events
    change nothing. An event without ``spID`` or ``owner`` doesn't count. The last period may be open, with
    a NULL ``end_block``.
    """
    provider = ["sp_id", "owner"]
    events = (named_logs(receipts, REGISTERED, DEREGISTERED)
              .select(*ORDER, (F.col("event") == REGISTERED).alias("opens"), argument("spID").alias("sp_id"),
                      F.lower(argument("owner")).alias("owner"), argument("endpoint").alias("endpoint"))
              .where("sp_id IS NOT NULL AND owner IS NOT NULL"))
    before = previous_value(events, provider, ORDER, "opens", "was_open")
    # What is left alternates: opening, closing, opening and so on.
    turns = before.where(F.col("opens") != F.coalesce("was_open", F.lit(False))).withColumn("one", F.lit(1).cast("long"))
    numbered = running_sum(turns, provider, ORDER, "one", "turn")
    opening = F.col("opens")
    return (numbered.groupBy(*provider, F.expr("CAST((turn + 1) div 2 AS INT)").alias("period"))
            .agg(F.max(F.when(opening, F.col("block_number"))).alias("start_block"),
                 F.max(F.when(~opening, F.col("block_number"))).alias("end_block"),
                 F.max(F.when(opening, F.col("endpoint"))).alias("endpoint")))


def transfers(receipts: DataFrame) -> DataFrame:
    """``(block_number, receipt_id, log_index, from, to, value, amount)`` of every token transfer.

    ``amount`` is NULL unless the transfer is usable: two well-formed addresses, and a value of digits only
    that is below 10^38.
    """
    rows = named_logs(receipts, "Transfer").select(*ORDER, *(argument(a).alias(a) for a in ("from", "to", "value")))
    digits = F.regexp_replace("value", "^0+(?=[0-9])", "")
    usable = is_address(F.col("from")) & is_address(F.col("to")) & digits.rlike(r"^[0-9]{1,38}\z")
    return rows.withColumn("amount", F.when(usable, digits).cast("decimal(38,0)"))


def balance_history(transfers: DataFrame) -> DataFrame:
    """``(account, block_number, receipt_id, log_index, change, balance)``: one row for each usable transfer
    and account in it. Balances start at 0, so an account that held tokens before may fall below it."""
    amount, sender, receiver = F.col("amount"), F.lower("from"), F.lower("to")
    change = lambda account, by: F.struct(account.alias("account"), by.cast("decimal(38,0)").alias("change"))
    sides = F.when(sender == receiver, F.array(change(receiver, amount - amount))).otherwise(
        F.array(change(receiver, amount), change(sender, -amount)))
    moves = transfers.where(amount.isNotNull()).select(*ORDER, F.explode(sides).alias("side")).select("side.account", *ORDER, "side.change")
    return (running_sum(moves, ["account"], ORDER, "change", "balance")
            .select("account", *ORDER, "change", F.col("balance").cast("decimal(38,0)").alias("balance")))
