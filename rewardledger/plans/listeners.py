"""Jobs that show how many listeners stand behind plays and rewards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rewardledger.operators import listeners as ops
from rewardledger.plans.allocation import allocation
from rewardledger.session import materialize
from rewardledger.sources.tables import load_activity, read_table


def unique_listeners(spark: SparkSession, root: str, spans: list[tuple[date, date]] | None = None) -> DataFrame:
    """Different listeners of each track in each span of days, by default every calendar month and year
    with plays. The daily summaries are stored first, and only they are read for the spans."""
    summaries = materialize(ops.daily_listeners(read_table(spark, root, "plays")), "daily-listeners")
    chosen = ops.calendar_spans(summaries) if spans is None else spark.createDataFrame(spans, "first_day date, last_day date")
    return ops.unique_listeners(summaries, chosen)


def listener_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How few listeners stand behind each rewarded user's streams, to find bought plays before paying."""
    t = load_activity(spark, root)
    return ops.listener_concentration(materialize(allocation(spark, root).select("user_id", "tokens"), "paid-users"), t.plays, t.tracks)
