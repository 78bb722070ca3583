"""Who listens: how many different users stand behind the plays of a track or of a rewarded user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.operators.activity import live_rows

#: Sketches of 2^14 registers estimate distinct users with a standard error of about 0.8 %.
SKETCH_BITS = 14


def daily_listeners(plays: DataFrame) -> DataFrame:
    """``(day, play_item_id, listeners)``: a mergeable sketch of each track's known listeners on each day.

    These summaries answer for any span of days without the plays. Anonymous plays don't count, and
    repeated or late plays change nothing but their own day.
    """
    known = plays.where("user_id IS NOT NULL").select(F.to_date("created_at").alias("day"), "play_item_id", "user_id")
    return known.groupBy("day", "play_item_id").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("listeners"))


def calendar_spans(days: DataFrame) -> DataFrame:
    """``(first_day, last_day)`` of every calendar month and year that has one of the days."""
    months = F.struct(F.trunc("day", "month").alias("first_day"), F.last_day("day").alias("last_day"))
    years = F.struct(F.trunc("day", "year").alias("first_day"), F.make_date(F.year("day"), F.lit(12), F.lit(31)).alias("last_day"))
    return days.select("day").distinct().select(F.explode(F.array(months, years)).alias("s")).select("s.*").distinct()


def unique_listeners(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """``(first_day, last_day, play_item_id, listeners)``: estimated different listeners in each span, both
    days included. Someone who listens on several days counts once, as does a span listed twice."""
    days = spans.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = summaries.join(days, "day").groupBy("first_day", "last_day", "play_item_id").agg(F.hll_union_agg("listeners").alias("_all"))
    return merged.select("first_day", "last_day", "play_item_id", F.hll_sketch_estimate("_all").cast("double").alias("listeners"))


def listener_concentration(allocation: DataFrame, plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """``(user_id, tokens, streams, anonymous_streams, listeners, top_listener_streams)`` of rewarded users.

    Streams are the plays that the allocation counts: each play once for every live row of its track that
    the user owns. Plays are counted per track and listener before they meet the tracks, so a track with a
    tenth of all plays is one row for each listener.
    """
    paid = allocation.groupBy("user_id").agg(F.sum("tokens").cast("bigint").alias("tokens"))
    owned = (live_rows(tracks).join(paid, F.col("owner_id") == F.col("user_id"), "left_semi")
             .groupBy("track_id", "owner_id").agg(F.count(F.lit(1)).alias("rows")))
    heard = plays.groupBy("play_item_id", F.col("user_id").alias("listener")).agg(F.count("id").alias("plays"))
    by_listener = (heard.join(owned, F.col("play_item_id") == F.col("track_id"))
                   .groupBy(F.col("owner_id").alias("user_id"), "listener").agg(F.sum(F.col("plays") * F.col("rows")).alias("n")))
    known = F.col("listener").isNotNull()
    figures = by_listener.groupBy("user_id").agg(
        F.sum("n").alias("streams"), F.sum(F.when(~known, F.col("n"))).alias("anonymous_streams"),
        F.count("listener").alias("listeners"), F.max(F.when(known, F.col("n"))).alias("top_listener_streams"))
    names = ("streams", "anonymous_streams", "listeners", "top_listener_streams")
    return paid.join(figures, "user_id", "left").select("user_id", "tokens", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names))
