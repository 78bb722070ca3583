"""Signs of self-made rewards: users tied together by wallets, and activity on one's own content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.functions import words
from rewardledger.operators.activity import COLLECTION_TYPES
from rewardledger.operators.components import connected_components
from rewardledger.sources.tables import ActivityTables


def linked_users(users: DataFrame) -> DataFrame:
    """``(user_id, group_id, group_users, group_wallets)`` of users that share a wallet with another,
    directly or through a chain of users.

    Every profile version counts. Only well-formed wallets link users, whatever their letter case. A
    wallet links its users through the smallest of them, so one that very many share costs one edge each.
    """
    owned = (users.where(F.col("user_id").isNotNull() & words.is_address(F.col("wallet")))
             .select("user_id", F.lower("wallet").alias("wallet")).distinct())
    hubs = owned.groupBy("wallet").agg(F.min("user_id").alias("hub"))
    found = connected_components(owned.join(hubs, "wallet").where("user_id <> hub").select("user_id", "hub"), "user_id", "hub")
    member = found.union(found.select("root", "root").distinct()).toDF("user_id", "group_id")
    sizes = member.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_users"))
    wallets = (hubs.join(member, F.col("hub") == F.col("user_id"))
               .groupBy("group_id").agg(F.count(F.lit(1)).alias("group_wallets")))
    return member.join(sizes, "group_id").join(wallets, "group_id").select("user_id", "group_id", "group_users", "group_wallets")


def linked_payouts(users: DataFrame, allocation: DataFrame) -> DataFrame:
    """Linked users with ``group_tokens``, what the allocation pays their group."""
    linked = linked_users(users)
    paid = (allocation.select("user_id", "tokens").join(linked.select("user_id", "group_id"), "user_id")
            .groupBy("group_id").agg(F.sum("tokens").cast("bigint").alias("group_tokens")))
    return linked.join(paid, "group_id", "left").select(
        "user_id", "group_id", "group_users", "group_wallets", F.coalesce("group_tokens", F.lit(0).cast("bigint")).alias("group_tokens"))


def without_self_activity(t: ActivityTables) -> ActivityTables:
    """The tables without follows of oneself and plays, saves and reposts of one's own items.

    Whoever any version of a track or playlist names as its owner counts as one. Rows with a NULL user
    or item stay, as do saves and reposts of unknown types.
    """
    own_tracks = t.tracks.select(F.lit("track").alias("own_kind"), F.col("track_id").alias("own_item"), F.col("owner_id").alias("own_user"))
    own_lists = t.playlists.select(F.lit("list").alias("own_kind"), F.col("playlist_id").alias("own_item"),
                                   F.col("playlist_owner_id").alias("own_user"))
    owners = own_tracks.union(own_lists).distinct()

    def foreign(rows: DataFrame, item: str, kind) -> DataFrame:
        return rows.join(owners, (kind == F.col("own_kind")) & (F.col(item) == F.col("own_item"))
                         & (F.col("user_id") == F.col("own_user")), "left_anti")

    def item_kind(column: str):
        return F.when(F.col(column) == "track", "track").when(F.col(column).isin(*COLLECTION_TYPES), "list")

    return t.replace(
        follows=t.follows.where(~F.coalesce(F.col("follower_user_id") == F.col("followee_user_id"), F.lit(False))),
        plays=foreign(t.plays, "play_item_id", F.lit("track")),
        saves=foreign(t.saves, "save_item_id", item_kind("save_type")),
        reposts=foreign(t.reposts, "repost_item_id", item_kind("repost_type")))


def compare_tokens(full: DataFrame, reduced: DataFrame) -> DataFrame:
    """Each user's tokens in two allocations, 0 where one has no row for the user."""
    none = F.lit(0).cast("bigint")
    both = (full.select("user_id", F.col("tokens").alias("a"), none.alias("b"))
            .union(reduced.select("user_id", none, "tokens")))
    return both.groupBy("user_id").agg(F.sum("a").cast("bigint").alias("tokens"), F.sum("b").cast("bigint").alias("tokens_without_self"))
