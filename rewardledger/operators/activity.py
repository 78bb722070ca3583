"""Live-row filters and per-user activity counts.

Versioned tables mark the current version with ``is_current`` and removals with ``is_delete``;
a row is *live* when it is current and not deleted, and a NULL flag makes it not live. Every
count is ``count(column)`` over live rows: repeats, self-follows and self-saves all count.

Each metric is aggregated *before* it meets another table, so hot keys (a track with a tenth of
all plays, a user followed by everyone) collapse in the map-side partial aggregate and never fan
out through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.sources.tables import ActivityTables

COLLECTION_TYPES = ("playlist", "album")
PROFILE_COLUMNS = ("handle", "is_creator", "is_verified", "wallet", "blocknumber", "created_at", "updated_at")


def is_live() -> Column:
    return (F.col("is_current") == F.lit(True)) & (F.col("is_delete") == F.lit(False))


def live_rows(df: DataFrame) -> DataFrame:
    """Current, undeleted rows; NULL flags fail the test."""
    return df.filter(is_live())


def current_users(users: DataFrame) -> DataFrame:
    """Current profile rows with the columns the allocation carries; ``is_delete`` is not read."""
    return users.filter(F.col("is_current") == F.lit(True)).select("user_id", *PROFILE_COLUMNS)


def live_follows(follows: DataFrame) -> DataFrame:
    return live_rows(follows).select("follower_user_id", "followee_user_id", "blocknumber", "created_at")


def collection_saves(saves: DataFrame) -> DataFrame:
    """Live saves typed exactly ``playlist`` or ``album``."""
    return (live_rows(saves).filter(F.col("save_type").isin(*COLLECTION_TYPES))
            .select("user_id", "save_item_id", "save_type", "blocknumber", "created_at"))


def follower_counts(follows: DataFrame) -> DataFrame:
    return (live_rows(follows).groupBy("followee_user_id")
            .agg(F.count("follower_user_id").alias("num_followers")))


def repost_counts(reposts: DataFrame) -> DataFrame:
    return (live_rows(reposts).groupBy("user_id")
            .agg(F.count("repost_item_id").alias("num_reposts_by_user")))


def save_counts(saves: DataFrame) -> DataFrame:
    return live_rows(saves).groupBy("user_id").agg(F.count("save_item_id").alias("num_saves_by_user"))


def _saves_per_collection(saves: DataFrame) -> DataFrame:
    # Aggregate saves per item first: a heavily saved playlist becomes one row before the join.
    return (collection_saves(saves).groupBy("save_item_id")
            .agg(F.count("user_id").alias("n_saves")))


def playlist_save_pairs_per_owner(playlists: DataFrame, saves: DataFrame) -> DataFrame:
    """(owner, saves) for every live playlist row that received at least one live collection save.

    The pairing is an inner join of live playlist rows with live saves on the item id; two live
    rows of one playlist each pair with all its saves.
    """
    per_item = _saves_per_collection(saves)
    return (live_rows(playlists).select("playlist_id", "playlist_owner_id")
            .join(per_item, F.col("playlist_id") == F.col("save_item_id"), "inner")
            .select("playlist_owner_id", "n_saves"))


def playlist_saves_received(playlists: DataFrame, saves: DataFrame) -> DataFrame:
    return (playlist_save_pairs_per_owner(playlists, saves).groupBy("playlist_owner_id")
            .agg(F.sum("n_saves").cast("bigint").alias("num_saves")))


def _plays_per_item(plays: DataFrame) -> DataFrame:
    return plays.groupBy("play_item_id").agg(F.count("id").alias("track_play_count"))


def live_track_ids(tracks: DataFrame) -> DataFrame:
    return live_rows(tracks).select("track_id")


def track_play_counts(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays per live track id. Plays are counted per item first, then kept by a semi join, so
    a track with two live rows still counts each play once."""
    return (_plays_per_item(plays)
            .join(live_track_ids(tracks), F.col("play_item_id") == F.col("track_id"), "left_semi")
            .select(F.col("play_item_id").alias("track_id"), "track_play_count"))


def tracks_with_plays(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Every live track row with its play count, NULL when never played."""
    counts = _plays_per_item(plays)
    return (live_rows(tracks).select("track_id", "owner_id", "blocknumber")
            .join(counts, F.col("track_id") == F.col("play_item_id"), "left")
            .select("track_id", "owner_id", "blocknumber", "track_play_count"))


def owner_stream_counts(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays summed over each owner's live track rows; NULL when none of them was played."""
    return (tracks_with_plays(tracks, plays).groupBy("owner_id")
            .agg(F.sum("track_play_count").cast("bigint").alias("user_content_play_count")))


def activity_counts(t: ActivityTables) -> DataFrame:
    """All five per-user counts from one aggregate.

    The direct metrics (followers, reposts made, saves made) and the two metrics that need a join
    (collection saves received, streams received) are projected into one long table keyed by user
    id and summed together, so the five metrics cost one shuffle on user id instead of five joins.
    """
    zero = F.lit(0).cast("bigint")

    def contrib(uid: Column, f=zero, ps=zero, r=zero, s=zero, st=zero) -> list[Column]:
        return [uid.alias("uid"), f.alias("f"), ps.alias("ps"), r.alias("r"), s.alias("s"), st.alias("st")]

    one_if = lambda c: F.when(c.isNotNull(), 1).otherwise(0).cast("bigint")
    follows = live_rows(t.follows).select(*contrib(F.col("followee_user_id"), f=one_if(F.col("follower_user_id"))))
    reposts = live_rows(t.reposts).select(*contrib(F.col("user_id"), r=one_if(F.col("repost_item_id"))))
    saves = live_rows(t.saves).select(*contrib(F.col("user_id"), s=one_if(F.col("save_item_id"))))
    received = playlist_save_pairs_per_owner(t.playlists, t.saves).select(
        *contrib(F.col("playlist_owner_id"), ps=F.col("n_saves")))
    streams = tracks_with_plays(t.tracks, t.plays).select(
        *contrib(F.col("owner_id"), st=F.col("track_play_count")))
    return (follows.unionByName(reposts).unionByName(saves).unionByName(received).unionByName(streams)
            .groupBy("uid")
            .agg(F.sum("f").alias("num_users_following_user"),
                 F.sum("ps").alias("num_saves_of_users_playlists"),
                 F.sum("r").alias("num_reposts_by_user"),
                 F.sum("s").alias("num_saves_by_user"),
                 F.sum("st").alias("num_streams_of_users_tracks")))


FEATURE_COLUMNS = ("user_id", "num_users_following_user", "num_saves_of_users_playlists",
                   "num_reposts_by_user", "num_saves_by_user", "num_streams_of_users_tracks") + PROFILE_COLUMNS


def user_features(t: ActivityTables) -> DataFrame:
    """One row per current users row: five activity counts (missing counts are 0) and its profile."""
    counts = activity_counts(t)
    metrics = FEATURE_COLUMNS[1:6]
    users = current_users(t.users)
    joined = users.join(counts, users.user_id == counts.uid, "left")
    return joined.select("user_id", *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in metrics],
                         *PROFILE_COLUMNS)
