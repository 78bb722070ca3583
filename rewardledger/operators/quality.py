"""Input checks run before scoring: row counts, exact repeats, NULL flags, dangling references,
version-history anomalies and wallet changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.sources.tables import ActivityTables

# Entity keys of the versioned entity tables.
ENTITY_KEYS = {"users": "user_id", "tracks": "track_id", "playlists": "playlist_id"}


def _flagged(refs: DataFrame, checks: list[tuple[Column, str, DataFrame]]) -> DataFrame:
    """Add ``dangling`` to a table of reference tuples: true when any checked reference is
    non-NULL and absent from its id set. ``checks`` holds (applies-when, column, ids)."""
    out = refs
    flags = []
    for i, (when, col, ids) in enumerate(checks):
        hit = ids.select(F.col(ids.columns[0]).alias(f"_id{i}"), F.lit(True).alias(f"_hit{i}"))
        out = out.join(hit, F.col(col) == F.col(f"_id{i}"), "left")
        flags.append(when & F.col(col).isNotNull() & F.col(f"_hit{i}").isNull())
    dangling = flags[0]
    for f in flags[1:]:
        dangling = dangling | f
    return out.withColumn("dangling", F.coalesce(dangling, F.lit(False)))


def _table_stats(name: str, df: DataFrame, flag_cols: tuple, ref_cols: tuple, checks, key: tuple = ()) -> DataFrame:
    """rows, repeated_rows, null_flag_rows and dangling_rows of one table, from two aggregates:
    identical rows grouped with their multiplicity (which yields the row count, the repeats and
    the NULL flags in one pass), and the reference tuples with their row counts. Where rows with an equal
    ``key`` are copies, only the key is read to find repeats."""
    null_flag = F.lit(False)
    for c in flag_cols:
        null_flag = null_flag | F.col(c).isNull()
    grouped = df.groupBy(*(key or df.columns)).agg(F.count(F.lit(1)).alias("_n"))
    base = grouped.agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("d"),
                       F.sum(F.when(null_flag, F.col("_n")).otherwise(0)).cast("bigint").alias("null_flag_rows"))
    if ref_cols:
        refs = df.groupBy(*ref_cols).agg(F.count(F.lit(1)).alias("_n"))
        dangling = (_flagged(refs, checks(refs)).agg(F.sum(F.when(F.col("dangling"), F.col("_n")).otherwise(0)))
                    .scalar().cast("bigint"))
    else:
        dangling = F.lit(0).cast("bigint")
    return base.select(F.lit(name).alias("table_name"), "rows", (F.col("rows") - F.col("d")).cast("bigint")
                       .alias("repeated_rows"), "null_flag_rows", dangling.alias("dangling_rows"))


def activity_quality_report(t: ActivityTables) -> DataFrame:
    """One row per activity table: rows, repeated rows, NULL-flag rows and dangling references."""
    users = t.users.select("user_id").distinct()
    tracks = t.tracks.select("track_id").distinct()
    playlists = t.playlists.select("playlist_id").distinct()
    always = F.lit(True)
    is_track = lambda c: F.col(c) == F.lit("track")
    reports = [
        _table_stats("users", t.users, ("is_current",), (), None),
        _table_stats("tracks", t.tracks, ("is_current", "is_delete"), ("owner_id",),
                     lambda r: [(always, "owner_id", users)]),
        _table_stats("playlists", t.playlists, ("is_current", "is_delete"), ("playlist_owner_id",),
                     lambda r: [(always, "playlist_owner_id", users)]),
        _table_stats("follows", t.follows, ("is_current", "is_delete"), ("follower_user_id", "followee_user_id"),
                     lambda r: [(always, "follower_user_id", users), (always, "followee_user_id", users)]),
        _table_stats("saves", t.saves, ("is_current", "is_delete"), ("user_id", "save_item_id", "save_type"),
                     lambda r: [(always, "user_id", users),
                                (is_track("save_type"), "save_item_id", tracks),
                                (~is_track("save_type"), "save_item_id", playlists)]),
        _table_stats("reposts", t.reposts, ("is_current", "is_delete"), ("user_id", "repost_item_id", "repost_type"),
                     lambda r: [(always, "user_id", users),
                                (F.coalesce(is_track("repost_type"), F.lit(False)), "repost_item_id", tracks),
                                (~F.coalesce(is_track("repost_type"), F.lit(False)), "repost_item_id", playlists)]),
        _table_stats("plays", t.plays, (), ("play_item_id", "user_id"),
                     lambda r: [(always, "play_item_id", tracks), (always, "user_id", users)], key=("id",)),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def versioning_anomalies(t: ActivityTables) -> DataFrame:
    """Entity keys whose history does not have exactly one current row."""
    parts = []
    for name, key in ENTITY_KEYS.items():
        df = getattr(t, name)
        parts.append(df.groupBy(F.col(key).alias("key_id")).agg(
            F.sum(F.when(F.col("is_current") == F.lit(True), 1).otherwise(0)).cast("bigint").alias("current_rows"),
            F.count(F.lit(1)).alias("total_rows"),
            F.sum(F.when(F.col("is_current").isNull(), 1).otherwise(0)).cast("bigint").alias("null_flag_rows"),
        ).filter(F.col("current_rows") != 1).select(F.lit(name).alias("table_name"), "key_id", "current_rows",
                                                      "total_rows", "null_flag_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wallet_changes(users: DataFrame) -> DataFrame:
    """Users whose profile history names two or more usable wallets (case-insensitive).

    One aggregate per user: the distinct usable wallets, and the preferred current row as the
    minimum of (-blocknumber, wallet unusable, wallet) - the newest current row, a usable wallet
    before an unusable one, then the smallest text.
    """
    usable = F.when(F.col("wallet").isNotNull() & (F.trim(F.col("wallet")) != ""), F.lower(F.trim(F.col("wallet"))))
    pick = F.when(F.col("is_current") == F.lit(True),
                  F.struct((-F.col("blocknumber")).alias("nb"), usable.isNull().alias("unusable"), usable.alias("w")))
    per_user = users.groupBy("user_id").agg(F.count_distinct(usable).alias("n_wallets"), F.min(pick).alias("cur"))
    return (per_user.filter(F.col("n_wallets") >= 2)
            .select("user_id", F.col("n_wallets").cast("bigint").alias("n_wallets"), F.col("cur.w").alias("current_wallet")))
