"""Declared schemas of the input tables.

Readers apply these instead of inferring types, so a file whose column has drifted to another
type fails at read time rather than producing silently different arithmetic.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, TS, I = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampNTZType(), T.IntegerType()
WEI = T.DecimalType(38, 0)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _struct(("user_id", L), ("handle", S), ("is_creator", B), ("is_verified", B), ("wallet", S),
                ("blocknumber", L), ("created_at", TS), ("updated_at", TS), ("is_current", B))
TRACKS = _struct(("track_id", L), ("owner_id", L), ("title", S), ("genre", S), ("is_current", B),
                 ("is_delete", B), ("blocknumber", L), ("created_at", TS))
PLAYLISTS = _struct(("playlist_id", L), ("playlist_owner_id", L), ("playlist_name", S), ("is_album", B),
                    ("is_private", B), ("is_current", B), ("is_delete", B), ("blocknumber", L),
                    ("created_at", TS))
FOLLOWS = _struct(("follower_user_id", L), ("followee_user_id", L), ("is_current", B), ("is_delete", B),
                  ("blocknumber", L), ("created_at", TS))
SAVES = _struct(("user_id", L), ("save_item_id", L), ("save_type", S), ("is_current", B), ("is_delete", B),
                ("blocknumber", L), ("created_at", TS))
REPOSTS = _struct(("user_id", L), ("repost_item_id", L), ("repost_type", S), ("is_current", B),
                  ("is_delete", B), ("blocknumber", L), ("created_at", TS))
PLAYS = _struct(("id", L), ("user_id", L), ("play_item_id", L), ("source", S), ("created_at", TS))
CAMPAIGNS = _struct(("campaign_id", L), ("distributor", S), ("token", S), ("deployed_block", L),
                    ("withdraw_block", L), ("withdraw_address", S), ("funding", WEI))
ENTITLEMENTS = _struct(("campaign_id", L), ("claim_index", L), ("account", S), ("amount", WEI))
CLAIM_TXS = _struct(("tx_hash", S), ("campaign_id", L), ("block_number", L), ("tx_index", I), ("sender", S),
                    ("to_address", S), ("input", S))

RECEIPTS = _struct(("receipt_id", L), ("tx_hash", S), ("block_number", L),
                   ("logs", T.ArrayType(_struct(("event", S), ("args", T.ArrayType(_struct(("name", S), ("value", S))))))))

TABLES: dict[str, T.StructType] = {
    "users": USERS, "tracks": TRACKS, "playlists": PLAYLISTS, "follows": FOLLOWS, "saves": SAVES,
    "reposts": REPOSTS, "plays": PLAYS, "campaigns": CAMPAIGNS, "entitlements": ENTITLEMENTS,
    "claim_txs": CLAIM_TXS, "receipts": RECEIPTS,
}

# The columns the allocation actually reads; a source missing any of them is rejected.
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("user_id", "handle", "is_creator", "is_verified", "wallet", "blocknumber", "created_at",
              "updated_at", "is_current"),
    "tracks": ("track_id", "owner_id", "is_current", "is_delete"),
    "playlists": ("playlist_id", "playlist_owner_id", "is_current", "is_delete"),
    "follows": ("follower_user_id", "followee_user_id", "is_current", "is_delete"),
    "saves": ("user_id", "save_item_id", "save_type", "is_current", "is_delete"),
    "reposts": ("user_id", "repost_item_id", "is_current", "is_delete"),
    "plays": ("id", "play_item_id"),
    "campaigns": ("campaign_id", "distributor", "withdraw_block", "withdraw_address", "funding"),
    "entitlements": ("campaign_id", "claim_index", "account", "amount"),
    "claim_txs": ("tx_hash", "campaign_id", "block_number", "tx_index", "sender", "input"),
    "receipts": ("receipt_id", "tx_hash", "block_number", "logs"),
}

ACTIVITY_TABLES = ("users", "follows", "playlists", "saves", "tracks", "plays", "reposts")
