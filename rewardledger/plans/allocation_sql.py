"""Reference SQL (DuckDB dialect) stating what the allocation queries return.

Each constant is a complete query over views named after the input tables. Tests run them with
DuckDB and compare with the Spark jobs row for row. Integer division is ``//``; sums are cast back
from DuckDB's 128-bit integers.
"""

LIVE = "is_current AND NOT is_delete"

# What counts for whom, one row each; an empty ``what`` doesn't count.
_CREDITS = f"""
credits AS (
  SELECT followee_user_id AS user_id, 'follower' AS kind, follower_user_id AS what FROM follows WHERE {LIVE}
  UNION ALL SELECT user_id, 'repost', repost_item_id FROM reposts WHERE {LIVE}
  UNION ALL SELECT user_id, 'save', save_item_id FROM saves WHERE {LIVE}
  UNION ALL SELECT list.playlist_owner_id, 'saved list', saver.user_id
  FROM (FROM playlists WHERE {LIVE}) list, (FROM saves WHERE {LIVE}) saver
  WHERE saver.save_type IN ('album', 'playlist') AND saver.save_item_id = list.playlist_id
  UNION ALL SELECT track.owner_id, 'stream', plays.id
  FROM (FROM tracks WHERE {LIVE}) track, plays WHERE plays.play_item_id = track.track_id
),
credited AS (PIVOT credits ON kind IN ('follower', 'saved list', 'repost', 'save', 'stream') USING count(what) GROUP BY user_id)
"""

_FEATURES = _CREDITS + """,
features AS (
  SELECT u.user_id,
         coalesce(c.follower, 0) AS num_users_following_user,
         coalesce(c."saved list", 0) AS num_saves_of_users_playlists,
         coalesce(c.repost, 0) AS num_reposts_by_user,
         coalesce(c.save, 0) AS num_saves_by_user,
         coalesce(c.stream, 0) AS num_streams_of_users_tracks,
         u.handle, u.is_creator, u.is_verified, u.wallet, u.blocknumber, u.created_at, u.updated_at
  FROM users u LEFT JOIN credited c ON c.user_id = u.user_id
  WHERE u.is_current
),
scored AS (
  SELECT *, CAST(5 * least(num_saves_by_user, 100) + 5 * least(num_reposts_by_user, 100)
            + 5 * least(num_saves_of_users_playlists, 100) + 3 * least(num_streams_of_users_tracks, 2500)
            + least(num_users_following_user, 1000) AS BIGINT) AS points
  FROM features
),
eligible AS (SELECT *, CAST(points / 10000 AS DECIMAL(10, 4)) AS score FROM scored WHERE points >= 58),
tokened AS (
  SELECT *, CAST((CAST(points AS HUGEINT) * 50000000) // (SELECT sum(points) FROM eligible) AS BIGINT) AS tokens,
         (SELECT CAST(sum(points) AS BIGINT) FROM eligible) AS total_points
  FROM eligible
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY wallet ORDER BY tokens DESC, user_id ASC, blocknumber DESC,
            created_at DESC, updated_at DESC, handle DESC NULLS LAST, is_creator DESC NULLS LAST,
            is_verified DESC NULLS LAST) AS rn
  FROM tokened
),
allocation AS (
  SELECT user_id, num_users_following_user, num_saves_of_users_playlists, num_reposts_by_user,
         num_saves_by_user, num_streams_of_users_tracks, handle, is_creator, is_verified, wallet,
         blocknumber, created_at, updated_at, score,
         CAST(total_points / 10000 AS DECIMAL(20, 4)) AS total_score, tokens, CAST(rn AS INTEGER) AS row_number,
         (SELECT max(blocknumber) FROM eligible) AS max_blocknumber,
         (SELECT max(created_at) FROM eligible) AS max_created_at
  FROM ranked WHERE rn = 1
)
"""

CURRENT_USERS_SQL = """
SELECT user_id, handle, is_creator, is_verified, wallet, blocknumber, created_at, updated_at
FROM users WHERE is_current
"""

LIVE_FOLLOWS_SQL = f"""
SELECT follower_user_id, followee_user_id, blocknumber, created_at FROM follows WHERE {LIVE}
"""

COLLECTION_SAVES_SQL = f"""
SELECT user_id, save_item_id, save_type, blocknumber, created_at FROM saves
WHERE {LIVE} AND save_type IN ('playlist', 'album')
"""

FOLLOWER_COUNTS_SQL = f"""
SELECT followee_user_id, count(follower_user_id) AS num_followers FROM follows WHERE {LIVE} GROUP BY 1
"""

PLAYLIST_SAVES_RECEIVED_SQL = "WITH " + _CREDITS + """
SELECT user_id AS playlist_owner_id, count(what) AS num_saves FROM credits WHERE kind = 'saved list' GROUP BY 1
"""

TRACK_PLAY_COUNTS_SQL = f"""
SELECT play_item_id AS track_id, count(id) AS track_play_count
FROM plays SEMI JOIN (FROM tracks WHERE {LIVE}) track ON track.track_id = plays.play_item_id GROUP BY 1
"""

TRACKS_WITH_PLAYS_SQL = f"""
WITH pc AS (SELECT play_item_id, count(id) AS n FROM plays GROUP BY 1)
SELECT t.track_id, t.owner_id, t.blocknumber, pc.n AS track_play_count
FROM tracks t LEFT JOIN pc ON pc.play_item_id = t.track_id WHERE t.is_current AND NOT t.is_delete
"""

OWNER_STREAM_COUNTS_SQL = f"""
SELECT owner_id, nullif(count(plays.id), 0) AS user_content_play_count
FROM (FROM tracks WHERE {LIVE}) track LEFT JOIN plays ON plays.play_item_id = track.track_id GROUP BY 1
"""

REPOST_COUNTS_SQL = f"""
SELECT user_id, count(repost_item_id) AS num_reposts_by_user FROM reposts WHERE {LIVE} GROUP BY 1
"""

SAVE_COUNTS_SQL = f"""
SELECT user_id, count(save_item_id) AS num_saves_by_user FROM saves WHERE {LIVE} GROUP BY 1
"""

USER_FEATURES_SQL = "WITH " + _FEATURES + "SELECT * FROM features"

ENGAGEMENT_SCORES_SQL = "WITH " + _FEATURES + """
SELECT user_id, wallet, blocknumber, points, CAST(points / 10000 AS DECIMAL(10, 4)) AS score FROM scored
"""

ELIGIBLE_USERS_SQL = "WITH " + _FEATURES + """
SELECT user_id, wallet, blocknumber, points, score FROM eligible
"""

ALLOCATION_TOTALS_SQL = "WITH " + _FEATURES + """
SELECT count(*) AS eligible_rows, CAST(sum(points) AS BIGINT) AS total_points,
       CAST(sum(points) / 10000 AS DECIMAL(20, 4)) AS total_score,
       max(blocknumber) AS max_blocknumber, max(created_at) AS max_created_at
FROM eligible
"""

PRO_RATA_TOKENS_SQL = "WITH " + _FEATURES + """
SELECT user_id, wallet, blocknumber, points, tokens FROM tokened
"""

WALLET_DEDUP_LOSERS_SQL = "WITH " + _FEATURES + """,
winners AS (SELECT wallet, user_id AS kept_user_id FROM ranked WHERE rn = 1)
SELECT r.user_id, r.wallet, r.blocknumber, r.tokens, w.kept_user_id
FROM ranked r JOIN winners w ON r.wallet IS NOT DISTINCT FROM w.wallet WHERE r.rn > 1
"""

ALLOCATION_DATASET_SQL = "WITH " + _FEATURES + "SELECT * FROM allocation"

ALLOCATION_REJECTS_SQL = "WITH " + _FEATURES + """
SELECT user_id, wallet, tokens,
       CASE WHEN wallet IS NULL THEN 'null_wallet' WHEN wallet = '' THEN 'empty_wallet'
            ELSE 'malformed_wallet' END AS reason
FROM allocation
WHERE tokens > 0 AND NOT coalesce(regexp_full_match(wallet, '0x[0-9a-fA-F]{40}'), false)
"""

WALLET_CASE_CONFLICTS_SQL = "WITH " + _FEATURES + """
SELECT lower(wallet) AS account, count(DISTINCT wallet) AS spellings, count(*) AS rows,
       CAST(sum(tokens) AS BIGINT) AS total_tokens
FROM allocation WHERE regexp_full_match(wallet, '0x[0-9a-fA-F]{40}')
GROUP BY 1 HAVING count(DISTINCT wallet) >= 2
"""

PAYOUT_SHORTFALL_SQL = "WITH " + _FEATURES + """
SELECT CAST(50000000 AS BIGINT) AS pool,
       CAST(50000000 - (SELECT coalesce(sum(tokens), 0) FROM tokened) AS BIGINT) AS rounding_loss,
       CAST((SELECT coalesce(sum(tokens), 0) FROM ranked WHERE rn > 1) AS BIGINT) AS dedup_loss,
       CAST((SELECT coalesce(sum(tokens), 0) FROM allocation) AS BIGINT) AS paid,
       CAST((SELECT coalesce(sum(tokens), 0) FROM allocation WHERE tokens > 0
             AND NOT coalesce(regexp_full_match(wallet, '0x[0-9a-fA-F]{40}'), false)) AS BIGINT) AS unusable
"""
