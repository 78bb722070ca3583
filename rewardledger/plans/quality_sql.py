"""Reference SQL (DuckDB dialect) for the input-quality and list-validation jobs."""

ACTIVITY_QUALITY_REPORT_SQL = """
WITH u AS (SELECT DISTINCT user_id AS id FROM users),
t AS (SELECT DISTINCT track_id AS id FROM tracks),
p AS (SELECT DISTINCT playlist_id AS id FROM playlists),
stats AS (
  SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows,
         (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS repeated_rows,
         (SELECT count(*) FROM users WHERE is_current IS NULL) AS null_flag_rows, 0 AS dangling_rows
  UNION ALL
  SELECT 'tracks', (SELECT count(*) FROM tracks),
         (SELECT count(*) FROM tracks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tracks)),
         (SELECT count(*) FROM tracks WHERE is_current IS NULL OR is_delete IS NULL),
         (SELECT count(*) FROM tracks WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM u))
  UNION ALL
  SELECT 'playlists', (SELECT count(*) FROM playlists),
         (SELECT count(*) FROM playlists) - (SELECT count(*) FROM (SELECT DISTINCT * FROM playlists)),
         (SELECT count(*) FROM playlists WHERE is_current IS NULL OR is_delete IS NULL),
         (SELECT count(*) FROM playlists WHERE playlist_owner_id IS NOT NULL
            AND playlist_owner_id NOT IN (SELECT id FROM u))
  UNION ALL
  SELECT 'follows', (SELECT count(*) FROM follows),
         (SELECT count(*) FROM follows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM follows)),
         (SELECT count(*) FROM follows WHERE is_current IS NULL OR is_delete IS NULL),
         (SELECT count(*) FROM follows WHERE (follower_user_id IS NOT NULL AND follower_user_id NOT IN (SELECT id FROM u))
            OR (followee_user_id IS NOT NULL AND followee_user_id NOT IN (SELECT id FROM u)))
  UNION ALL
  SELECT 'saves', (SELECT count(*) FROM saves),
         (SELECT count(*) FROM saves) - (SELECT count(*) FROM (SELECT DISTINCT * FROM saves)),
         (SELECT count(*) FROM saves WHERE is_current IS NULL OR is_delete IS NULL),
         (SELECT count(*) FROM saves WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u))
            OR (save_item_id IS NOT NULL AND save_type = 'track' AND save_item_id NOT IN (SELECT id FROM t))
            OR (save_item_id IS NOT NULL AND save_type <> 'track' AND save_item_id NOT IN (SELECT id FROM p)))
  UNION ALL
  SELECT 'reposts', (SELECT count(*) FROM reposts),
         (SELECT count(*) FROM reposts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reposts)),
         (SELECT count(*) FROM reposts WHERE is_current IS NULL OR is_delete IS NULL),
         (SELECT count(*) FROM reposts WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u))
            OR (repost_item_id IS NOT NULL AND repost_type = 'track' AND repost_item_id NOT IN (SELECT id FROM t))
            OR (repost_item_id IS NOT NULL AND repost_type <> 'track' AND repost_item_id NOT IN (SELECT id FROM p)))
  UNION ALL
  SELECT 'plays', (SELECT count(*) FROM plays),
         (SELECT count(*) FROM plays) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plays)), 0,
         (SELECT count(*) FROM plays WHERE (play_item_id IS NOT NULL AND play_item_id NOT IN (SELECT id FROM t))
            OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u)))
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(null_flag_rows AS BIGINT) AS null_flag_rows, CAST(dangling_rows AS BIGINT) AS dangling_rows
FROM stats
"""

VERSIONING_ANOMALIES_SQL = """
WITH k AS (
  SELECT 'users' AS table_name, user_id AS key_id, is_current FROM users
  UNION ALL SELECT 'tracks', track_id, is_current FROM tracks
  UNION ALL SELECT 'playlists', playlist_id, is_current FROM playlists
)
SELECT table_name, key_id, CAST(sum(CASE WHEN is_current THEN 1 ELSE 0 END) AS BIGINT) AS current_rows,
       count(*) AS total_rows, CAST(sum(CASE WHEN is_current IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_flag_rows
FROM k GROUP BY 1, 2 HAVING sum(CASE WHEN is_current THEN 1 ELSE 0 END) <> 1
"""

WALLET_CHANGES_SQL = """
WITH w AS (
  SELECT user_id, blocknumber, is_current,
         CASE WHEN wallet IS NOT NULL AND trim(wallet) <> '' THEN lower(trim(wallet)) END AS usable
  FROM users
),
n AS (SELECT user_id, count(DISTINCT usable) AS n_wallets FROM w GROUP BY 1 HAVING count(DISTINCT usable) >= 2),
cur AS (
  SELECT user_id, usable, row_number() OVER (PARTITION BY user_id
         ORDER BY blocknumber DESC, usable IS NULL, usable) AS rn
  FROM w WHERE is_current
)
SELECT n.user_id, n.n_wallets, cur.usable AS current_wallet
FROM n LEFT JOIN cur ON cur.user_id = n.user_id AND cur.rn = 1
"""

ENTITLEMENT_VALIDATION_SQL = """
WITH ids AS (SELECT campaign_id FROM entitlements UNION SELECT campaign_id FROM campaigns),
per_index AS (
  SELECT campaign_id, claim_index, count(*) AS n_rows, count(DISTINCT (account, amount)) AS n_versions,
         sum(CASE WHEN coalesce(regexp_full_match(account, '0x[0-9a-fA-F]{40}'), false) THEN 0 ELSE 1 END) AS bad_acc,
         sum(CASE WHEN amount <= 0 THEN 1 ELSE 0 END) AS bad_amt
  FROM entitlements GROUP BY 1, 2
),
per_campaign AS (
  SELECT campaign_id, sum(n_rows) AS rows, sum(CASE WHEN n_versions >= 2 THEN 1 ELSE 0 END) AS conflicting_indices,
         max(claim_index) + 1 - count(*) AS missing_indices, sum(bad_acc) AS bad_accounts, sum(bad_amt) AS bad_amounts
  FROM per_index GROUP BY 1
),
d AS (SELECT campaign_id, count(*) AS distinct_rows, sum(amount) AS entitled_total
      FROM (SELECT DISTINCT * FROM entitlements) GROUP BY 1),
j AS (
  SELECT ids.campaign_id, coalesce(pc.rows, 0) AS rows, coalesce(pc.rows, 0) - coalesce(d.distinct_rows, 0) AS repeated_rows,
         coalesce(pc.conflicting_indices, 0) AS conflicting_indices, coalesce(pc.missing_indices, 0) AS missing_indices,
         coalesce(pc.bad_accounts, 0) AS bad_accounts, coalesce(pc.bad_amounts, 0) AS bad_amounts,
         CAST(coalesce(d.entitled_total, 0) AS DECIMAL(38, 0)) AS entitled_total,
         coalesce(c.funding >= coalesce(d.entitled_total, 0), false) AS funded
  FROM ids LEFT JOIN per_campaign pc USING (campaign_id) LEFT JOIN d USING (campaign_id)
  LEFT JOIN campaigns c USING (campaign_id)
)
SELECT campaign_id, CAST(rows AS BIGINT) AS rows, CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(conflicting_indices AS BIGINT) AS conflicting_indices, CAST(missing_indices AS BIGINT) AS missing_indices,
       CAST(bad_accounts AS BIGINT) AS bad_accounts, CAST(bad_amounts AS BIGINT) AS bad_amounts, entitled_total, funded,
       conflicting_indices = 0 AND missing_indices = 0 AND bad_accounts = 0 AND bad_amounts = 0 AND funded AS valid
FROM j
"""

AMOUNT_CONVERSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM entitlements),
c AS (SELECT campaign_id, claim_index, amount, CAST(amount AS HUGEINT) // 1000000000000000000 AS t,
             CAST(amount AS HUGEINT) % 1000000000000000000 AS r FROM d)
SELECT campaign_id, claim_index, amount, CAST(t AS DECIMAL(38, 0)) AS tokens, CAST(r AS DECIMAL(38, 0)) AS wei_remainder,
       CAST(t AS VARCHAR) || '.' || lpad(CAST(r AS VARCHAR), 18, '0') AS token_text
FROM c
"""
