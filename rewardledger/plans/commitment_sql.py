"""Reference SQL (DuckDB dialect) for the SHA-256 variant of the commitment.

DuckDB has SHA-256 but no Keccak, so only the SHA-256 tree can be stated in SQL. The recursive
CTE builds one level per iteration; ``UNION`` (not ``UNION ALL``) collapses the parent row that
both members of a pair emit, so each level holds each node once and an unpaired last node moves
up unchanged.
"""

MERKLE_ROOT_SHA256_SQL = """
WITH RECURSIVE
rows AS (SELECT DISTINCT campaign_id, claim_index, lower(account) AS account, amount FROM entitlements),
leaves AS (
  SELECT DISTINCT campaign_id,
         lower(sha256(unhex(lpad(to_hex(claim_index), 64, '0') || substr(lower(account), 3, 40)
                            || lpad(to_hex(CAST(amount AS HUGEINT)), 64, '0')))) AS node
  FROM rows
),
tree(campaign_id, level, pos, node, n) AS (
  SELECT campaign_id, 0, row_number() OVER (PARTITION BY campaign_id ORDER BY node) - 1, node,
         count(*) OVER (PARTITION BY campaign_id)
  FROM leaves
  UNION
  SELECT campaign_id, level + 1, pos // 2,
         CASE WHEN count(*) OVER w = 1 THEN first_value(node) OVER w
              ELSE lower(sha256(unhex(min(node) OVER w || max(node) OVER w))) END,
         (n + 1) // 2
  FROM tree WHERE n > 1
  WINDOW w AS (PARTITION BY campaign_id, pos // 2)
)
SELECT t.campaign_id, '0x' || t.node AS root,
       (SELECT count(*) FROM leaves l WHERE l.campaign_id = t.campaign_id) AS n_leaves
FROM (SELECT DISTINCT campaign_id, node FROM tree WHERE n = 1) t
"""
