-- Blocklist entries visible from the target account: its ancestors, itself and its descendants.
WITH RECURSIVE closure(scope_id, ancestor_id, distance) AS (
  SELECT scope_id, scope_id, 0 FROM scopes
  UNION ALL
  SELECT c.scope_id, s.parent_id, c.distance + 1
  FROM closure c JOIN scopes s ON s.scope_id = c.ancestor_id
  WHERE s.parent_id IN (SELECT scope_id FROM scopes)
),
visible AS (
  SELECT ancestor_id AS scope_id FROM closure WHERE scope_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account')
  UNION SELECT scope_id FROM closure WHERE ancestor_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account')
),
entries AS (
  SELECT *, nullif(lower(regexp_replace(value, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS sha1n, nullif(lower(regexp_replace(sha256_value, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS sha256n,
         coalesce(nullif(scope_path, ''), nullif(scope_name, ''), '') AS scope
  FROM blocklist WHERE type = 'black_hash'
),
idx AS (
  SELECT id, 'value' AS hash_column, sha1n AS hash, os_type, scope, source, scope_id FROM entries WHERE sha1n IS NOT NULL
  UNION ALL
  SELECT id, 'sha256_value', sha256n, os_type, scope, source, scope_id FROM entries WHERE sha256n IS NOT NULL
)
SELECT id, os_type, scope_type, scope_id, scope FROM entries WHERE scope_id IN (SELECT scope_id FROM visible)
