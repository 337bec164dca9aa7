-- Blocklist state after deleting every planned id once.
WITH vals AS (
  SELECT line_id, regexp_replace(split_part(line, '#', 1), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS value FROM indicator_lines
),
lines AS (SELECT line_id, value FROM vals WHERE value <> ''),
classified AS (
  SELECT line_id, value, CASE WHEN regexp_full_match(value, '[0-9A-Fa-f]+') THEN
         CASE length(value) WHEN 32 THEN 'md5' WHEN 40 THEN 'sha1' WHEN 64 THEN 'sha256' END END AS hash_type FROM lines
),
hashes AS (
  SELECT min(line_id) AS pos, lower(value) AS hash, hash_type
  FROM classified WHERE hash_type IS NOT NULL GROUP BY 2, 3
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
),
owned AS (SELECT DISTINCT hash, id, os_type, scope FROM idx WHERE scope_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account')),
plan AS (
  SELECT h.hash, h.hash_type, coalesce(o.os_type, '') AS os_type,
         CASE WHEN o.id IS NOT NULL THEN 'would-remove' ELSE 'not-found' END AS outcome,
         coalesce(CAST(o.id AS VARCHAR), '') AS matched_id, coalesce(o.scope, '') AS scope
  FROM hashes h LEFT JOIN owned o ON o.hash = h.hash
)
SELECT * FROM blocklist
WHERE id NOT IN (SELECT CAST(matched_id AS BIGINT) FROM plan WHERE outcome = 'would-remove')
