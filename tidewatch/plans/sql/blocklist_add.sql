-- Applied additions: already-blocked pairs, and added pairs with the new entry id.
WITH RECURSIVE closure(scope_id, ancestor_id, distance) AS (
  SELECT scope_id, scope_id, 0 FROM scopes
  UNION ALL
  SELECT c.scope_id, s.parent_id, c.distance + 1
  FROM closure c JOIN scopes s ON s.scope_id = c.ancestor_id
  WHERE s.parent_id IN (SELECT scope_id FROM scopes)
),
vals AS (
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
closure_anc AS (
  SELECT ancestor_id AS scope_id FROM closure WHERE scope_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account')
),
existing AS (
  SELECT DISTINCT hash, os_type FROM idx WHERE scope_id IN (SELECT scope_id FROM closure_anc)
),
plan AS (
  SELECT h.hash, h.hash_type, o.os_type,
         CASE WHEN e.hash IS NOT NULL THEN 'already-blocked' ELSE 'would-add' END AS outcome
  FROM hashes h CROSS JOIN (VALUES ('windows'), ('macos'), ('linux'), ('windows_legacy')) o(os_type)
  LEFT JOIN existing e ON e.hash = h.hash AND e.os_type = o.os_type
  WHERE h.hash_type IN ('sha1', 'sha256')
)
SELECT p.hash, p.hash_type, p.os_type,
       CASE WHEN p.outcome = 'already-blocked' THEN 'already-blocked' ELSE 'added' END AS outcome,
       CASE WHEN p.outcome = 'would-add' THEN CAST(CAST(('0x' || substr(sha256(p.hash || '|' || p.os_type || '|' || CAST((SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account') AS VARCHAR)), 1, 15)) AS BIGINT) AS VARCHAR) ELSE '' END AS matched_id,
       CASE WHEN p.outcome = 'already-blocked' THEN 'present in scope' ELSE '' END AS detail
FROM plan p
