-- Per scope: own entries, entries visible including inherited ones, distinct visible hashes.
WITH RECURSIVE closure(scope_id, ancestor_id, distance) AS (
  SELECT scope_id, scope_id, 0 FROM scopes
  UNION ALL
  SELECT c.scope_id, s.parent_id, c.distance + 1
  FROM closure c JOIN scopes s ON s.scope_id = c.ancestor_id
  WHERE s.parent_id IN (SELECT scope_id FROM scopes)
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
own AS (SELECT scope_id, count(*) AS n FROM entries GROUP BY 1),
vis AS (
  SELECT c.scope_id, sum(o.n) AS n FROM closure c JOIN own o ON o.scope_id = c.ancestor_id GROUP BY 1
),
vh AS (
  SELECT c.scope_id, count(DISTINCT i.hash) AS n FROM closure c JOIN idx i ON i.scope_id = c.ancestor_id GROUP BY 1
)
SELECT s.scope_id, s.scope_type, coalesce(own.n, 0) AS own_entries, coalesce(vis.n, 0)::BIGINT AS visible_entries,
       coalesce(vh.n, 0) AS visible_hashes
FROM scopes s LEFT JOIN own ON own.scope_id = s.scope_id LEFT JOIN vis ON vis.scope_id = s.scope_id
LEFT JOIN vh ON vh.scope_id = s.scope_id
