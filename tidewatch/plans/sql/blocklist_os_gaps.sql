-- Hashes blocked at a scope for some OS types but not all four, with the missing ones.
WITH entries AS (
  SELECT *, nullif(lower(regexp_replace(value, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS sha1n, nullif(lower(regexp_replace(sha256_value, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS sha256n
  FROM blocklist WHERE type = 'black_hash'
),
idx AS (
  SELECT scope_id, sha1n AS hash, os_type FROM entries WHERE sha1n IS NOT NULL
  UNION ALL SELECT scope_id, sha256n, os_type FROM entries WHERE sha256n IS NOT NULL
),
g AS (SELECT scope_id, hash, list_sort(list(DISTINCT os_type)) AS os_types FROM idx GROUP BY 1, 2)
SELECT scope_id, hash, os_types,
       list_sort(list_filter(['windows', 'macos', 'linux', 'windows_legacy'], lambda o: NOT list_contains(os_types, o))) AS missing_os_types
FROM g
WHERE len(list_filter(['windows', 'macos', 'linux', 'windows_legacy'], lambda o: NOT list_contains(os_types, o))) > 0
