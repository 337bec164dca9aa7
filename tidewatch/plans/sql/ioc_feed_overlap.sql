-- Valid SHA1/SHA256 feed hashes with the number of distinct sources and scopes reporting them.
WITH feed AS (
  SELECT nullif(lower(regexp_replace(value, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS hash, upper(type) AS ioc_type, source, scope_id FROM iocs
),
cand AS (
  SELECT hash, lower(ioc_type) AS hash_type, source, scope_id FROM feed
  WHERE ioc_type IN ('SHA1', 'SHA256') AND regexp_full_match(hash, '[0-9a-f]+')
    AND length(hash) = CASE ioc_type WHEN 'SHA1' THEN 40 ELSE 64 END
)
SELECT hash, hash_type, count(DISTINCT source) FILTER (WHERE source IS NOT NULL AND source <> '') AS sources,
       count(DISTINCT scope_id) AS scopes, count(*) AS ioc_rows
FROM cand GROUP BY hash, hash_type
