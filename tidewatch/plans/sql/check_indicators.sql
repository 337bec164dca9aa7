-- The check report: one row per distinct submitted hash with text flags.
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
feed AS (
  SELECT ioc_id, nullif(lower(regexp_replace(value, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS hash, upper(type) AS ioc_type, source, name, scope_id FROM iocs
),
bl AS (
  SELECT i.hash, coalesce(array_to_string(list_sort(list(DISTINCT i.os_type) FILTER (WHERE i.os_type IS NOT NULL AND i.os_type <> '')), ','), '') AS blocklist_os_types, coalesce(array_to_string(list_sort(list(DISTINCT i.scope) FILTER (WHERE i.scope IS NOT NULL AND i.scope <> '')), ','), '') AS blocklist_scopes,
         coalesce(array_to_string(list_sort(list(DISTINCT i.source) FILTER (WHERE i.source IS NOT NULL AND i.source <> '')), ','), '') AS blocklist_sources
  FROM idx i WHERE i.hash IN (SELECT hash FROM hashes) GROUP BY i.hash
),
ti AS (
  SELECT h.hash, coalesce(array_to_string(list_sort(list(DISTINCT f.source) FILTER (WHERE f.source IS NOT NULL AND f.source <> '')), ','), '') AS threat_intel_sources, coalesce(array_to_string(list_sort(list(DISTINCT f.name) FILTER (WHERE f.name IS NOT NULL AND f.name <> '')), ','), '') AS threat_intel_names
  FROM hashes h JOIN feed f ON f.hash = h.hash AND f.ioc_type = upper(h.hash_type) GROUP BY h.hash
),
layers AS (
  SELECT h.pos, h.hash, h.hash_type, bl.hash IS NOT NULL AS on_blocklist, ti.hash IS NOT NULL AS in_threat_intel,
         coalesce(bl.blocklist_os_types, '') AS blocklist_os_types, coalesce(bl.blocklist_scopes, '') AS blocklist_scopes,
         coalesce(bl.blocklist_sources, '') AS blocklist_sources,
         coalesce(ti.threat_intel_sources, '') AS threat_intel_sources, coalesce(ti.threat_intel_names, '') AS threat_intel_names,
         CASE WHEN h.hash_type <> 'sha1' THEN 'n/a(not-sha1)' ELSE coalesce(r.verdict, 'unknown') END AS reputation_verdict
  FROM hashes h LEFT JOIN bl ON bl.hash = h.hash LEFT JOIN ti ON ti.hash = h.hash
  LEFT JOIN reputation r ON r.sha1 = h.hash
),
labelled AS (
  SELECT *, CASE WHEN on_blocklist OR in_threat_intel THEN 'blocked'
                 WHEN reputation_verdict = 'malicious' THEN 'reputation-flagged'
                 WHEN hash_type = 'md5' THEN 'unknown-md5' ELSE 'not-blocked' END AS coverage
  FROM layers
)
SELECT hash, hash_type, coverage,
       CASE WHEN hash_type = 'md5' THEN 'n/a' WHEN on_blocklist THEN 'yes' ELSE 'no' END AS on_blocklist,
       blocklist_os_types, blocklist_scopes, blocklist_sources,
       CASE WHEN in_threat_intel THEN 'yes' ELSE 'no' END AS in_threat_intel,
       threat_intel_sources, threat_intel_names, reputation_verdict
FROM labelled
