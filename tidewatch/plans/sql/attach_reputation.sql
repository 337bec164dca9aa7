-- Reputation verdict per submitted hash; non-SHA1 hashes are not applicable.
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
)
SELECT h.hash, h.hash_type,
       CASE WHEN h.hash_type <> 'sha1' THEN 'n/a(not-sha1)' ELSE coalesce(r.verdict, 'unknown') END AS reputation_verdict
FROM hashes h LEFT JOIN reputation r ON r.sha1 = h.hash
