-- Each submitted value as md5/sha1/sha256 or a reject with its reason.
WITH vals AS (
  SELECT line_id, regexp_replace(split_part(line, '#', 1), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS value FROM indicator_lines
),
lines AS (SELECT line_id, value FROM vals WHERE value <> ''),
classified AS (
  SELECT line_id, value, CASE WHEN regexp_full_match(value, '[0-9A-Fa-f]+') THEN
         CASE length(value) WHEN 32 THEN 'md5' WHEN 40 THEN 'sha1' WHEN 64 THEN 'sha256' END END AS hash_type FROM lines
)
SELECT line_id, value, CASE WHEN hash_type IS NOT NULL THEN lower(value) END AS hash, hash_type,
       CASE WHEN hash_type IS NULL THEN 'not a hex md5/sha1/sha256' END AS reason
FROM classified
