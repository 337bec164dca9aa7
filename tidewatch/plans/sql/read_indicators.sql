-- Submitted lines cut at '#', stripped of Unicode white space, empty ones dropped.
WITH vals AS (
  SELECT line_id, regexp_replace(split_part(line, '#', 1), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS value FROM indicator_lines
),
lines AS (SELECT line_id, value FROM vals WHERE value <> '')
SELECT line_id, value FROM lines
