-- Entries wanted by the feeds at two times, a month apart, and how the second sync changed them.
WITH RECURSIVE up AS (
  SELECT scope_id, scope_id AS ancestor_id FROM scopes
  UNION SELECT up.scope_id, s.parent_id FROM up JOIN scopes s ON s.scope_id = up.ancestor_id WHERE s.parent_id IS NOT NULL
),
others AS (
  SELECT DISTINCT scope_id, os_type, unnest([lower(trim(value, e' \t\r\n')), lower(trim(sha256_value, e' \t\r\n'))]) AS hash
  FROM blocklist WHERE type = 'black_hash'
),
feed AS (
  SELECT scope_id, lower(trim(value, e' \t\r\n')) AS hash, lower(type) AS hash_type, created_at, valid_until FROM iocs
  WHERE regexp_full_match(trim(value, e' \t\r\n'), CASE upper(type) WHEN 'SHA1' THEN '[0-9a-fA-F]{40}' WHEN 'SHA256' THEN '[0-9a-fA-F]{64}' END)
),
wanted AS (
  SELECT DISTINCT r.run, f.scope_id, f.hash, f.hash_type, o.os_type
  FROM feed f JOIN (VALUES (1, TIMESTAMPTZ '2026-02-01 00:00:00+00'), (2, TIMESTAMPTZ '2026-03-01 00:00:00+00')) r(run, t)
    ON f.created_at <= r.t AND (f.valid_until IS NULL OR f.valid_until > r.t),
  (VALUES ('windows'), ('macos'), ('linux'), ('windows_legacy')) o(os_type)
  WHERE NOT EXISTS (SELECT 1 FROM up JOIN others b ON b.scope_id = up.ancestor_id
                    WHERE up.scope_id = f.scope_id AND b.hash = f.hash AND b.os_type = o.os_type)
)
SELECT scope_id, hash, hash_type, os_type,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN min(run) = 2 THEN 'added' ELSE 'removed' END AS change
FROM wanted GROUP BY scope_id, hash, hash_type, os_type
