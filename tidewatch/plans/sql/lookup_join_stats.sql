-- Report rows, rows without a node count, and rows matched through the blank key.
WITH counts AS (
  SELECT coalesce(agent_uuid, '') AS agent_uuid, count(*) AS event_count
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
    AND event_type = 'Process Creation' AND endpoint_type = 'kubernetes node'
  GROUP BY 1
),
report AS (
  SELECT t.agent_uuid, c.event_count
  FROM telemetry t LEFT JOIN counts c ON coalesce(t.agent_uuid, '') = c.agent_uuid
  WHERE t.ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND t.ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND t.cluster_name IS NOT NULL AND t.cluster_name <> ''
)
SELECT count(*) AS report_rows,
       count(*) FILTER (WHERE event_count IS NULL) AS unmatched_rows,
       count(*) FILTER (WHERE event_count IS NOT NULL AND coalesce(agent_uuid, '') = '') AS blank_key_rows
FROM report
