-- The container report per cluster and namespace: events, pods, containers, rows without a count.
WITH counts AS (
  SELECT coalesce(agent_uuid, '') AS agent_uuid, count(*) AS event_count
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND event_type = 'Process Creation' AND endpoint_type = 'kubernetes node'
  GROUP BY 1
),
report AS (
  SELECT t.*, c.event_count FROM telemetry t LEFT JOIN counts c ON coalesce(t.agent_uuid, '') = c.agent_uuid
  WHERE t.ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND t.ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND t.cluster_name IS NOT NULL AND t.cluster_name <> ''
)
SELECT cluster_name, coalesce(namespace, '') AS namespace, count(*) AS events,
       count(DISTINCT pod_name) FILTER (WHERE pod_name IS NOT NULL AND pod_name <> '') AS pods,
       count(DISTINCT container_name) FILTER (WHERE container_name IS NOT NULL AND container_name <> '') AS containers,
       count(*) FILTER (WHERE event_count IS NULL) AS unmatched_rows
FROM report GROUP BY 1, 2
