-- The container report as written to CSV and read back: all text, null as ''.
WITH counts AS (
  SELECT coalesce(agent_uuid, '') AS agent_uuid, count(*) AS event_count
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
    AND event_type = 'Process Creation' AND endpoint_type = 'kubernetes node'
  GROUP BY 1
)
SELECT coalesce(CAST(c.event_count AS VARCHAR), '') AS event_count,
       coalesce(t.endpoint_name, '') AS endpoint_name, coalesce(t.agent_uuid, '') AS agent_uuid, coalesce(t.container_image, '') AS container_image, coalesce(t.container_image_sha256, '') AS container_image_sha256, coalesce(t.container_labels, '') AS container_labels, coalesce(t.container_name, '') AS container_name, coalesce(t.cluster_name, '') AS cluster_name, coalesce(t.namespace, '') AS namespace, coalesce(t.pod_labels, '') AS pod_labels, coalesce(t.pod_name, '') AS pod_name
FROM telemetry t
LEFT JOIN counts c ON coalesce(t.agent_uuid, '') = c.agent_uuid
WHERE t.ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND t.ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
  AND t.cluster_name IS NOT NULL AND t.cluster_name <> ''
