-- Kubernetes container events with their node's process-creation count over the window.
WITH counts AS (
  SELECT coalesce(agent_uuid, '') AS agent_uuid, count(*) AS event_count
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
    AND event_type = 'Process Creation' AND endpoint_type = 'kubernetes node'
  GROUP BY 1
)
SELECT c.event_count, t.endpoint_name, t.agent_uuid, t.container_image, t.container_image_sha256,
       t.container_labels, t.container_name, t.cluster_name, t.namespace, t.pod_labels, t.pod_name
FROM telemetry t
LEFT JOIN counts c ON coalesce(t.agent_uuid, '') = c.agent_uuid
WHERE t.ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND t.ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
  AND t.cluster_name IS NOT NULL AND t.cluster_name <> ''
