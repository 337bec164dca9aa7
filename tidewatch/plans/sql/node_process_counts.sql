-- Process creations on Kubernetes nodes per agent; null and blank agent ids are one key ''.
WITH counts AS (
  SELECT coalesce(agent_uuid, '') AS agent_uuid, count(*) AS event_count
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
    AND event_type = 'Process Creation' AND endpoint_type = 'kubernetes node'
  GROUP BY 1
)
SELECT agent_uuid, event_count FROM counts
