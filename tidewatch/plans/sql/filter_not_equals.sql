-- Standalone-container events: image present and endpoint type not 'kubernetes node' (null included).
SELECT event_id, ts, ingested_at, agent_uuid, endpoint_name, endpoint_type, event_type, cluster_name, namespace, pod_name, pod_labels, container_image, container_image_sha256, container_name, container_labels, task_cluster, task_arn, task_service_name
FROM telemetry
WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
  AND container_image IS NOT NULL AND container_image <> ''
  AND endpoint_type IS DISTINCT FROM 'kubernetes node'
