-- Detail columns of every Kubernetes container event in the window.
SELECT endpoint_name, agent_uuid, container_image, container_image_sha256, container_labels, container_name, cluster_name, namespace, pod_labels, pod_name
FROM telemetry
WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
  AND cluster_name IS NOT NULL AND cluster_name <> ''
