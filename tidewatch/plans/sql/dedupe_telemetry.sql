-- Each event once: its earliest delivery; ties broken by the smallest remaining columns, nulls first.
SELECT event_id, ts, ingested_at, agent_uuid, endpoint_name, endpoint_type, event_type, cluster_name, namespace, pod_name, pod_labels, container_image, container_image_sha256, container_name, container_labels, task_cluster, task_arn, task_service_name FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at ASC NULLS FIRST, ts ASC NULLS FIRST, agent_uuid ASC NULLS FIRST, endpoint_name ASC NULLS FIRST, endpoint_type ASC NULLS FIRST, event_type ASC NULLS FIRST, cluster_name ASC NULLS FIRST, namespace ASC NULLS FIRST, pod_name ASC NULLS FIRST, pod_labels ASC NULLS FIRST, container_image ASC NULLS FIRST, container_image_sha256 ASC NULLS FIRST, container_name ASC NULLS FIRST, container_labels ASC NULLS FIRST, task_cluster ASC NULLS FIRST, task_arn ASC NULLS FIRST, task_service_name ASC NULLS FIRST) AS rn FROM telemetry
) WHERE rn = 1
