-- Kubernetes, ECS and image totals with the ECS and untagged-container flags.
WITH s AS (
  SELECT count(*) FILTER (WHERE (cluster_name IS NOT NULL AND cluster_name <> '')) AS k8s_events,
         count(*) FILTER (WHERE (task_cluster IS NOT NULL AND task_cluster <> '')) AS ecs_events,
         count(*) FILTER (WHERE (container_image IS NOT NULL AND container_image <> '')) AS image_events
  FROM telemetry WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
)
SELECT k8s_events, ecs_events, image_events, ecs_events > 0 AS ecs_present,
       10 * image_events > 11 * k8s_events AS untagged_containers
FROM s
