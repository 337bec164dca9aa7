-- Container activity of the standard window by runtime, cluster, workload, agent and image.
WITH w AS (
  SELECT *, coalesce(task_cluster, '') <> '' OR coalesce(task_arn, '') <> '' OR coalesce(task_service_name, '') <> '' AS task
  FROM telemetry WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
),
r AS (
  SELECT *, CASE WHEN cluster_name <> '' THEN 'kubernetes' WHEN task THEN 'ecs'
                 WHEN endpoint_type = 'kubernetes node' THEN 'kubernetes' ELSE 'standalone' END AS runtime
  FROM w WHERE cluster_name <> '' OR container_image <> '' OR task
)
SELECT runtime, coalesce(CASE runtime WHEN 'kubernetes' THEN cluster_name WHEN 'ecs' THEN task_cluster END, '') AS cluster,
       coalesce(CASE runtime WHEN 'kubernetes' THEN pod_name WHEN 'ecs' THEN task_arn ELSE container_name END, '') AS workload,
       coalesce(agent_uuid, '') AS agent_uuid, coalesce(container_image, '') AS container_image, count(*) AS events,
       count(*) FILTER (event_type = 'Process Creation') AS process_events, min(ts) AS first_seen, max(ts) AS last_seen
FROM r GROUP BY ALL
