-- Row counts per group for each of the seven coverage probes.
WITH w AS (SELECT * FROM telemetry WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'),
probe_rows AS (
  SELECT 'process_endpoint_types' AS probe, coalesce(endpoint_type, '') AS key FROM w WHERE event_type = 'Process Creation'
  UNION ALL SELECT 'k8s_clusters', cluster_name FROM w WHERE (cluster_name IS NOT NULL AND cluster_name <> '')
  UNION ALL SELECT 'k8s_images', container_image FROM w WHERE (container_image IS NOT NULL AND container_image <> '')
  UNION ALL SELECT 'ecs_clusters', task_cluster FROM w WHERE (task_cluster IS NOT NULL AND task_cluster <> '')
  UNION ALL SELECT 'ecs_task_events', NULL FROM w WHERE (task_arn IS NOT NULL AND task_arn <> '')
  UNION ALL SELECT 'ecs_services', task_service_name FROM w WHERE (task_service_name IS NOT NULL AND task_service_name <> '')
  UNION ALL SELECT 'container_events', NULL FROM w WHERE (container_image IS NOT NULL AND container_image <> '')
),
probes(probe_no, probe, keyless) AS (
  VALUES (0, 'process_endpoint_types', false), (1, 'k8s_clusters', false), (2, 'k8s_images', false),
         (3, 'ecs_clusters', false), (4, 'ecs_task_events', true), (5, 'ecs_services', false),
         (6, 'container_events', true)
),
groups AS (
  SELECT probe, key, count(*) AS event_count FROM probe_rows GROUP BY probe, key
)
SELECT g.probe, g.key, g.event_count FROM groups g JOIN probes p ON g.probe = p.probe WHERE NOT p.keyless
UNION ALL
SELECT p.probe, NULL, coalesce(g.event_count, 0) FROM probes p LEFT JOIN groups g ON g.probe = p.probe
WHERE p.keyless
