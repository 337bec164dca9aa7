-- Containers that ran on each alert's host in the 24 hours up to its detection.
SELECT a.id, a.asset.agent_uuid AS agent_uuid, count(DISTINCT t.event_id) AS events,
       coalesce(list_sort(list(DISTINCT t.container_image) FILTER (t.container_image IS NOT NULL)), []) AS images,
       coalesce(list_sort(list(DISTINCT t.cluster_name) FILTER (t.cluster_name <> '')), []) AS clusters,
       max(t.ts) AS last_seen
FROM alerts a LEFT JOIN telemetry t
  ON t.agent_uuid = a.asset.agent_uuid AND t.agent_uuid <> '' AND t.container_image <> ''
 AND t.ts > a.detected_at - INTERVAL 24 HOUR AND t.ts <= a.detected_at
GROUP BY ALL
