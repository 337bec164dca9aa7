-- Headline counts of cluster and standalone events, evidence groups, and whether containers are missed.
WITH evidence AS (
  SELECT coalesce(endpoint_name, '') AS endpoint_name, coalesce(endpoint_type, '') AS endpoint_type, coalesce(cluster_name, '') AS cluster_name, coalesce(namespace, '') AS namespace, coalesce(pod_name, '') AS pod_name, coalesce(container_name, '') AS container_name, coalesce(container_image, '') AS container_image, count(*) AS event_count
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND (container_image IS NOT NULL AND container_image <> '') AND endpoint_type IS DISTINCT FROM 'kubernetes node'
  GROUP BY ALL
),
c AS (
  SELECT count(*) FILTER (WHERE (cluster_name IS NOT NULL AND cluster_name <> '')) AS cluster_events,
         count(*) FILTER (WHERE (container_image IS NOT NULL AND container_image <> '') AND endpoint_type IS DISTINCT FROM 'kubernetes node') AS standalone_events
  FROM telemetry WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
)
SELECT cluster_events, standalone_events, (SELECT count(*) FROM evidence) AS evidence_groups,
       standalone_events > 0 AS misses_containers
FROM c
