-- The 25 largest evidence groups with rank and the number of groups left over.
WITH evidence AS (
  SELECT coalesce(endpoint_name, '') AS endpoint_name, coalesce(endpoint_type, '') AS endpoint_type, coalesce(cluster_name, '') AS cluster_name, coalesce(namespace, '') AS namespace, coalesce(pod_name, '') AS pod_name, coalesce(container_name, '') AS container_name, coalesce(container_image, '') AS container_image, count(*) AS event_count
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND (container_image IS NOT NULL AND container_image <> '') AND endpoint_type IS DISTINCT FROM 'kubernetes node'
  GROUP BY ALL
),
ranked AS (
  SELECT row_number() OVER (ORDER BY event_count DESC, endpoint_name ASC, endpoint_type ASC, cluster_name ASC, namespace ASC, pod_name ASC, container_name ASC, container_image ASC) AS rn, *
  FROM evidence
)
SELECT CAST(rn AS INTEGER) AS rank, endpoint_name, endpoint_type, cluster_name, namespace, pod_name, container_name, container_image, event_count,
       (SELECT count(*) FROM evidence) - (SELECT least(count(*), 25) FROM evidence) AS groups_left
FROM ranked WHERE rn <= 25
