-- Container images in the window: digests, clusters, agents, events, first and last seen.
SELECT container_image,
       coalesce(list_sort(list(DISTINCT container_image_sha256) FILTER (WHERE (container_image_sha256 IS NOT NULL AND container_image_sha256 <> ''))), []) AS digests,
       coalesce(list_sort(list(DISTINCT cluster_name) FILTER (WHERE (cluster_name IS NOT NULL AND cluster_name <> ''))), []) AS clusters,
       count(DISTINCT agent_uuid) FILTER (WHERE (agent_uuid IS NOT NULL AND agent_uuid <> '')) AS agents,
       count(*) AS events, min(ts) AS first_seen, max(ts) AS last_seen
FROM telemetry
WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND (container_image IS NOT NULL AND container_image <> '')
GROUP BY container_image
