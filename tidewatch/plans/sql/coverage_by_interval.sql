-- Daily Kubernetes, ECS, image and standalone event counts, empty days included.
WITH days AS (
  SELECT i, TIMESTAMPTZ '2026-03-02 00:17:00+00' + to_hours(24 * i) AS interval_start,
         least(TIMESTAMPTZ '2026-03-02 00:17:00+00' + to_hours(24 * (i + 1)), TIMESTAMPTZ '2026-03-28 00:00:00+00') AS interval_end
  FROM range(0, 26) r(i)
),
counts AS (
  SELECT (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:17:00+00')) // 86400000000 AS i,
         count(*) FILTER (WHERE cluster_name IS NOT NULL AND cluster_name <> '') AS k8s_events,
         count(*) FILTER (WHERE task_cluster IS NOT NULL AND task_cluster <> '') AS ecs_events,
         count(*) FILTER (WHERE container_image IS NOT NULL AND container_image <> '') AS image_events,
         count(*) FILTER (WHERE container_image IS NOT NULL AND container_image <> ''
                          AND endpoint_type IS DISTINCT FROM 'kubernetes node') AS standalone_events
  FROM telemetry WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
  GROUP BY 1
)
SELECT d.interval_start, d.interval_end,
       coalesce(c.k8s_events, 0) AS k8s_events, coalesce(c.ecs_events, 0) AS ecs_events,
       coalesce(c.image_events, 0) AS image_events, coalesce(c.standalone_events, 0) AS standalone_events
FROM days d LEFT JOIN counts c ON d.i = c.i
