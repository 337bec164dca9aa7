-- Per container column of the scope-all report: populated rows, total rows, all-blank flag.
WITH rows_all AS (
  SELECT * FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND container_image IS NOT NULL AND container_image <> ''
),
wide AS (
  SELECT count(*) AS total,
  count(*) FILTER (WHERE container_image IS NOT NULL AND container_image <> '') AS p_container_image,
  count(*) FILTER (WHERE container_image_sha256 IS NOT NULL AND container_image_sha256 <> '') AS p_container_image_sha256,
  count(*) FILTER (WHERE container_labels IS NOT NULL AND container_labels <> '') AS p_container_labels,
  count(*) FILTER (WHERE container_name IS NOT NULL AND container_name <> '') AS p_container_name,
  count(*) FILTER (WHERE cluster_name IS NOT NULL AND cluster_name <> '') AS p_cluster_name,
  count(*) FILTER (WHERE namespace IS NOT NULL AND namespace <> '') AS p_namespace,
  count(*) FILTER (WHERE pod_labels IS NOT NULL AND pod_labels <> '') AS p_pod_labels,
  count(*) FILTER (WHERE pod_name IS NOT NULL AND pod_name <> '') AS p_pod_name
  FROM rows_all
),
long AS (
  SELECT 'container_image' AS "column", p_container_image AS populated FROM wide
  UNION ALL SELECT 'container_image_sha256' AS "column", p_container_image_sha256 AS populated FROM wide
  UNION ALL SELECT 'container_labels' AS "column", p_container_labels AS populated FROM wide
  UNION ALL SELECT 'container_name' AS "column", p_container_name AS populated FROM wide
  UNION ALL SELECT 'cluster_name' AS "column", p_cluster_name AS populated FROM wide
  UNION ALL SELECT 'namespace' AS "column", p_namespace AS populated FROM wide
  UNION ALL SELECT 'pod_labels' AS "column", p_pod_labels AS populated FROM wide
  UNION ALL SELECT 'pod_name' AS "column", p_pod_name AS populated FROM wide
)
SELECT l."column", l.populated, w.total,
       (w.total > 0 AND p_container_image + p_container_image_sha256 + p_container_labels + p_container_name + p_cluster_name + p_namespace + p_pod_labels + p_pod_name = 0) AS all_blank
FROM long l, wide w
