-- Manifest of the flagship report run: window, scope, totals and rows per output file.
WITH counts AS (
  SELECT coalesce(agent_uuid, '') AS agent_uuid, count(*) AS event_count
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
    AND event_type = 'Process Creation' AND endpoint_type = 'kubernetes node'
  GROUP BY 1
),
report AS (
  SELECT c.event_count
  FROM telemetry t LEFT JOIN counts c ON coalesce(t.agent_uuid, '') = c.agent_uuid
  WHERE t.ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND t.ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
    AND t.cluster_name IS NOT NULL AND t.cluster_name <> ''
),
totals AS (
  SELECT (SELECT count(*) FROM counts) AS node_keys, count(*) AS report_rows,
         count(*) FILTER (WHERE event_count IS NULL) AS unmatched_rows
  FROM report
)
SELECT 'container_report' AS command,
       TIMESTAMPTZ '2026-03-02 00:17:00+00' AS window_start,
       TIMESTAMPTZ '2026-03-28 00:00:00+00' AS window_end,
       'k8s' AS scope,
       MAP {'node_keys': node_keys, 'report_rows': report_rows, 'unmatched_rows': unmatched_rows} AS totals,
       MAP {'k8s_node_process_counts.csv': node_keys, 'k8s_container_report.csv': report_rows} AS outputs
FROM totals
