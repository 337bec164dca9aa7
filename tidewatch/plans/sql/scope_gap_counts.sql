-- Events with a cluster name, and standalone-container events (null endpoint type counts as not a node).
SELECT count(*) FILTER (WHERE (cluster_name IS NOT NULL AND cluster_name <> '')) AS cluster_events,
       count(*) FILTER (WHERE (container_image IS NOT NULL AND container_image <> '') AND endpoint_type IS DISTINCT FROM 'kubernetes node') AS standalone_events
FROM telemetry WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
