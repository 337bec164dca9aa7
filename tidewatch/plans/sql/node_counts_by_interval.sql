-- Node process creations per agent per day anchored at the window start.
SELECT coalesce(agent_uuid, '') AS agent_uuid,
       TIMESTAMPTZ '2026-03-02 00:17:00+00' + to_hours(24 * ((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:17:00+00')) // 86400000000)) AS interval_start,
       count(*) AS event_count
FROM telemetry
WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND event_type = 'Process Creation' AND endpoint_type = 'kubernetes node'
GROUP BY 1, 2
