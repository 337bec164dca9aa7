-- Events by event type and endpoint type; null and blank are one key ''.
SELECT coalesce(event_type, '') AS event_type, coalesce(endpoint_type, '') AS endpoint_type, count(*) AS event_count
FROM telemetry
WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00'
GROUP BY 1, 2
