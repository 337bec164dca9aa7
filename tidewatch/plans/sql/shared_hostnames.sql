-- Host names reported by two or more agents in the window.
SELECT endpoint_name, count(DISTINCT agent_uuid) AS agents, count(*) AS events
FROM telemetry
WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND endpoint_name IS NOT NULL AND endpoint_name <> '' AND agent_uuid IS NOT NULL AND agent_uuid <> ''
GROUP BY endpoint_name HAVING count(DISTINCT agent_uuid) >= 2
