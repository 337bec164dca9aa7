-- Action results for alert ids the alerts table does not hold.
SELECT alert_id, count(*) AS rows, count(DISTINCT run_id) AS runs
FROM action_results WHERE alert_id NOT IN (SELECT id FROM alerts WHERE id IS NOT NULL)
GROUP BY alert_id
