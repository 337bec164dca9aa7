-- Actions that got more than one distinct result for one alert in one run.
SELECT run_id, alert_id, action_id, list_sort(list(DISTINCT result)) AS results, count(*) AS rows
FROM action_results GROUP BY run_id, alert_id, action_id
HAVING count(DISTINCT result) > 1
