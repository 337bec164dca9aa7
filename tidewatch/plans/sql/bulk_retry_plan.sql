-- Actions of bulk runs that failed or were never confirmed for an alert, in batches of 250 alerts per run.
WITH r AS (SELECT DISTINCT run_id, alert_id FROM action_results WHERE alert_id IN (SELECT id FROM alerts)),
due AS (
  SELECT r.run_id, r.alert_id, a.action_id,
         CASE WHEN count(x.result) = 0 THEN 'missing' WHEN bool_or(x.result = 'failure') THEN 'failed' END AS reason
  FROM r JOIN (SELECT DISTINCT run_id, action_id FROM action_results) a ON a.run_id = r.run_id
  LEFT JOIN action_results x ON x.run_id = r.run_id AND x.alert_id = r.alert_id AND x.action_id = a.action_id
  GROUP BY ALL
)
SELECT run_id, alert_id, action_id, reason,
       CAST((dense_rank() OVER (PARTITION BY run_id ORDER BY alert_id) - 1) // 250 + 1 AS BIGINT) AS batch_no
FROM due WHERE reason IS NOT NULL
