-- Matched alerts' report fields with the folded outcome.
WITH matched AS (
  SELECT * FROM alerts
  WHERE account_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account') AND detection_product = 'Identity' AND status = 'NEW'
),
folded AS (
  SELECT m.id,
         CASE max(CASE r.result WHEN 'failure' THEN 3 WHEN 'skip' THEN 2 WHEN 'success' THEN 1 END)
              WHEN 3 THEN 'failed' WHEN 2 THEN 'skipped' WHEN 1 THEN 'resolved' ELSE 'unknown' END AS outcome
  FROM matched m LEFT JOIN action_results r ON r.alert_id = m.id
  GROUP BY m.id
)
SELECT m.id, m.name, m.detected_at, m.status, m.analyst_verdict, m.detection_product, m.severity, f.outcome
FROM matched m JOIN folded f ON f.id = m.id
