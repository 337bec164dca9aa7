-- Result per matched alert and action: status to RESOLVED, verdict to FALSE_POSITIVE, a note.
WITH matched AS (
  SELECT * FROM alerts
  WHERE account_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account') AND detection_product = 'Identity' AND status = 'NEW'
)
SELECT id AS alert_id, 'alert/statusUpdate' AS action_id,
       CASE WHEN status = 'RESOLVED' THEN 'skip' ELSE 'success' END AS result FROM matched
UNION ALL
SELECT id, 'alert/analystVerdictUpdate',
       CASE WHEN analyst_verdict = 'FALSE_POSITIVE' THEN 'skip' ELSE 'success' END FROM matched
UNION ALL
SELECT id, 'alert/addNote', 'success' FROM matched
