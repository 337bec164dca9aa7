-- Dry-run resolve of the matched alerts: their fields before any change and 'would-resolve'.
WITH matched AS (
  SELECT * FROM alerts
  WHERE account_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account') AND detection_product = 'Identity' AND status = 'NEW'
)
SELECT id, name, detected_at, status, analyst_verdict, detection_product, severity, 'would-resolve' AS outcome FROM matched
