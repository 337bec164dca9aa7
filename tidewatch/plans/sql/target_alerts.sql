-- Matched, non-empty ids within the target account's scope ids.
WITH matched AS (
  SELECT * FROM alerts
  WHERE account_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account') AND detection_product = 'Identity' AND status = 'NEW'
)
SELECT DISTINCT id FROM matched WHERE id <> '' AND account_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account')
