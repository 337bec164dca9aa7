-- Matched ids in code-point order, numbered and cut into batches of 250.
WITH matched AS (
  SELECT * FROM alerts
  WHERE account_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account') AND detection_product = 'Identity' AND status = 'NEW'
),
numbered AS (SELECT id, row_number() OVER (ORDER BY id) AS pos FROM (SELECT DISTINCT id FROM matched))
SELECT id, pos, CAST((pos - 1) // 250 + 1 AS INTEGER) AS batch_no FROM numbered
