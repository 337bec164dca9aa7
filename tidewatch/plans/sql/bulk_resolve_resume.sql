-- Final state of the matched alerts after a resumed resolve-and-note run.
WITH matched AS (
  SELECT * FROM alerts
  WHERE account_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account') AND detection_product = 'Identity' AND status = 'NEW'
)
SELECT id, 'RESOLVED' AS status, CAST(len(list_filter(coalesce(notes, []), lambda x: x = 'closed in bulk')) + 1 AS INTEGER) AS note_count,
       'resolved' AS outcome
FROM matched
