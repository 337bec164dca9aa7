-- New alerts per account, product and name, with their busiest 24 hours.
WITH n AS (SELECT account_id, detection_product, name, detected_at FROM alerts WHERE status = 'NEW'),
spans AS (
  SELECT *, count(*) OVER (PARTITION BY account_id, detection_product, name ORDER BY detected_at
                           RANGE BETWEEN CURRENT ROW AND INTERVAL '23:59:59.999999' FOLLOWING) AS within
  FROM n
)
SELECT account_id, detection_product, name, count(*) AS alerts, max(within) AS peak_alerts,
       arg_min(detected_at, (-within, detected_at)) AS peak_start
FROM spans GROUP BY account_id, detection_product, name
