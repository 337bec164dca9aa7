-- Alerts and the oldest detection per account, status, severity and product.
SELECT account_id, status, severity, detection_product, count(*) AS alerts, min(detected_at) AS oldest_detected_at
FROM alerts GROUP BY ALL
