-- Hourly events per cluster, each hour closed to rows that arrive two hours or more after its end.
SELECT date_trunc('hour', ts) AS hour_start, cluster_name, count(*) AS events
FROM telemetry
WHERE cluster_name <> '' AND ingested_at < date_trunc('hour', ts) + INTERVAL 3 HOUR
GROUP BY ALL
