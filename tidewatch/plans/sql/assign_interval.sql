-- Report rows per non-empty 6-hour interval anchored at the window start.
WITH r AS (
  SELECT (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:17:00+00')) // 21600000000 AS interval_no
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND cluster_name IS NOT NULL AND cluster_name <> ''
)
SELECT CAST(interval_no AS INTEGER) AS interval_no,
       TIMESTAMPTZ '2026-03-02 00:17:00+00' + to_hours(6 * interval_no) AS interval_start,
       strftime((TIMESTAMPTZ '2026-03-02 00:17:00+00' + to_hours(6 * interval_no)) AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') AS interval_stamp,
       count(*) AS report_rows
FROM r GROUP BY interval_no
