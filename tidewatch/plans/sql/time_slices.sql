-- 60-minute slices from the window start, the last clipped, with report rows per slice.
WITH slices AS (
  SELECT CAST(i AS INTEGER) AS slice_no,
         TIMESTAMPTZ '2026-03-02 00:17:00+00' + to_minutes(60 * i) AS slice_start,
         least(TIMESTAMPTZ '2026-03-02 00:17:00+00' + to_minutes(60 * (i + 1)), TIMESTAMPTZ '2026-03-28 00:00:00+00') AS slice_end
  FROM range(0, 624) r(i)
),
counts AS (
  SELECT (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:17:00+00')) // 3600000000 AS slice_no, count(*) AS n
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND cluster_name IS NOT NULL AND cluster_name <> ''
  GROUP BY 1
)
SELECT s.slice_no, s.slice_start, s.slice_end, coalesce(c.n, 0) AS report_rows
FROM slices s LEFT JOIN counts c ON s.slice_no = c.slice_no
