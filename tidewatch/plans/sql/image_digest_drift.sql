-- Images with at least two digests, one row per image and digest.
WITH pairs AS (
  SELECT container_image, container_image_sha256 AS digest, count(*) AS events,
         min(ts) AS first_seen, max(ts) AS last_seen
  FROM telemetry
  WHERE ts >= TIMESTAMPTZ '2026-03-02 00:17:00+00' AND ts < TIMESTAMPTZ '2026-03-28 00:00:00+00' AND (container_image IS NOT NULL AND container_image <> '') AND (container_image_sha256 IS NOT NULL AND container_image_sha256 <> '')
  GROUP BY 1, 2
)
SELECT * FROM pairs
WHERE container_image IN (SELECT container_image FROM pairs GROUP BY 1 HAVING count(*) >= 2)
