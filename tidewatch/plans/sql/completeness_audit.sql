-- Per run: slices kept after replacement, rows, still-truncated slices, omitted events, covered window.
WITH s AS (
  SELECT DISTINCT run_id, slice_start, slice_end, depth, row_count, matching_events, omitted_events FROM slice_log
),
kept AS (
  SELECT * FROM s
  WHERE NOT EXISTS (
    SELECT 1 FROM s i WHERE i.run_id = s.run_id AND i.depth > s.depth
      AND i.slice_start >= s.slice_start AND i.slice_end <= s.slice_end)
)
SELECT k.run_id, count(*) AS slices, sum(k.row_count)::BIGINT AS rows,
       count(*) FILTER (WHERE k.omitted_events > 0) AS truncated_slices,
       sum(k.omitted_events)::BIGINT AS omitted_events,
       (SELECT min(slice_start) FROM s WHERE s.run_id = k.run_id) AS window_start,
       (SELECT max(slice_end) FROM s WHERE s.run_id = k.run_id) AS window_end
FROM kept k GROUP BY k.run_id
