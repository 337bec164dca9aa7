-- One row per cell of tabular pages: column name, cell text and numeric value, specials decoded.
WITH usable AS (
  SELECT page_id, body FROM (SELECT *, CASE
    WHEN http_status <> 200 THEN 'http'
    WHEN NOT json_valid(body) THEN 'unparsable'
    WHEN json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') > 0 THEN 'errors'
    WHEN kind IN ('events', 'table') AND (json_extract_string(body, '$.status') IS NULL
         OR NOT starts_with(json_extract_string(body, '$.status'), 'success')) THEN 'status'
    WHEN kind IN ('restrictions', 'iocs', 'alerts', 'actions')
         AND (json_type(body, '$.data') IS NULL OR json_type(body, '$.data') = 'NULL') THEN 'no-data'
    WHEN kind = 'actions' AND json_extract_string(body, '$.data.alertTriggerActions.__typename') = 'TriggerActionsError' THEN 'rejected'
    WHEN kind = 'table' AND NOT coalesce(list_contains(
         CASE WHEN json_type(body, '$.columns') = 'ARRAY' THEN json_extract_string(body, '$.columns[*].name') END,
         'agent.uuid'), false) THEN 'missing-column'
  END AS error FROM api_pages WHERE kind = 'table') WHERE error IS NULL
),
r AS (SELECT page_id, body, unnest(range(CAST(json_array_length(body, '$.values') AS BIGINT))) AS r FROM usable),
c AS (SELECT page_id, body, r, unnest(range(CAST(json_array_length(body, '$.values[' || r || ']') AS BIGINT))) AS c FROM r),
cells AS (
  SELECT page_id, r, c, json_extract(body, '$.values[' || r || '][' || c || ']') AS cell,
         json_extract_string(body, '$.columns[' || c || '].name') AS column_name
  FROM c
)
SELECT page_id, CAST(r + 1 AS INTEGER) AS row_no, column_name,
       CASE WHEN json_type(cell) = 'OBJECT' AND json_extract_string(cell, '$.special') IS NOT NULL
            THEN json_extract_string(cell, '$.special') ELSE json_extract_string(cell, '$') END AS cell,
       CASE json_extract_string(cell, '$.special')
            WHEN '+infinity' THEN CAST('inf' AS DOUBLE) WHEN '-infinity' THEN CAST('-inf' AS DOUBLE)
            WHEN 'NaN' THEN CAST('nan' AS DOUBLE)
            ELSE CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(cell, '$') AS DOUBLE) END
       END AS cell_double
FROM cells
