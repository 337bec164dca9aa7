-- Alert rows from alert pages; null edges and null nodes give no row.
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
  END AS error FROM api_pages WHERE kind = 'alerts') WHERE error IS NULL
),
idx AS (SELECT page_id, body, unnest(range(CAST(json_array_length(body, '$.data.alerts.edges') AS BIGINT))) AS i FROM usable),
e AS (SELECT page_id, i, json_extract(body, '$.data.alerts.edges[' || i || '].node') AS node FROM idx)
SELECT page_id, CAST(i + 1 AS INTEGER) AS edge_no,
       json_extract_string(node, '$.id') AS id, json_extract_string(node, '$.name') AS name,
       TRY_CAST(json_extract_string(node, '$.detectedAt') AS TIMESTAMPTZ) AS detected_at,
       json_extract_string(node, '$.status') AS status,
       json_extract_string(node, '$.analystVerdict') AS analyst_verdict,
       json_extract_string(node, '$.detectionProduct') AS detection_product,
       json_extract_string(node, '$.severity') AS severity,
       json_extract_string(node, '$.asset.name') AS asset_name
FROM e WHERE node IS NOT NULL AND json_type(node) <> 'NULL'
