-- One row per non-null blocklist record of listing pages.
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
  END AS error FROM api_pages WHERE kind = 'restrictions') WHERE error IS NULL
),
idx AS (SELECT page_id, body, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i FROM usable),
recs AS (SELECT page_id, i, json_extract(body, '$.data[' || i || ']') AS rec FROM idx)
SELECT page_id, CAST(i + 1 AS INTEGER) AS record_no, json_extract_string(rec, '$."id"') AS id, json_extract_string(rec, '$."value"') AS value, json_extract_string(rec, '$."sha256Value"') AS sha256_value, json_extract_string(rec, '$."osType"') AS os_type, json_extract_string(rec, '$."type"') AS type, json_extract_string(rec, '$."scopePath"') AS scope_path, json_extract_string(rec, '$."scopeName"') AS scope_name, json_extract_string(rec, '$."source"') AS source, json_extract_string(rec, '$."description"') AS description, json_extract_string(rec, '$."createdAt"') AS created_at, json_extract_string(rec, '$."userName"') AS user_name
FROM recs WHERE json_type(rec) <> 'NULL'
