-- Long rows of alert id, action id and result from bulk-action responses.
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
  END AS error FROM api_pages WHERE kind = 'actions') WHERE error IS NULL
),
a AS (SELECT page_id, body, unnest(range(CAST(json_array_length(body, '$.data.alertTriggerActions.actions') AS BIGINT))) AS a FROM usable),
l AS (
  SELECT page_id, json_extract(body, '$.data.alertTriggerActions.actions[' || a || ']') AS act, unnest(['success', 'failure', 'skip']) AS result
  FROM a
),
ids AS (
  SELECT page_id, json_extract_string(act, '$.actionId') AS action_id, result,
         unnest(range(CAST(coalesce(CASE WHEN json_type(act, '$.' || result) = 'ARRAY' THEN json_array_length(act, '$.' || result) END, 0) AS BIGINT))) AS k,
         act
  FROM l
)
SELECT page_id, action_id, json_extract_string(act, '$.' || result || '[' || k || '].id') AS alert_id, result
FROM ids
