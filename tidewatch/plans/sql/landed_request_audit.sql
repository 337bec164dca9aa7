-- Landed requests: pages lost or in error, events left out, and whether the last page is the end.
WITH read AS (SELECT *, CASE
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
  END AS error FROM api_pages),
usable AS (SELECT * FROM read WHERE error IS NULL QUALIFY row_number() OVER (PARTITION BY request_id, kind, page_no ORDER BY page_id DESC) = 1),
all_pages AS (SELECT request_id, kind, max(page_no) AS pages FROM api_pages GROUP BY ALL),
t AS (
  SELECT a.request_id, a.kind, a.pages, a.pages - count(u.page_no) AS lost_pages,
         CAST(coalesce(sum(CASE WHEN a.kind = 'table' THEN TRY_CAST(json_extract_string(u.body, '$.omittedEvents') AS BIGINT) END), 0) AS BIGINT) AS omitted_events,
         coalesce(bool_or(u.page_no = a.pages AND CASE
           WHEN a.kind = 'events' THEN coalesce(json_array_length(u.body, '$.matches'), 0) = 0
           WHEN a.kind IN ('restrictions', 'iocs') THEN coalesce(json_extract_string(u.body, '$.pagination.nextCursor'), '') = ''
           WHEN a.kind = 'alerts' THEN coalesce(json_extract_string(u.body, '$.data.alerts.pageInfo.hasNextPage'), '') <> 'true'
           ELSE true END), false) AS ended
  FROM all_pages a LEFT JOIN usable u ON u.request_id = a.request_id AND u.kind = a.kind GROUP BY a.request_id, a.kind, a.pages
)
SELECT *, ended AND lost_pages = 0 AND omitted_events = 0 AS complete FROM t
