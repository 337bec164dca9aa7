-- Report rows from event pages; a top-level key wins over the attribute of that name.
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
  END AS error FROM api_pages WHERE kind = 'events') WHERE error IS NULL
),
idx AS (SELECT page_id, body, unnest(range(CAST(json_array_length(body, '$.matches') AS BIGINT))) AS i FROM usable),
m AS (SELECT page_id, CAST(i + 1 AS INTEGER) AS match_no, json_extract(body, '$.matches[' || i || ']') AS m FROM idx)
SELECT page_id, match_no,
       make_timestamp(CAST(CAST(json_extract_string(m, '$.timestamp') AS HUGEINT) // 1000 AS BIGINT)) AT TIME ZONE 'UTC' AS ts,
       CASE WHEN json_type(m, '$."endpoint.name"') IS NOT NULL THEN json_extract_string(m, '$."endpoint.name"')
            ELSE json_extract_string(m, '$.attributes."endpoint.name"') END AS endpoint_name,
       CASE WHEN json_type(m, '$."agent.uuid"') IS NOT NULL THEN json_extract_string(m, '$."agent.uuid"')
            ELSE json_extract_string(m, '$.attributes."agent.uuid"') END AS agent_uuid,
       CASE WHEN json_type(m, '$."k8sCluster.containerImage"') IS NOT NULL THEN json_extract_string(m, '$."k8sCluster.containerImage"')
            ELSE json_extract_string(m, '$.attributes."k8sCluster.containerImage"') END AS container_image,
       CASE WHEN json_type(m, '$."k8sCluster.containerImage.sha256"') IS NOT NULL THEN json_extract_string(m, '$."k8sCluster.containerImage.sha256"')
            ELSE json_extract_string(m, '$.attributes."k8sCluster.containerImage.sha256"') END AS container_image_sha256,
       CASE WHEN json_type(m, '$."k8sCluster.containerLabels"') IS NOT NULL THEN json_extract_string(m, '$."k8sCluster.containerLabels"')
            ELSE json_extract_string(m, '$.attributes."k8sCluster.containerLabels"') END AS container_labels,
       CASE WHEN json_type(m, '$."k8sCluster.containerName"') IS NOT NULL THEN json_extract_string(m, '$."k8sCluster.containerName"')
            ELSE json_extract_string(m, '$.attributes."k8sCluster.containerName"') END AS container_name,
       CASE WHEN json_type(m, '$."k8sCluster.name"') IS NOT NULL THEN json_extract_string(m, '$."k8sCluster.name"')
            ELSE json_extract_string(m, '$.attributes."k8sCluster.name"') END AS cluster_name,
       CASE WHEN json_type(m, '$."k8sCluster.namespace"') IS NOT NULL THEN json_extract_string(m, '$."k8sCluster.namespace"')
            ELSE json_extract_string(m, '$.attributes."k8sCluster.namespace"') END AS namespace,
       CASE WHEN json_type(m, '$."k8sCluster.podLabels"') IS NOT NULL THEN json_extract_string(m, '$."k8sCluster.podLabels"')
            ELSE json_extract_string(m, '$.attributes."k8sCluster.podLabels"') END AS pod_labels,
       CASE WHEN json_type(m, '$."k8sCluster.podName"') IS NOT NULL THEN json_extract_string(m, '$."k8sCluster.podName"')
            ELSE json_extract_string(m, '$.attributes."k8sCluster.podName"') END AS pod_name
FROM m
