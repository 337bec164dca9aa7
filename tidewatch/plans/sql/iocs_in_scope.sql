-- Threat-intel indicators visible from the target account: tenant, the account and below.
WITH RECURSIVE closure(scope_id, ancestor_id, distance) AS (
  SELECT scope_id, scope_id, 0 FROM scopes
  UNION ALL
  SELECT c.scope_id, s.parent_id, c.distance + 1
  FROM closure c JOIN scopes s ON s.scope_id = c.ancestor_id
  WHERE s.parent_id IN (SELECT scope_id FROM scopes)
),
visible AS (
  SELECT ancestor_id AS scope_id FROM closure WHERE scope_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account')
  UNION SELECT scope_id FROM closure WHERE ancestor_id IN (SELECT scope_id FROM scopes WHERE scope_name = 'Account 03' AND scope_type = 'account')
)
SELECT ioc_id, value, type, source, name, scope_type, scope_id FROM iocs
WHERE scope_id IN (SELECT scope_id FROM visible)
