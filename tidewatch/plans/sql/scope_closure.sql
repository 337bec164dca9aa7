-- Every scope with itself and each scope above it, with the distance.
WITH RECURSIVE closure(scope_id, ancestor_id, distance) AS (
  SELECT scope_id, scope_id, 0 FROM scopes
  UNION ALL
  SELECT c.scope_id, s.parent_id, c.distance + 1
  FROM closure c JOIN scopes s ON s.scope_id = c.ancestor_id
  WHERE s.parent_id IN (SELECT scope_id FROM scopes)
)
SELECT scope_id, ancestor_id, CAST(distance AS INTEGER) AS distance FROM closure
