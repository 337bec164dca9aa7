-- All alerts projected to id, name, status, asset and notes as JSON text, and a missing field.
SELECT id, coalesce(name, '') AS name, coalesce(status, '') AS status,
       coalesce(CAST(to_json(asset) AS VARCHAR), '') AS asset, coalesce(CAST(to_json(notes) AS VARCHAR), '') AS notes,
       '' AS ticket
FROM alerts
