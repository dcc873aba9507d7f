-- Neighbourhood of stg_payments: itself, downstream and upstream nodes with layer.
WITH e AS (SELECT DISTINCT unnest(parents) AS source_id, asset_id AS target_id FROM assets),
edges AS (SELECT source_id, target_id, source_id IN (SELECT asset_id FROM assets) AS parent_known FROM e WHERE source_id IS NOT NULL),
r AS (SELECT * FROM (WITH RECURSIVE p(start_id, node_id, distance) AS (
        SELECT source_id, target_id, 1 FROM edges
        UNION SELECT p.start_id, edges.target_id, p.distance + 1 FROM p JOIN edges ON p.node_id = edges.source_id
        WHERE p.distance < 40)
      SELECT start_id, node_id, min(distance)::INT AS distance FROM p WHERE start_id <> node_id GROUP BY ALL))
SELECT v.node_id, v.direction, v.distance, a.layer FROM (
  SELECT 'stg_payments' AS node_id, 'self' AS direction, 0 AS distance
  UNION ALL SELECT node_id, 'down', distance FROM r WHERE start_id = 'stg_payments'
  UNION ALL SELECT start_id, 'up', distance FROM r WHERE node_id = 'stg_payments') v
LEFT JOIN assets a ON a.asset_id = v.node_id
