-- Distinct lineage edges from parent lists.
WITH e AS (SELECT DISTINCT unnest(parents) AS source_id, asset_id AS target_id FROM assets),
edges AS (SELECT source_id, target_id, source_id IN (SELECT asset_id FROM assets) AS parent_known FROM e WHERE source_id IS NOT NULL)
SELECT * FROM edges
