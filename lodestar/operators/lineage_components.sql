-- Weakly connected components labelled by their smallest node id.
WITH e AS (SELECT DISTINCT unnest(parents) AS source_id, asset_id AS target_id FROM assets),
edges AS (SELECT source_id, target_id, source_id IN (SELECT asset_id FROM assets) AS parent_known FROM e WHERE source_id IS NOT NULL),
u AS (SELECT source_id AS a, target_id AS b FROM edges UNION SELECT target_id, source_id FROM edges),
nodes AS (SELECT asset_id AS n FROM assets UNION SELECT source_id FROM edges UNION SELECT target_id FROM edges),
reach AS (SELECT * FROM (WITH RECURSIVE q(n, m) AS (SELECT n, n FROM nodes UNION SELECT q.n, u.b FROM q JOIN u ON q.m = u.a) SELECT * FROM q))
SELECT n AS node_id, min(m::BLOB)::VARCHAR AS component_id FROM reach GROUP BY n
