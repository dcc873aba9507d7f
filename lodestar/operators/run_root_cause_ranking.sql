-- Likely origins of each run's findings, scored and ranked.
WITH e AS (SELECT DISTINCT unnest(parents) AS source_id, asset_id AS target_id FROM assets),
edges AS (SELECT source_id, target_id, source_id IN (SELECT asset_id FROM assets) AS parent_known FROM e WHERE source_id IS NOT NULL),
r AS (SELECT * FROM (WITH RECURSIVE p(start_id, node_id, distance) AS (
        SELECT source_id, target_id, 1 FROM edges
        UNION SELECT p.start_id, edges.target_id, p.distance + 1 FROM p JOIN edges ON p.node_id = edges.source_id
        WHERE p.distance < 40)
      SELECT start_id, node_id, min(distance)::INT AS distance FROM p WHERE start_id <> node_id GROUP BY ALL)),
f AS (SELECT DISTINCT ON (finding_id) * FROM findings ORDER BY finding_id),
per AS (SELECT run_id, dataset_id, count(DISTINCT kind) AS kinds,
               bool_or(kind IN ('schema_drift', 'quality_failure', 'pipeline_failure')) AS direct,
               bool_or(severity = 'critical') AS crit FROM f GROUP BY ALL),
o AS (SELECT run_id, count(*) AS n FROM per GROUP BY run_id),
inside AS (SELECT a.run_id, a.dataset_id AS s, b.dataset_id AS t FROM per a JOIN r ON r.start_id = a.dataset_id
           JOIN per b ON b.run_id = a.run_id AND b.dataset_id = r.node_id),
sc AS (SELECT p.run_id, p.dataset_id,
         round_even(25 * CASE WHEN EXISTS (SELECT 1 FROM inside i WHERE i.run_id = p.run_id AND i.t = p.dataset_id) THEN 0.25 ELSE 1.0 END, 1)::DOUBLE AS upstream_position,
         round_even(30.0 * (1 + (SELECT count(*) FROM inside i WHERE i.run_id = p.run_id AND i.s = p.dataset_id)) / o.n, 1)::DOUBLE AS paths_explained,
         round_even(20 * CASE WHEN direct THEN 1.0 ELSE 0.65 END, 1)::DOUBLE AS direct_evidence,
         round_even(15 * least(1.0, kinds / 3.0), 1)::DOUBLE AS monitor_types,
         round_even(10 * CASE WHEN crit THEN 1.0 ELSE 0.6 END, 1)::DOUBLE AS severity_signal
       FROM per p JOIN o USING (run_id))
SELECT *, round_even(upstream_position + paths_explained + direct_evidence + monitor_types + severity_signal, 1) AS score,
       row_number() OVER (PARTITION BY run_id ORDER BY round_even(upstream_position + paths_explained + direct_evidence + monitor_types + severity_signal, 1) DESC, dataset_id::BLOB)::INT AS rank
FROM sc
