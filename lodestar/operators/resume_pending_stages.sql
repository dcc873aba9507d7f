-- Core assets not yet committed for each batch with a non-rejected run.
WITH core AS (SELECT asset_id FROM assets WHERE NOT regexp_matches(asset_id, '_[0-9]')),
b AS (SELECT DISTINCT batch_id FROM run_log WHERE status <> 'rejected'),
done AS (SELECT DISTINCT batch_id, s.asset AS asset_id FROM (SELECT batch_id, unnest(stages) AS s FROM run_log) WHERE s.status = 'succeeded')
SELECT b.batch_id, core.asset_id FROM b, core
WHERE (b.batch_id, core.asset_id) NOT IN (SELECT (batch_id, asset_id) FROM done)
