-- Stage counts, duration and root-asset records per run.
WITH s AS (SELECT run_id, unnest(stages) AS s FROM run_log),
roots AS (SELECT asset_id FROM assets WHERE len(parents) = 0)
SELECT r.run_id,
  (SELECT count(*) FROM s WHERE s.run_id = r.run_id)::INT AS stages_total,
  (SELECT count(*) FROM s WHERE s.run_id = r.run_id AND s.s.status = 'succeeded')::INT AS stages_succeeded,
  (SELECT count(*) FROM s WHERE s.run_id = r.run_id AND s.s.status = 'failed')::INT AS stages_failed,
  coalesce((SELECT sum(s.s.duration_ms) FROM s WHERE s.run_id = r.run_id), 0)::BIGINT AS duration_ms,
  coalesce((SELECT sum(s.s.rows) FROM s WHERE s.run_id = r.run_id AND s.s.asset IN (SELECT asset_id FROM roots)), 0)::BIGINT AS records
FROM run_log r
