-- Mean health, start and records of the newest 24 completed runs, oldest first.
WITH f AS (SELECT DISTINCT ON (finding_id) * FROM findings ORDER BY finding_id),
c AS (SELECT *, CASE kind WHEN 'schema_drift' THEN 'schema' WHEN 'volume' THEN 'volume' WHEN 'duplicates' THEN 'uniqueness'
                WHEN 'null_spike' THEN 'completeness' WHEN 'distribution_drift' THEN 'distribution' WHEN 'numeric_drift' THEN 'distribution'
                WHEN 'freshness' THEN 'freshness' WHEN 'pipeline_failure' THEN 'freshness' ELSE 'validity' END AS comp FROM f),
a AS (SELECT dataset_id, run_id, bool_or(severity = 'critical') AS crit,
        0.20 * CASE WHEN bool_or(comp = 'freshness') THEN 30 ELSE 100 END + 0.15 * CASE WHEN bool_or(comp = 'completeness') THEN 30 ELSE 100 END
      + 0.15 * CASE WHEN bool_or(comp = 'validity') THEN 30 ELSE 100 END + 0.10 * CASE WHEN bool_or(comp = 'uniqueness') THEN 30 ELSE 100 END
      + 0.15 * CASE WHEN bool_or(comp = 'schema') THEN 30 ELSE 100 END + 0.10 * CASE WHEN bool_or(comp = 'volume') THEN 30 ELSE 100 END
      + 0.15 * CASE WHEN bool_or(comp = 'distribution') THEN 30 ELSE 100 END AS w
      FROM c GROUP BY dataset_id, run_id),
scores AS (SELECT dataset_id, run_id, round_even(least(CASE WHEN crit THEN 49.0 ELSE 79.0 END, w)::DOUBLE, 1) AS health FROM a),
runs AS (SELECT * FROM run_log WHERE status IN ('succeeded', 'failed') ORDER BY created_at DESC, run_id DESC LIMIT 24),
st AS (SELECT run_id, unnest(stages) AS s FROM runs),
mh AS (SELECT st.run_id, avg(coalesce(sc.health, 100.0)) AS mean_health FROM st
       LEFT JOIN scores sc ON sc.run_id = st.run_id AND sc.dataset_id = st.s.asset GROUP BY st.run_id),
roots AS (SELECT asset_id FROM assets WHERE len(parents) = 0),
rec AS (SELECT run_id, coalesce(sum(s.rows) FILTER (WHERE s.asset IN (SELECT asset_id FROM roots)), 0)::BIGINT AS records FROM st GROUP BY run_id)
SELECT row_number() OVER (ORDER BY r.created_at, r.run_id)::INT AS trend_rank, r.run_id, r.created_at AS started,
       mh.mean_health, coalesce(rec.records, 0)::BIGINT AS records
FROM runs r LEFT JOIN mh USING (run_id) LEFT JOIN rec USING (run_id)
