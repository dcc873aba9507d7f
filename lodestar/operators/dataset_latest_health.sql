-- Current health of every asset from its most recent run with findings.
WITH f AS (SELECT DISTINCT ON (finding_id) * FROM findings ORDER BY finding_id),
c AS (SELECT *, CASE kind WHEN 'schema_drift' THEN 'schema' WHEN 'volume' THEN 'volume' WHEN 'duplicates' THEN 'uniqueness'
                WHEN 'null_spike' THEN 'completeness' WHEN 'distribution_drift' THEN 'distribution' WHEN 'numeric_drift' THEN 'distribution'
                WHEN 'freshness' THEN 'freshness' WHEN 'pipeline_failure' THEN 'freshness' ELSE 'validity' END AS comp FROM f),
a AS (SELECT dataset_id, run_id,
        CASE WHEN bool_or(comp = 'freshness') THEN 30.0 ELSE 100.0 END::DOUBLE AS freshness,
        CASE WHEN bool_or(comp = 'completeness') THEN 30.0 ELSE 100.0 END::DOUBLE AS completeness,
        CASE WHEN bool_or(comp = 'validity') THEN 30.0 ELSE 100.0 END::DOUBLE AS validity,
        CASE WHEN bool_or(comp = 'uniqueness') THEN 30.0 ELSE 100.0 END::DOUBLE AS uniqueness,
        CASE WHEN bool_or(comp = 'schema') THEN 30.0 ELSE 100.0 END::DOUBLE AS schema,
        CASE WHEN bool_or(comp = 'volume') THEN 30.0 ELSE 100.0 END::DOUBLE AS volume,
        CASE WHEN bool_or(comp = 'distribution') THEN 30.0 ELSE 100.0 END::DOUBLE AS distribution,
        bool_or(severity = 'critical') AS crit
      FROM c GROUP BY dataset_id, run_id),
h AS (SELECT *, round_even(least(CASE WHEN crit THEN 49.0 ELSE 79.0 END,
        0.20*freshness + 0.15*completeness + 0.15*validity + 0.10*uniqueness + 0.15*schema + 0.10*volume + 0.15*distribution)::DOUBLE, 1) AS health FROM a),
scores AS (SELECT dataset_id, run_id, freshness, completeness, validity, uniqueness, schema, volume, distribution, health,
        CASE WHEN health < 60 THEN 'critical' WHEN health < 90 THEN 'warning' ELSE 'healthy' END AS status FROM h),
last AS (SELECT dataset_id, arg_max(run_id, (t, run_id)) AS last_run_id
         FROM (SELECT dataset_id, run_id, max(created_at) AS t FROM f GROUP BY ALL) GROUP BY dataset_id),
latest AS (SELECT a.asset_id, l.last_run_id, coalesce(s.health, 100.0) AS health, coalesce(s.status, 'healthy') AS status
           FROM assets a LEFT JOIN last l ON l.dataset_id = a.asset_id
           LEFT JOIN scores s ON s.dataset_id = l.dataset_id AND s.run_id = l.last_run_id)
SELECT * FROM latest
