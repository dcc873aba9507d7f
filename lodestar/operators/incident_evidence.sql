-- Findings with details reduced to allow-listed finite numbers.
WITH f AS (SELECT DISTINCT ON (finding_id) * FROM findings ORDER BY finding_id),
kv AS (SELECT finding_id, unnest(map_entries(details)) AS e FROM f),
ok AS (SELECT finding_id, e.key AS k, trim(e.value)::DOUBLE AS v FROM kv
       WHERE e.key IN ('baseline_runs', 'lower', 'upper', 'baseline', 'delta_pct', 'p_value', 'effect_size',
                       'baseline_n', 'current_n', 'rule_id', 'rule_version', 'failed_rows', 'total_rows')
         AND regexp_full_match(trim(e.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(trim(e.value)::DOUBLE))
SELECT f.finding_id, dataset_id, run_id, kind, observed, created_at,
       coalesce((SELECT map_from_entries(list((k, v))) FROM ok WHERE ok.finding_id = f.finding_id), MAP {}::MAP(VARCHAR, DOUBLE)) AS facts
FROM f
