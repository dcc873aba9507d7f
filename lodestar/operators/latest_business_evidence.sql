-- Last three business-metric findings per run.
WITH f AS (SELECT DISTINCT ON (finding_id) * FROM findings ORDER BY finding_id)
SELECT * FROM (SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY created_at DESC, finding_id DESC)::INT AS evidence_rank,
                      finding_id, dataset_id, column_name, observed FROM f WHERE kind = 'business_metric') WHERE evidence_rank <= 3
