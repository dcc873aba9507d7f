-- Fifteen most recent findings per dataset.
WITH f AS (SELECT DISTINCT ON (finding_id) * FROM findings ORDER BY finding_id)
SELECT * FROM (SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY created_at DESC, finding_id DESC)::INT AS finding_rank,
                      finding_id, kind, severity, created_at FROM f) WHERE finding_rank <= 15
