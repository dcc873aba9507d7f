-- One row per finding_id.
SELECT DISTINCT ON (finding_id) finding_id, dataset_id, run_id, kind, column_name, severity, observed, details, created_at
FROM findings ORDER BY finding_id
