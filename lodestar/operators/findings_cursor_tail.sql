-- Findings after cursor 0, each finding id once.
SELECT DISTINCT ON (finding_id) finding_id, dataset_id, run_id, kind, severity, created_at
FROM findings WHERE finding_id > 0 ORDER BY finding_id
