-- Per base key: attempts, done, and whether a new attempt is needed.
SELECT regexp_replace(idempotency_key, '^(.*):retry:.*$', '\1') AS base_key, count(*) AS attempts,
       bool_or(status = 'succeeded') AS done,
       NOT bool_or(status = 'succeeded') AND NOT bool_or(status IN ('queued', 'running')) AS needs_retry
FROM run_log GROUP BY 1
