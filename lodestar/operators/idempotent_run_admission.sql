-- Earliest submission per idempotency key and the number of refused duplicates.
SELECT idempotency_key, arg_min(run_id, (created_at, run_id)) AS run_id, min(created_at) AS created_at, count(*) - 1 AS duplicates
FROM run_log GROUP BY idempotency_key
