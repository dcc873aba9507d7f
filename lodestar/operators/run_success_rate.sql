-- Daily share of completed runs that succeeded.
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS run_date,
       count(*) FILTER (WHERE status IN ('succeeded', 'failed')) AS completed,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       CASE WHEN count(*) FILTER (WHERE status IN ('succeeded', 'failed')) > 0 THEN
         (count(*) FILTER (WHERE status = 'succeeded'))::DOUBLE / count(*) FILTER (WHERE status IN ('succeeded', 'failed')) END AS success_rate,
       count(*) FILTER (WHERE status = 'queued') AS backlog
FROM run_log GROUP BY 1
