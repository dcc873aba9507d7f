-- Stage failures and median duration per asset.
SELECT s.asset, count(*) AS stage_runs, count(*) FILTER (WHERE s.status = 'failed') AS failures,
       median(s.duration_ms)::DOUBLE AS median_duration_ms
FROM (SELECT unnest(stages) AS s FROM run_log) GROUP BY s.asset
