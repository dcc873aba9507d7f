-- Assets whose last materialisation is more than 180 s before the latest run submission time.
WITH as_of AS (SELECT max(created_at) AS t FROM run_log),
m AS (SELECT s.asset AS asset_id, finished_at FROM (SELECT finished_at, unnest(stages) AS s FROM run_log
      WHERE status = 'succeeded' AND finished_at IS NOT NULL) WHERE s.status = 'succeeded'),
last AS (SELECT asset_id, max(finished_at) AS last_materialized FROM m WHERE finished_at <= (SELECT t FROM as_of) GROUP BY asset_id)
SELECT asset_id, last_materialized, round((epoch_us((SELECT t FROM as_of)) - epoch_us(last_materialized)) / 1e6)::BIGINT AS age_seconds,
       'critical' AS severity, 40 AS health_cap
FROM last WHERE (epoch_us((SELECT t FROM as_of)) - epoch_us(last_materialized)) / 1e6 > 180
