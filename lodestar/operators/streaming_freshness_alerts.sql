-- Gaps above 180 s between consecutive distinct materialisation times of each asset.
WITH m AS (SELECT DISTINCT s.asset AS asset, finished_at AS t
           FROM (SELECT finished_at, unnest(stages) AS s FROM run_log WHERE status = 'succeeded' AND finished_at IS NOT NULL)
           WHERE s.status = 'succeeded'),
g AS (SELECT asset, t, lead(t) OVER (PARTITION BY asset ORDER BY t) AS nxt FROM m)
SELECT asset, t AS last_materialized, t + INTERVAL 180 SECOND AS alert_at, nxt AS next_materialized
FROM g WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(t) > 180000000
