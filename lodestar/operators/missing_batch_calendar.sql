-- Hourly slots from the first to the last order batch joined to arrivals.
WITH c AS (SELECT batch_id, count(*) AS n FROM order_feed GROUP BY batch_id),
b AS (SELECT min(strptime(substr(batch_id, 7, 13), '%Y%m%dT%H%M')) AS lo,
             max(strptime(substr(batch_id, 7, 13), '%Y%m%dT%H%M')) + INTERVAL 60 MINUTE AS hi FROM c),
slots AS (SELECT unnest(range(lo, hi, INTERVAL 60 MINUTE)) AS slot_start FROM b)
SELECT s.slot_start, 'batch-' || strftime(s.slot_start, '%Y%m%dT%H%M') AS batch_id, coalesce(c.n, 0)::BIGINT AS row_count,
       coalesce(c.n, 0) = 0 AS missing
FROM slots s LEFT JOIN c ON c.batch_id = 'batch-' || strftime(s.slot_start, '%Y%m%dT%H%M')
