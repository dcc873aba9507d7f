-- Order batches whose duplicate-row rate exceeds the median of the 12 preceding batches by 0.05.
WITH p AS (SELECT batch_id, (sum(copies) - count(*))::DOUBLE / greatest(sum(copies), 1) AS duplicate_rate
           FROM (SELECT batch_id, order_id, customer_id, amount, status, ordered_at, count(*) AS copies
                 FROM order_feed GROUP BY ALL) GROUP BY batch_id),
w AS (SELECT *, list(duplicate_rate) OVER (ORDER BY batch_id ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS b FROM p)
SELECT batch_id, duplicate_rate, list_aggregate(b, 'median') AS baseline_median, 'critical' AS severity
FROM w WHERE len(b) >= 8 AND duplicate_rate > list_aggregate(b, 'median') + 0.05
