-- Order columns whose null rate exceeds the median of the 12 preceding batches by 0.08.
WITH n AS (SELECT batch_id, count(*) AS rows_, count(*) - count(order_id) AS order_id, count(*) - count(customer_id) AS customer_id,
                  count(*) - count(amount) AS amount, count(*) - count(status) AS status, count(*) - count(ordered_at) AS ordered_at
           FROM order_feed GROUP BY batch_id),
t AS (SELECT batch_id, rows_, 'order_id' AS column_name, order_id::DOUBLE / greatest(rows_, 1) AS null_rate FROM n
      UNION ALL SELECT batch_id, rows_, 'customer_id', customer_id::DOUBLE / greatest(rows_, 1) FROM n
      UNION ALL SELECT batch_id, rows_, 'amount', amount::DOUBLE / greatest(rows_, 1) FROM n
      UNION ALL SELECT batch_id, rows_, 'status', status::DOUBLE / greatest(rows_, 1) FROM n
      UNION ALL SELECT batch_id, rows_, 'ordered_at', ordered_at::DOUBLE / greatest(rows_, 1) FROM n),
w AS (SELECT *, list(null_rate) OVER (PARTITION BY column_name ORDER BY batch_id ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS b FROM t)
SELECT batch_id, column_name, null_rate, list_aggregate(b, 'median') AS baseline_median, 'critical' AS severity
FROM w WHERE len(b) >= 8 AND rows_ >= 30 AND null_rate > list_aggregate(b, 'median') + 0.08
