-- Payment fields added or removed against the previous batch that delivered fields.
WITH pages AS (SELECT DISTINCT * FROM payment_pages),
flat AS (SELECT batch_id, it.payment_id, it.order_id, it.amount, it.country_code, it.payment_method, it.captured_at
         FROM (SELECT batch_id, unnest(items) AS it FROM pages)),
agg AS (SELECT batch_id, count(payment_id) a, count(order_id) b, count(amount) c, count(country_code) d,
               count(payment_method) e, count(captured_at) f FROM flat GROUP BY batch_id),
fields AS (SELECT batch_id, 'payment_id' AS column_name FROM agg WHERE a > 0
  UNION ALL SELECT batch_id, 'order_id' FROM agg WHERE b > 0 UNION ALL SELECT batch_id, 'amount' FROM agg WHERE c > 0
  UNION ALL SELECT batch_id, 'country_code' FROM agg WHERE d > 0 UNION ALL SELECT batch_id, 'payment_method' FROM agg WHERE e > 0
  UNION ALL SELECT batch_id, 'captured_at' FROM agg WHERE f > 0),
prev AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev_batch FROM (SELECT DISTINCT batch_id FROM fields)),
now_ AS (SELECT f.batch_id, f.column_name FROM fields f JOIN prev USING (batch_id) WHERE prev_batch IS NOT NULL),
before_ AS (SELECT p.batch_id, f.column_name FROM prev p JOIN fields f ON f.batch_id = p.prev_batch)
SELECT coalesce(n.batch_id, b.batch_id) AS batch_id, coalesce(n.column_name, b.column_name) AS column_name,
       CASE WHEN b.column_name IS NULL THEN 'added' ELSE 'removed' END AS change,
       CASE WHEN b.column_name IS NULL THEN 'warning' ELSE 'critical' END AS severity
FROM now_ n FULL JOIN before_ b ON n.batch_id = b.batch_id AND n.column_name = b.column_name
WHERE n.column_name IS NULL OR b.column_name IS NULL
