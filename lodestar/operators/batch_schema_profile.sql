-- Payment item fields delivered (non-null in some item) per batch.
WITH pages AS (SELECT DISTINCT * FROM payment_pages),
flat AS (SELECT batch_id, it.payment_id, it.order_id, it.amount, it.country_code, it.payment_method, it.captured_at
         FROM (SELECT batch_id, unnest(items) AS it FROM pages)),
agg AS (SELECT batch_id, count(payment_id) a, count(order_id) b, count(amount) c, count(country_code) d,
               count(payment_method) e, count(captured_at) f FROM flat GROUP BY batch_id)
SELECT batch_id, 'payment_id' AS column_name, 'bigint' AS data_type FROM agg WHERE a > 0
UNION ALL SELECT batch_id, 'order_id', 'bigint' FROM agg WHERE b > 0
UNION ALL SELECT batch_id, 'amount', 'double' FROM agg WHERE c > 0
UNION ALL SELECT batch_id, 'country_code', 'string' FROM agg WHERE d > 0
UNION ALL SELECT batch_id, 'payment_method', 'string' FROM agg WHERE e > 0
UNION ALL SELECT batch_id, 'captured_at', 'string' FROM agg WHERE f > 0
