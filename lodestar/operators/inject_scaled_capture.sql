-- Order facts with captured amounts doubled in the latest fact batch.
WITH pages AS (SELECT DISTINCT * FROM payment_pages),
flat AS (SELECT batch_id, it.payment_id, it.order_id, it.amount, it.country_code, it.payment_method, it.captured_at
         FROM (SELECT batch_id, unnest(items) AS it FROM pages)),
failed AS (SELECT batch_id FROM flat GROUP BY batch_id HAVING count(payment_method) = 0),
clean_payments AS (SELECT * FROM flat WHERE batch_id NOT IN (SELECT batch_id FROM failed)),
target AS (SELECT max(batch_id) AS b FROM clean_payments),
clean_orders AS (SELECT DISTINCT batch_id, order_id, customer_id, amount, status, ordered_at FROM order_feed),
fact AS (SELECT o.batch_id, o.order_id, o.amount, p.payment_id, p.amount AS captured_amount
         FROM clean_orders o LEFT JOIN clean_payments p ON o.batch_id = p.batch_id AND o.order_id = p.order_id
         WHERE o.batch_id NOT IN (SELECT batch_id FROM failed)),
t AS (SELECT max(batch_id) AS b FROM fact),
s AS (SELECT batch_id, order_id, payment_id, amount,
             CASE WHEN batch_id = (SELECT b FROM t) THEN captured_amount * 2 ELSE captured_amount END AS captured_amount FROM fact)
SELECT batch_id, order_id, payment_id, amount, captured_amount, captured_amount - amount AS reconciliation_delta FROM s
