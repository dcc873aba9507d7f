-- Value counts of low-cardinality text columns of orders and clean payments.
WITH pages AS (SELECT DISTINCT * FROM payment_pages),
flat AS (SELECT batch_id, it.payment_id, it.order_id, it.amount, it.country_code, it.payment_method, it.captured_at
         FROM (SELECT batch_id, unnest(items) AS it FROM pages)),
clean_payments AS (SELECT * FROM flat WHERE batch_id NOT IN
                   (SELECT batch_id FROM flat GROUP BY batch_id HAVING count(payment_method) = 0)),
tall AS (SELECT batch_id, 'status' AS column_name, status AS value FROM order_feed
         UNION ALL SELECT batch_id, 'country_code', country_code FROM clean_payments
         UNION ALL SELECT batch_id, 'payment_method', payment_method FROM clean_payments),
counts AS (SELECT batch_id, column_name, value, count(*) AS value_count FROM tall WHERE value IS NOT NULL GROUP BY ALL)
SELECT batch_id, column_name, value, value_count FROM counts
WHERE (batch_id, column_name) IN (SELECT (batch_id, column_name) FROM counts GROUP BY ALL HAVING count(*) <= 40)
