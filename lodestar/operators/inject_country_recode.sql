-- Clean payments with PK recoded to PAK in the latest payment batch.
WITH pages AS (SELECT DISTINCT * FROM payment_pages),
flat AS (SELECT batch_id, it.payment_id, it.order_id, it.amount, it.country_code, it.payment_method, it.captured_at
         FROM (SELECT batch_id, unnest(items) AS it FROM pages)),
failed AS (SELECT batch_id FROM flat GROUP BY batch_id HAVING count(payment_method) = 0),
clean_payments AS (SELECT * FROM flat WHERE batch_id NOT IN (SELECT batch_id FROM failed)),
target AS (SELECT max(batch_id) AS b FROM clean_payments)
SELECT batch_id, payment_id, order_id, amount,
       CASE WHEN batch_id = (SELECT b FROM target) AND country_code = 'PK' THEN 'PAK' ELSE country_code END AS country_code,
       payment_method, captured_at FROM clean_payments
