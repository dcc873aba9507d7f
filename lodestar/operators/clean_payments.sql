-- Typed payments of batches whose items carry a payment method somewhere.
WITH pages AS (SELECT DISTINCT * FROM payment_pages),
flat AS (SELECT batch_id, it.payment_id, it.order_id, it.amount, it.country_code, it.payment_method, it.captured_at
         FROM (SELECT batch_id, unnest(items) AS it FROM pages)),
failed AS (SELECT batch_id FROM flat GROUP BY batch_id HAVING count(payment_method) = 0),
clean_payments AS (SELECT * FROM flat WHERE batch_id NOT IN (SELECT batch_id FROM failed))
SELECT batch_id, payment_id, order_id, amount, country_code, payment_method, captured_at FROM clean_payments
