-- Revenue per country, reconciliation failure rate and total revenue per batch.
WITH pages AS (SELECT DISTINCT * FROM payment_pages),
flat AS (SELECT batch_id, it.payment_id, it.order_id, it.amount, it.country_code, it.payment_method, it.captured_at
         FROM (SELECT batch_id, unnest(items) AS it FROM pages)),
failed AS (SELECT batch_id FROM flat GROUP BY batch_id HAVING count(payment_method) = 0),
clean_payments AS (SELECT * FROM flat WHERE batch_id NOT IN (SELECT batch_id FROM failed)),
clean_orders AS (SELECT DISTINCT batch_id, order_id, customer_id, amount, status, ordered_at FROM order_feed),
fact AS (SELECT o.batch_id, o.order_id, o.customer_id, o.amount, o.status, o.ordered_at, p.payment_id,
                p.amount AS captured_amount, p.country_code, p.payment_method, p.captured_at, c.country_name,
                p.amount - o.amount AS reconciliation_delta
         FROM clean_orders o LEFT JOIN clean_payments p ON o.batch_id = p.batch_id AND o.order_id = p.order_id
         LEFT JOIN country_codes c ON p.country_code = c.country_code
         WHERE o.batch_id NOT IN (SELECT batch_id FROM failed)),
cr AS (SELECT batch_id, coalesce(country_name, 'Unmatched') AS country_name, round(sum(captured_amount), 2) AS revenue
       FROM fact GROUP BY ALL),
dr AS (SELECT batch_id, round(coalesce(sum(captured_amount), 0), 2) AS revenue FROM fact GROUP BY batch_id, substr(ordered_at, 1, 10))
SELECT batch_id, 'revenue:' || country_name AS metric_key,
       CASE WHEN revenue IS NULL OR NOT isfinite(revenue) THEN 0.0 ELSE revenue END AS value FROM cr
UNION ALL
SELECT batch_id, 'failure_rate', (count(*) FILTER (WHERE abs(reconciliation_delta) > 0.01))::DOUBLE / greatest(count(*), 1)
FROM fact GROUP BY batch_id
UNION ALL
SELECT batch_id, 'total_revenue', coalesce(sum(revenue), 0)::DOUBLE FROM dr GROUP BY batch_id
