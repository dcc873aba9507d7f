-- Per-country revenue outside robust bounds (r 0.40, floor 100) of the 12 preceding metric batches.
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
m AS (SELECT batch_id, 'revenue:' || country_name AS metric_key,
             CASE WHEN revenue IS NULL OR NOT isfinite(revenue) THEN 0.0 ELSE revenue END AS value
      FROM cr WHERE country_name <> 'Unmatched'),
batches AS (SELECT DISTINCT batch_id FROM fact),
ord AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS o FROM batches),
pairs AS (SELECT a.batch_id, b.batch_id AS base FROM ord a JOIN ord b ON b.o < a.o AND b.o >= a.o - 12),
judged AS (SELECT batch_id FROM pairs GROUP BY batch_id HAVING count(*) >= 8),
keys AS (SELECT DISTINCT p.batch_id, m.metric_key FROM pairs p JOIN m ON m.batch_id = p.base
         WHERE p.batch_id IN (SELECT batch_id FROM judged)),
grid AS (SELECT k.batch_id, k.metric_key, list(coalesce(m.value, 0.0)) AS b
         FROM keys k JOIN pairs p ON p.batch_id = k.batch_id
         LEFT JOIN m ON m.batch_id = p.base AND m.metric_key = k.metric_key GROUP BY ALL),
s AS (SELECT g.*, coalesce(cur.value, 0.0) AS value, list_aggregate(b, 'median') AS center
      FROM grid g LEFT JOIN m cur ON cur.batch_id = g.batch_id AND cur.metric_key = g.metric_key),
t AS (SELECT *, greatest(6 * 1.4826::DOUBLE * list_aggregate(list_transform(b, lambda x: abs(x - center)), 'median'),
                         abs(center) * 0.40::DOUBLE, 100.0::DOUBLE) AS tol FROM s)
SELECT batch_id, metric_key, value, center, greatest(0.0::DOUBLE, center - tol) AS lower, center + tol AS upper,
       round((value - center) / greatest(center, 1.0) * 100, 2) AS delta_pct, 'critical' AS severity
FROM t WHERE value < greatest(0.0::DOUBLE, center - tol) OR value > center + tol
