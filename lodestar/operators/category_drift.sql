-- Jensen-Shannon divergence of each payment batch's country / method mix against the pooled mix of its 12 preceding batches.
WITH pages AS (SELECT DISTINCT * FROM payment_pages),
flat AS (SELECT batch_id, it.payment_id, it.order_id, it.amount, it.country_code, it.payment_method, it.captured_at
         FROM (SELECT batch_id, unnest(items) AS it FROM pages)),
failed AS (SELECT batch_id FROM flat GROUP BY batch_id HAVING count(payment_method) = 0),
clean_payments AS (SELECT * FROM flat WHERE batch_id NOT IN (SELECT batch_id FROM failed)),
counts AS (SELECT batch_id, column_name, value, count(*) AS value_count FROM (
             SELECT batch_id, 'country_code' AS column_name, country_code AS value FROM clean_payments
             UNION ALL SELECT batch_id, 'payment_method', payment_method FROM clean_payments)
           WHERE value IS NOT NULL GROUP BY ALL),
dist AS (SELECT * FROM counts WHERE (batch_id, column_name) IN
         (SELECT (batch_id, column_name) FROM counts GROUP BY ALL HAVING count(*) <= 40)),
ord AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS o FROM (SELECT DISTINCT batch_id FROM flat)),
pairs AS (SELECT a.batch_id, b.batch_id AS base FROM ord a JOIN ord b ON b.o < a.o AND b.o >= a.o - 12),
rows_ AS (SELECT batch_id, count(*) AS n FROM clean_payments GROUP BY batch_id),
judged AS (SELECT batch_id FROM pairs GROUP BY batch_id HAVING count(*) >= 8
           INTERSECT SELECT batch_id FROM rows_ WHERE n >= 30),
cur AS (SELECT * FROM dist WHERE batch_id IN (SELECT batch_id FROM judged)),
pooled AS (SELECT p.batch_id, d.column_name, d.value, sum(d.value_count) AS base_count
           FROM pairs p JOIN dist d ON d.batch_id = p.base
           WHERE (p.batch_id, d.column_name) IN (SELECT (batch_id, column_name) FROM cur) GROUP BY ALL),
both_ AS (SELECT coalesce(c.batch_id, p.batch_id) AS batch_id, coalesce(c.column_name, p.column_name) AS column_name,
                 coalesce(c.value_count, 0) AS q0, coalesce(p.base_count, 0) AS p0
          FROM cur c FULL JOIN pooled p ON c.batch_id = p.batch_id AND c.column_name = p.column_name AND c.value = p.value),
pq AS (SELECT batch_id, column_name, p0 / sum(p0) OVER w AS p, q0 / sum(q0) OVER w AS q FROM both_
       WINDOW w AS (PARTITION BY batch_id, column_name)),
div AS (SELECT batch_id, column_name,
               0.5 * sum(CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END)
             + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END) AS divergence
        FROM pq GROUP BY ALL)
SELECT batch_id, column_name, divergence, 'warning' AS severity FROM div WHERE divergence > 0.12
