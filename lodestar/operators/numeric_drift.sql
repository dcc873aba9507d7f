-- Two-sample KS test of each judged order batch's amounts against the pooled amounts of its 12 preceding batches.
WITH v AS (SELECT batch_id, amount AS value FROM order_feed WHERE amount IS NOT NULL AND NOT isnan(amount)),
rows_ AS (SELECT batch_id, count(*) AS n FROM order_feed GROUP BY batch_id),
ord AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS o FROM rows_),
pairs AS (SELECT a.batch_id, b.batch_id AS base FROM ord a JOIN ord b ON b.o < a.o AND b.o >= a.o - 12),
judged AS (SELECT batch_id FROM pairs GROUP BY batch_id HAVING count(*) >= 8
           INTERSECT SELECT batch_id FROM rows_ WHERE n >= 30),
counts AS (SELECT batch_id, value, count(*) AS cnt FROM v GROUP BY ALL),
cur AS (SELECT * FROM counts WHERE batch_id IN (SELECT batch_id FROM judged)),
pooled AS (SELECT p.batch_id, c.value, sum(c.cnt) AS cnt FROM pairs p JOIN counts c ON c.batch_id = p.base
           WHERE p.batch_id IN (SELECT batch_id FROM judged) GROUP BY ALL),
both_ AS (SELECT coalesce(c.batch_id, p.batch_id) AS batch_id, coalesce(c.value, p.value) AS value,
                 coalesce(c.cnt, 0) AS cur, coalesce(p.cnt, 0) AS base
          FROM cur c FULL JOIN pooled p ON c.batch_id = p.batch_id AND c.value = p.value),
cum AS (SELECT batch_id, sum(cur) OVER w AS c1, sum(base) OVER w AS c2,
               sum(cur) OVER (PARTITION BY batch_id) AS n, sum(base) OVER (PARTITION BY batch_id) AS m
        FROM both_ WINDOW w AS (PARTITION BY batch_id ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
stat AS (SELECT batch_id, max(abs(c1 / n - c2 / m)) AS d, any_value(n) AS n, any_value(m) AS m
         FROM cum GROUP BY batch_id HAVING any_value(n) >= 30 AND any_value(m) >= 30),
q AS (SELECT batch_id, d, (sqrt(n * m / (n + m)) + 0.12 + 0.11 / sqrt(n * m / (n + m))) * d AS lam FROM stat),
r AS (SELECT batch_id, d AS ks_statistic,
             CASE WHEN lam < 0.001 THEN 1.0 ELSE least(1.0, greatest(0.0,
               2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * lam * lam) FOR k IN range(1, 101)]))) END AS p_value
      FROM q)
SELECT batch_id, ks_statistic, p_value, 'warning' AS severity FROM r WHERE ks_statistic > 0.30 AND p_value < 0.01
