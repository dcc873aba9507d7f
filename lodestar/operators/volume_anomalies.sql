-- Order batches whose row count falls outside robust bounds of the 12 preceding batches.
WITH c AS (SELECT batch_id, count(*) AS row_count FROM order_feed GROUP BY batch_id),
w AS (SELECT batch_id, row_count,
             list(row_count::DOUBLE) OVER (ORDER BY batch_id ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS b
      FROM c),
m AS (SELECT *, list_aggregate(b, 'median') AS center FROM w WHERE len(b) >= 8),
t AS (SELECT *, greatest(6 * 1.4826::DOUBLE * list_aggregate(list_transform(b, lambda x: abs(x - center)), 'median'),
                         abs(center) * 0.25::DOUBLE, 1.0::DOUBLE) AS tol FROM m)
SELECT batch_id, row_count, center, greatest(0.0::DOUBLE, center - tol) AS lower, center + tol AS upper,
       'critical' AS severity
FROM t WHERE row_count < greatest(0.0::DOUBLE, center - tol) OR row_count > center + tol
