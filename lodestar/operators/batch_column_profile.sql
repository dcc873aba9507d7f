-- Null, distinct and numeric statistics per order batch and column.
WITH num AS (
  SELECT batch_id, 'order_id' AS column_name, 'bigint' AS data_type, order_id::DOUBLE AS v, count(*) OVER (PARTITION BY batch_id) AS n FROM order_feed
  UNION ALL SELECT batch_id, 'customer_id', 'bigint', customer_id::DOUBLE, count(*) OVER (PARTITION BY batch_id) FROM order_feed
  UNION ALL SELECT batch_id, 'amount', 'double', amount, count(*) OVER (PARTITION BY batch_id) FROM order_feed),
txt AS (
  SELECT batch_id, 'status' AS column_name, 'string' AS data_type, status AS v, count(*) OVER (PARTITION BY batch_id) AS n FROM order_feed
  UNION ALL SELECT batch_id, 'ordered_at', 'string', ordered_at, count(*) OVER (PARTITION BY batch_id) FROM order_feed)
SELECT batch_id, column_name, data_type, count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(*) FILTER (WHERE v IS NULL)::DOUBLE / greatest(max(n), 1) AS null_rate,
       count(DISTINCT v + 0.0) AS distinct_count,
       round(CASE WHEN isfinite(min(v)) THEN min(v) END, 6) AS min_value,
       round(CASE WHEN isfinite(max(v)) THEN max(v) END, 6) AS max_value,
       round(CASE WHEN isfinite(avg(v)) THEN avg(v) END, 6) AS mean_value,
       round(CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END, 6) AS median_value,
       round(CASE WHEN isfinite(stddev_samp(v)) THEN stddev_samp(v) END, 6) AS std_value,
       round(CASE WHEN isfinite(quantile_cont(v, 0.05)) THEN quantile_cont(v, 0.05) END, 6) AS p05,
       round(CASE WHEN isfinite(quantile_cont(v, 0.95)) THEN quantile_cont(v, 0.95) END, 6) AS p95
FROM num GROUP BY batch_id, column_name, data_type
UNION ALL
SELECT batch_id, column_name, data_type, count(*) FILTER (WHERE v IS NULL),
       count(*) FILTER (WHERE v IS NULL)::DOUBLE / greatest(max(n), 1), count(DISTINCT v),
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
FROM txt GROUP BY batch_id, column_name, data_type
