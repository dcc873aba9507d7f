-- Row count and sum of the first 8 hex digits of each row text's MD5, per order batch.
SELECT batch_id, count(*) AS row_count,
       sum(('0x' || substr(md5(concat_ws('|', coalesce(batch_id, ''), coalesce(row_number::VARCHAR, ''), coalesce(order_id::VARCHAR, ''),
           coalesce(customer_id::VARCHAR, ''),
           CASE WHEN amount IS NULL THEN '' WHEN isnan(amount) THEN 'NaN' ELSE printf('%.2f', amount) END,
           coalesce(status, ''), coalesce(ordered_at, ''))), 1, 8))::UBIGINT)::DECIMAL(38, 0) AS hash_sum
FROM order_feed GROUP BY batch_id
