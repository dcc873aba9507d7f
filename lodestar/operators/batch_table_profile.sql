-- Row count, column count and duplicate-row rate per order batch.
SELECT batch_id, sum(copies)::BIGINT AS row_count, 5 AS column_count,
       (sum(copies) - count(*))::DOUBLE / greatest(sum(copies), 1) AS duplicate_rate
FROM (SELECT batch_id, order_id, customer_id, amount, status, ordered_at, count(*) AS copies
      FROM order_feed GROUP BY ALL)
GROUP BY batch_id
