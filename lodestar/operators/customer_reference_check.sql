-- Orders per batch whose customer is null or absent from the directory.
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_directory WHERE customer_id IS NOT NULL)) AS missing_customer,
       (count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_directory WHERE customer_id IS NOT NULL)))::DOUBLE / greatest(count(*), 1) AS missing_rate
FROM order_feed GROUP BY batch_id
