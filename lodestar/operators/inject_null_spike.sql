-- Order feed with customer_id nulled where order_id mod 5 < 2 in the latest batch.
SELECT batch_id, row_number, order_id,
       CASE WHEN batch_id = (SELECT max(batch_id) FROM order_feed) AND order_id % 5 < 2 THEN NULL ELSE customer_id END AS customer_id,
       amount, status, ordered_at, extracted_at
FROM order_feed
