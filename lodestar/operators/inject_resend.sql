-- Order feed plus a copy of latest-batch rows with order_id mod 4 = 0 under row_number + 1e9.
SELECT * FROM order_feed
UNION ALL
SELECT batch_id, row_number + 1000000000, order_id, customer_id, amount, status, ordered_at, extracted_at
FROM order_feed WHERE batch_id = (SELECT max(batch_id) FROM order_feed) AND order_id % 4 = 0
