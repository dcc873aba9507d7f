-- Typed orders per batch with exact duplicate rows removed.
SELECT DISTINCT batch_id, order_id, customer_id, amount, status, ordered_at FROM order_feed
