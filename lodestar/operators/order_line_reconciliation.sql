-- Order amount against the total of its lines per batch and order.
WITH heads AS (SELECT DISTINCT batch_id, order_id, amount FROM order_feed),
tot AS (SELECT batch_id, order_id, sum(quantity * unit_price) AS line_total FROM order_line_feed
        WHERE quantity IS NOT NULL GROUP BY ALL)
SELECT h.batch_id, h.order_id, h.amount, t.line_total, t.line_total - h.amount AS delta,
       coalesce(isnan(t.line_total - h.amount) OR abs(t.line_total - h.amount) > 0.01, true) AS mismatched
FROM heads h LEFT JOIN tot t ON t.batch_id = h.batch_id AND t.order_id = h.order_id
