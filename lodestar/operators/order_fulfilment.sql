WITH o AS (SELECT order_id, min(batch_id) AS order_batch, arg_min({'a': amount}, (batch_id, row_number)).a AS amount
           FROM order_feed GROUP BY order_id),
i AS (SELECT DISTINCT unnest(items) AS x FROM payment_pages),
p AS (SELECT x.order_id AS order_id, count(*) AS payments, sum(x.amount) AS captured FROM i WHERE x.order_id IS NOT NULL GROUP BY 1),
s AS (SELECT order_id, count(DISTINCT shipment_id) AS shipments, min(batch_id) AS shipped_batch FROM shipment_feed GROUP BY 1)
SELECT order_id, order_batch, amount, coalesce(payments, 0) AS payments, captured, coalesce(shipments, 0) AS shipments, shipped_batch,
       CASE WHEN order_batch IS NULL THEN 'unknown_order' WHEN payments IS NULL THEN 'unpaid'
            WHEN captured IS NULL OR amount IS NULL OR isnan(captured - amount) OR round(abs(captured - amount), 4) > 0.01 THEN 'mismatch'
            WHEN shipments IS NULL THEN 'unshipped' ELSE 'fulfilled' END AS state
FROM o FULL JOIN p USING (order_id) FULL JOIN s USING (order_id)
