-- Shipments with the customer of their order in the same batch.
WITH owners AS (SELECT DISTINCT batch_id, order_id, customer_id FROM order_feed)
SELECT s.batch_id, s.row_number, s.shipment_id, s.order_id, s.status, s.days_in_transit, o.customer_id
FROM shipment_feed s LEFT JOIN owners o ON o.batch_id = s.batch_id AND o.order_id = s.order_id
