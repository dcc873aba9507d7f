-- Per shipment, its row of the greatest batch and then row number.
SELECT shipment_id, order_id, status, days_in_transit, batch_id AS last_batch_id FROM shipment_feed
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY batch_id DESC, row_number DESC) = 1
