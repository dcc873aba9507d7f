-- Order lines with product details and line revenue.
SELECT l.batch_id, l.line_id, l.order_id, l.product_id, l.quantity, l.unit_price, p.product_name, p.category, p.list_price,
       l.quantity * l.unit_price AS line_revenue
FROM order_line_feed l LEFT JOIN product_catalog p ON p.product_id = l.product_id
