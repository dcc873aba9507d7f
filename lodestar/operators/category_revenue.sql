-- Line revenue and line count per batch and exact category.
SELECT l.batch_id, p.category, round(coalesce(sum(l.quantity * l.unit_price), 0), 2) AS revenue, count(*) AS lines
FROM order_line_feed l LEFT JOIN product_catalog p ON p.product_id = l.product_id GROUP BY ALL
