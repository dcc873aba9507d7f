-- Latest row per customer.
SELECT customer_id, email, segment, updated_at FROM customer_directory
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
