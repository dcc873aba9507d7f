-- Typed stock lines whose trimmed product id and quantity are whole numbers.
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM stock_snapshots ORDER BY file_name, line_no),
t AS (SELECT *, trim(product_id) AS p, trim(quantity) AS q FROM l WHERE product_id IS NULL OR product_id <> 'product_id')
SELECT batch_id, file_name, line_no, p::BIGINT AS product_id, q::BIGINT AS quantity, supplier, updated_at FROM t
WHERE regexp_full_match(p, '-?[0-9]+') AND regexp_full_match(q, '-?[0-9]+')
