-- Stock lines cast strictly to whole numbers, without batches holding an uncastable value.
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM stock_snapshots ORDER BY file_name, line_no),
lines AS (SELECT * FROM l WHERE product_id IS NULL OR product_id <> 'product_id'),
failed AS (SELECT DISTINCT batch_id FROM lines
           WHERE (product_id IS NOT NULL AND NOT regexp_full_match(trim(product_id), '-?[0-9]+'))
              OR (quantity IS NOT NULL AND NOT regexp_full_match(trim(quantity), '-?[0-9]+'))),
clean AS (SELECT batch_id, file_name, line_no, trim(product_id)::BIGINT AS product_id, trim(quantity)::BIGINT AS quantity,
                 supplier, updated_at FROM lines WHERE batch_id NOT IN (SELECT batch_id FROM failed))
SELECT * FROM clean
