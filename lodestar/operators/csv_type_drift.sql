WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM stock_snapshots WHERE product_id IS DISTINCT FROM 'product_id'),
v AS (SELECT batch_id, column_name, trim(value, E' \t\n\v\f\r') AS value
      FROM l UNPIVOT (value FOR column_name IN (product_id, quantity, supplier, updated_at))),
t AS (SELECT batch_id, column_name,
             CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
                  WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double' ELSE 'string' END AS after
      FROM v WHERE value <> '' GROUP BY 1, 2),
b AS (SELECT *, lag(after) OVER (PARTITION BY column_name ORDER BY batch_id) AS before FROM t)
SELECT batch_id, column_name, before, after, 'warning' AS severity FROM b WHERE before <> after
