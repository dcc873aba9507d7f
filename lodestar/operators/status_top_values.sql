-- Eight most frequent order status values per batch with their share of rows.
WITH tot AS (SELECT batch_id, count(*) AS n FROM order_feed GROUP BY batch_id),
c AS (SELECT batch_id, status AS value, count(*) AS value_count FROM order_feed WHERE status IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY value_count DESC, value::BLOB ASC) AS value_rank FROM c)
SELECT r.batch_id, value_rank::INT AS value_rank, value, value_count, value_count::DOUBLE / n AS share
FROM r JOIN tot USING (batch_id) WHERE value_rank <= 8
