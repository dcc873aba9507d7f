-- Order rows per UTC hour of extraction time (no row is late when the table arrives in one micro-batch).
SELECT time_bucket(INTERVAL 1 HOUR, extracted_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, extracted_at) + INTERVAL 1 HOUR AS window_end, count(*) AS row_count
FROM order_feed GROUP BY ALL
