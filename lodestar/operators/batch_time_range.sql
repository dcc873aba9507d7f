-- Extremes of order time text and extraction time per batch.
SELECT batch_id, min(ordered_at) AS min_ordered_at, max(ordered_at) AS max_ordered_at,
       min(extracted_at) AS min_extracted_at, max(extracted_at) AS max_extracted_at
FROM order_feed GROUP BY batch_id
