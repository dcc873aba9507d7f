-- Items of valid page chains with their position in the page.
WITH p AS (SELECT DISTINCT * FROM payment_pages),
o AS (SELECT *, lead(page_offset) OVER (PARTITION BY stream_id ORDER BY page_offset) AS nxt,
             count(*) OVER (PARTITION BY stream_id, page_offset) AS same FROM p),
bad AS (SELECT stream_id FROM o GROUP BY stream_id HAVING
          max(same) > 1 OR min(page_offset) <> 0 OR bool_or(items IS NULL)
          OR bool_or(nxt IS NOT NULL AND (next_offset IS NULL OR next_offset <> nxt OR next_offset <= page_offset))
          OR count(*) FILTER (WHERE next_offset IS NULL) <> 1
          OR bool_or(nxt IS NULL AND next_offset IS NOT NULL)),
i AS (SELECT stream_id, batch_id, page_offset, unnest(items) AS it, unnest(range(len(items)))::INT AS item_index
      FROM p WHERE stream_id NOT IN (SELECT stream_id FROM bad))
SELECT stream_id, batch_id, page_offset, item_index, it.payment_id, it.order_id, it.amount, it.country_code, it.payment_method, it.captured_at FROM i
