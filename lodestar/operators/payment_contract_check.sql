-- Required payment fields null in every item of a batch.
WITH pages AS (SELECT DISTINCT * FROM payment_pages),
flat AS (SELECT batch_id, it.payment_id, it.order_id, it.amount, it.country_code, it.payment_method
         FROM (SELECT batch_id, unnest(items) AS it FROM pages)),
agg AS (SELECT batch_id, list_filter([CASE WHEN count(payment_id) = 0 THEN 'payment_id' END,
                                      CASE WHEN count(order_id) = 0 THEN 'order_id' END,
                                      CASE WHEN count(amount) = 0 THEN 'amount' END,
                                      CASE WHEN count(country_code) = 0 THEN 'country_code' END,
                                      CASE WHEN count(payment_method) = 0 THEN 'payment_method' END],
                                     lambda x: x IS NOT NULL) AS missing_fields
        FROM flat GROUP BY batch_id)
SELECT batch_id, missing_fields, len(missing_fields)::INT AS problems, len(missing_fields) = 0 AS passed FROM agg
