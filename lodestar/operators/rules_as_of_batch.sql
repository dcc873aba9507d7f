-- Greatest rule version changed at or before each order batch's scheduled minute.
WITH b AS (SELECT DISTINCT batch_id, strptime(substr(batch_id, 7, 13), '%Y%m%dT%H%M') AS t FROM order_feed)
SELECT b.batch_id, r.rule_id, r.version, r.enabled
FROM b JOIN rule_log r ON r.changed_at <= b.t::TIMESTAMPTZ
QUALIFY row_number() OVER (PARTITION BY b.batch_id, r.rule_id ORDER BY r.version DESC) = 1
