-- Rule creations and toggles in time order.
SELECT rule_id, version, CASE WHEN version = 1 THEN 'created' WHEN enabled THEN 'enabled' ELSE 'disabled' END AS change,
       changed_at
FROM rule_log ORDER BY changed_at, rule_id, version
