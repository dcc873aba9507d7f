-- Highest version of each rule.
SELECT rule_id, version, dataset_id, name, kind, column_name, severity, enabled
FROM rule_log QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY version DESC) = 1
