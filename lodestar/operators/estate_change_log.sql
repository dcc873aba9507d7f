WITH accepted AS (SELECT * FROM owner_assignments WHERE length(owner) BETWEEN 1 AND 120 AND dataset_id IN (SELECT asset_id FROM assets))
SELECT 'ownership' AS kind, assignment_id AS source_id, row_number() OVER w AS version, dataset_id AS component,
       assigned_at AS changed_at, lag(owner) OVER w AS before, owner AS after
FROM accepted WINDOW w AS (PARTITION BY dataset_id ORDER BY assigned_at, assignment_id)
UNION ALL
SELECT if(r.version = 1, 'rule_created', 'rule_updated'), r.rule_id, r.version, r.dataset_id, r.changed_at,
       (SELECT if(b.enabled, 'enabled', 'disabled') FROM rule_log b WHERE b.rule_id = r.rule_id AND b.version < r.version
        ORDER BY b.version DESC LIMIT 1), if(r.enabled, 'enabled', 'disabled')
FROM rule_log r
