-- Assets and critical assets per layer.
SELECT layer, count(*) AS assets, count(*) FILTER (WHERE critical) AS critical_assets FROM assets GROUP BY layer
