-- Pipeline-failure findings on the first failed stage of each failed run.
SELECT run_id, batch_id, list_filter(stages, lambda s: s.status = 'failed')[1].asset AS asset_id,
       list_filter(stages, lambda s: s.status = 'failed')[1].error AS error,
       'pipeline_failure' AS kind, 'critical' AS severity, 30.0::DOUBLE AS health
FROM run_log WHERE status = 'failed'
