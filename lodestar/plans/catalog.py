"""All named jobs by name, for command-line runs and tests."""

from __future__ import annotations

from ..streaming import jobs as streaming_jobs
from . import audit, estate, faults, incident_jobs, landing, materialize, monitoring, pages, quality

JOBS = {name: getattr(monitoring, name) for name in [
    "batch_table_profile", "batch_column_profile", "batch_value_distribution",
    "batch_numeric_sample", "batch_time_range", "batch_business_metrics",
    "approx_batch_column_profile", "status_top_values", "batch_schema_profile",
    "volume_baseline_bounds", "volume_anomalies", "duplicate_rate_anomalies",
    "null_spike_anomalies", "category_drift", "numeric_drift", "revenue_metric_anomalies",
    "schema_drift", "run_failure_findings", "freshness_sweep", "missing_batch_calendar",
    "clean_orders", "clean_payments", "clean_stock", "fact_orders", "fact_shipments",
    "fact_order_lines", "country_revenue", "daily_revenue", "payment_method_mix",
    "stock_health", "category_revenue", "order_line_reconciliation",
]}
JOBS.update({name: getattr(quality, name) for name in [
    "rule_definition_validation", "current_rule_versions", "rules_as_of_batch",
    "rule_evaluation", "rule_failure_samples", "quality_failure_findings",
    "rule_suite_batch_summary", "customer_reference_check", "payment_contract_check",
    "rule_change_log", "baseline_replay",
]})
JOBS.update({name: getattr(estate, name) for name in [
    "finding_health_scores", "dataset_latest_health", "estate_summary", "lineage_edges",
    "lineage_closure", "asset_lineage_view", "lineage_components", "run_root_cause_ranking",
    "run_impact", "layer_counts", "asset_search", "incident_evidence", "observed_value_text",
    "recent_findings_per_dataset", "latest_business_evidence", "idempotent_run_admission",
    "run_seed", "run_stage_accounting", "retry_resolution", "run_success_rate", "latest_runs",
    "stage_failure_summary", "resume_pending_stages", "estate_health_trend", "finding_titles",
]})
JOBS.update({name: getattr(faults, name) for name in [
    "inject_null_spike", "inject_resend", "inject_partial_batch", "inject_country_recode",
    "inject_method_shift", "inject_negative_amounts", "inject_dropped_field",
    "inject_scaled_capture", "fault_detection_matrix",
]})
JOBS.update({name: getattr(landing, name) for name in [
    "ingest_order_feed", "land_payment_pages", "ingest_stock_csv", "customer_directory_upsert",
    "shipment_state_upsert", "findings_idempotent_append", "batch_fingerprint",
]})
JOBS.update({name: getattr(incident_jobs, name) for name in [
    "incident_correlation", "incident_recovery", "incident_timeline", "investigation_report",
    "citation_check", "incident_listing", "incident_report_export", "incident_detail",
    "operator_incident_update", "dataset_owner_assignment", "investigation_packet",
]})
JOBS.update({name: getattr(audit, name) for name in [
    "order_fulfilment", "estate_change_log", "csv_type_drift", "availability_drill",
]})
JOBS.update({name: getattr(streaming_jobs, name) for name in [
    "streaming_batch_profiles", "streaming_order_rule_checks", "streaming_hourly_volume",
    "streaming_redelivery_dedup", "findings_cursor_tail", "streaming_freshness_alerts",
    "streaming_incident_fold",
]})
JOBS["run_batch_materialization"] = materialize.run_batch_materialization
JOBS["warehouse_backfill"] = materialize.warehouse_backfill
JOBS["dataset_detail"] = pages.dataset_detail
