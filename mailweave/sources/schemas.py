"""Schemas of the input tables with fixed columns.

Content tables, their change feeds and the recipients are not listed. Templates may reference any
of their columns, so their schemas are inferred from the source.
"""

RUN_REQUESTS_SCHEMA = (
    "run_id bigint, submitted_at timestamp_ntz, locale_name string, job_type string, "
    "env_type string, cpgn_type string, run_date string, test_type string, campaign_id bigint, "
    "email_address string"
)

VAR_DEFS_SCHEMA = (
    "run_id bigint, campaign_id bigint, module_id bigint, var_position int, var_source string, "
    "var_structure string, tpid bigint, eapid bigint"
)

# Event columns shared by all audit tables.
AUDIT_COLUMNS = (
    "source_name string, source_id bigint, is_complete int, status string, "
    "start_date timestamp_ntz, end_date timestamp_ntz, error_message string, row_counts int, "
    "file_path string"
)

FIXED_SCHEMAS = {
    "run_requests": RUN_REQUESTS_SCHEMA,
    "run_flags": "run_id bigint, flag string",
    "var_defs": VAR_DEFS_SCHEMA,
    "var_defs_backup": VAR_DEFS_SCHEMA,
    "process_config": "id bigint, process_name string, locale string, brand string",
    "table_routes": "route_id bigint, env_type string, table_name string, server_name string",
    "audit_log": f"log_id bigint, attempt_id bigint, log_table string, {AUDIT_COLUMNS}",
}
