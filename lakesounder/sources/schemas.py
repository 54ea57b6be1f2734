"""Explicit schemas and keys for the raw tables. Columns are resolved by name, and schemas are never inferred."""

DATABASE_KEY = ("catalog_name", "database_name")
TABLE_KEY = (*DATABASE_KEY, "table_name")
RUN_TABLE_KEY = ("run_id", *TABLE_KEY)
WALK_KEY = ("table_path", "run_id")
COMMIT_KEY = ("table_root", "version")

PROFILE_RUNS = "run_id bigint, started_at timestamp_ltz"

DATABASE_LISTINGS = "run_id bigint, catalog_name string, database_name string"

TABLE_LISTINGS = "run_id bigint, catalog_name string, database_name string, table_name string, is_temporary boolean"

TABLE_DETAILS = """
    run_id bigint, catalog_name string, database_name string, table_name string,
    format string, id string, name string, description string, location string,
    created_at timestamp_ltz, last_modified timestamp_ltz, partition_columns array<string>,
    num_files bigint, size_bytes bigint, properties string,
    min_reader_version int, min_writer_version int, error string
"""

STORAGE_ENTRIES = """
    table_path string, run_id bigint, path string, name string, size_bytes bigint, modification_time bigint
"""

LISTING_FAILURES = "table_path string, run_id bigint, path string, error string"

LOG_LINES = "table_root string, version bigint, committed_at timestamp_ltz, line string"

LOG_CHECKPOINTS = """
    table_root string, version bigint, shard int, shard_count int,
    add_file struct<path string, size bigint, modification_time bigint>,
    meta_data struct<
        id string, description string, partition_columns array<string>, configuration string, created_time bigint>,
    protocol struct<min_reader_version int, min_writer_version int>
"""

RAW_TABLES = {
    "profile_runs": PROFILE_RUNS,
    "database_listings": DATABASE_LISTINGS,
    "table_listings": TABLE_LISTINGS,
    "table_details": TABLE_DETAILS,
    "storage_entries": STORAGE_ENTRIES,
    "listing_failures": LISTING_FAILURES,
    "log_lines": LOG_LINES,
    "log_checkpoints": LOG_CHECKPOINTS,
}

# A lake whose logs were collected from storage has two extra tables. Their rows and the log rows are tagged with the
# run that collected them. A log_collections row supersedes the data from earlier runs for one commit or checkpoint,
# or for the entire log if version is null. A row with a null table_root is only a completion marker for its run.
COLLECTED_BY = "collected_by"
LOG_UNIT_KEY = (*COMMIT_KEY, "is_checkpoint")
SCHEMAS = {
    **RAW_TABLES,
    "log_files": "table_root string, version bigint, is_checkpoint boolean, digest bigint, table_id string",
    "log_collections": "table_root string, version bigint, is_checkpoint boolean",
}
