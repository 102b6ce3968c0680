"""Sources and sinks: raw tables, stored results and CSV files."""

from scrubframe.sources.tables import (
    CAFE_CSV_LINES_SCHEMA,
    CAFE_TRANSACTIONS_SCHEMA,
    JOB_POSTINGS_SCHEMA,
    create_table,
    read_cafe_csv_lines,
    read_cafe_transactions,
    read_job_postings,
    scan_table,
    table_path,
)

__all__ = [
    "CAFE_CSV_LINES_SCHEMA",
    "CAFE_TRANSACTIONS_SCHEMA",
    "JOB_POSTINGS_SCHEMA",
    "create_table",
    "read_cafe_csv_lines",
    "read_cafe_transactions",
    "read_job_postings",
    "scan_table",
    "table_path",
]
