"""Outputs: header CSV into time-stamped folders, JSON lines, and plain Parquet tables."""

from cardroom.sinks.export import (
    read_csv_report,
    stamped_path,
    write_bucketed_table,
    write_csv,
    write_json_lines,
    write_table,
)

__all__ = ["read_csv_report", "write_bucketed_table", "stamped_path", "write_csv", "write_json_lines", "write_table"]
