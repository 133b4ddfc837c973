"""Readers and writers: Parquet tables, CSV files and the upload landing folder."""

from chartlake.sources.csv_files import (
    discover_schema,
    guard_missing,
    read_csv,
    read_csv_lossless,
    write_csv,
)
from chartlake.sources.landing import (
    ACCEPTED_GLOB,
    bind_fields,
    parse_records,
    read_landing,
    read_landing_files,
    records_of_text,
    screen_uploads,
    split_records,
)
from chartlake.sources.tables import ensure_database, load_table, read_partition, read_table, write_table

__all__ = [
    "ACCEPTED_GLOB",
    "bind_fields",
    "ensure_database",
    "discover_schema",
    "guard_missing",
    "load_table",
    "parse_records",
    "read_csv",
    "read_csv_lossless",
    "read_landing",
    "read_landing_files",
    "read_partition",
    "read_table",
    "records_of_text",
    "screen_uploads",
    "split_records",
    "write_csv",
    "write_table",
]
