"""Readers and writers: Parquet landing tables and ``;``-separated CSV exports."""
from procurelake.sources.tables import (
    FILE_COL,
    ORDINAL_COL,
    RAW_COLUMNS,
    RAW_DATA_COLUMNS,
    RAW_SCHEMA,
    export_files,
    export_rows,
    page_requests,
    read_table,
)

__all__ = [
    "FILE_COL",
    "ORDINAL_COL",
    "RAW_COLUMNS",
    "RAW_DATA_COLUMNS",
    "RAW_SCHEMA",
    "export_files",
    "export_rows",
    "page_requests",
    "read_table",
]
