"""Inputs and outputs: declared schemas, parquet and CSV readers, CSV reports, stored tables."""

from keelson.sources.tables import (
    LoadHistory,
    conform,
    export_csv,
    infer_types,
    load_csv,
    load_exports,
    read_csv,
    read_table,
    replace_table,
    snake_case,
    store_divided,
    write_csv,
)

__all__ = ["LoadHistory", "conform", "export_csv", "infer_types", "load_csv", "load_exports", "read_csv", "read_table",
           "replace_table", "snake_case", "store_divided", "write_csv"]
