"""Readers and writers: ERP extracts, query scans, delimited text, versioned tables."""

from starloom.sources.delimited import export_delimited, read_delimited, write_delimited
from starloom.sources.erp import ERP_SCHEMAS, ErpExtract, erp_schema
from starloom.sources.jdbc import jdbc_query_scan, jdbc_write
from starloom.sources.scan import parquet_query_scan, range_predicates
from starloom.sources.warehouse import (LoadReport, MonthPartitionedTable, TableStore, current_version,
                                        observed_write)

__all__ = [
    "ERP_SCHEMAS", "ErpExtract", "LoadReport", "MonthPartitionedTable", "TableStore",
    "current_version", "erp_schema", "export_delimited", "jdbc_query_scan", "jdbc_write",
    "observed_write",
    "parquet_query_scan", "range_predicates", "read_delimited", "write_delimited",
]
