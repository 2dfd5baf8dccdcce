"""Sources and sinks: the Parquet graph, raw release records, JSON output."""

from graphweave.sources.graph_io import (TableNotFoundError, describe_schema, open_graph, table_counts, type_name,
                                         read_written_graph, write_graph, write_sorted_by_id)
from graphweave.sources.records import SOURCE_SCHEMAS, read_records

__all__ = [
    "SOURCE_SCHEMAS", "TableNotFoundError", "describe_schema", "open_graph", "read_records",
    "read_written_graph", "table_counts", "type_name", "write_sorted_by_id",
]
