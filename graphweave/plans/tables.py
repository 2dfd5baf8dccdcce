"""Loading the tables of a data folder by name.

A data folder holds one Parquet table per name (`<folder>/<name>.parquet`):
the published graph (`graph_nodes`, `graph_edges`), the raw records of a
release (`entity_rows`, `officer_rows`, `intermediary_rows`, `address_rows`,
`relationship_rows`) and user requests (`lookup_requests`, `search_requests`,
`search_criteria`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphweave.graph import Graph
from graphweave.sources.graph_io import open_graph
from graphweave.sources.records import SOURCE_SCHEMAS, read_records

NODE_SOURCES = ("entity", "officer", "intermediary", "address")


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_graph(spark: SparkSession, data_dir: str, register: bool = False) -> Graph:
    """The published graph of a data folder, opened and checked."""
    return open_graph(spark, table_path(data_dir, "graph_nodes"), table_path(data_dir, "graph_edges"), register)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def load_source(spark: SparkSession, data_dir: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """A raw record source (`entity`, `officer`, `intermediary`, `address`,
    `relationship`) with its declared schema, from `<kind>_rows.parquet` or,
    with fmt='csv', from a headed `<kind>_rows.csv`; absent sources are empty."""
    path = table_path(data_dir, f"{kind}_rows") if fmt == "parquet" else f"{data_dir.rstrip('/')}/{kind}_rows.csv"
    return read_records(spark, path, SOURCE_SCHEMAS[kind], fmt)
