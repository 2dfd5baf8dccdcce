"""Streaming jobs over the data folder's tables, each run with its own output and checkpoint folders.

A table may be one Parquet file or a folder of part files. Streams take a single file only by a path pattern, so each table
is named by one that matches nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphweave.plans.tables import NODE_SOURCES, load_graph
from graphweave.session import new_run_dir
from graphweave.streaming import degree, ingest


def stream_ingest_relationships(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream `relationship_rows` into an edge table; returns the edges after the stream is drained."""
    out = out_dir or new_run_dir(spark, "edge-stream")
    return ingest.ingest_relationships(spark, f"{data_dir}/relationship_rows.parque[t]", f"{out}/edges",
                                       f"{out}/checkpoint")


def stream_ingest_node_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the four record sources into a node table; returns the nodes after the streams are drained."""
    out = out_dir or new_run_dir(spark, "node-stream")
    sources = {k: (f"{data_dir}/{k}_rows.parque[t]", None) for k in NODE_SOURCES}
    return ingest.ingest_node_records(spark, sources, f"{out}/nodes", f"{out}/checkpoint")


def stream_typed_degree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream `graph_edges` against the fixed node table, keeping typed link counts current."""
    out = out_dir or new_run_dir(spark, "degree-stream")
    graph = load_graph(spark, data_dir)
    return degree.stream_typed_degree(spark, f"{data_dir}/graph_edges.parque[t]", graph.edges.schema, graph.nodes,
                                      f"{out}/counts", f"{out}/checkpoint")
