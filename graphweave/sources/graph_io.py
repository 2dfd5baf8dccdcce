"""Opening, describing and writing a graph stored as two Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphweave.graph import Graph, check_core_columns, with_long_ids


class TableNotFoundError(FileNotFoundError):
    """A graph table is missing."""


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            raise TableNotFoundError(f"{table} table not found: {path}") from e
        raise


def open_graph(spark: SparkSession, nodes_path: str, edges_path: str, register: bool = True) -> Graph:
    """Open the node and edge tables lazily and check them.

    Nodes are checked first: a missing table raises TableNotFoundError naming
    it. Core columns must exist and ids must read as 64-bit integers; ids are
    cast to BIGINT, everything else stays as stored. With register=True both
    tables become temp views `nodes` and `edges`.
    """
    nodes = _read_parquet(spark, nodes_path, "nodes")
    edges = _read_parquet(spark, edges_path, "edges")
    check_core_columns(nodes, edges)
    for name, df, cols in (("nodes", nodes, ("id",)), ("edges", edges, ("id", "source_id", "target_id"))):
        for c in cols:
            dt = df.schema[c].dataType
            if not isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)) and not (
                    isinstance(dt, T.DecimalType) and dt.scale == 0 and dt.precision <= 20):
                raise TypeError(f"{name}.{c} has type {dt.simpleString()}, not a 64-bit integer")
    graph = with_long_ids(nodes, edges)
    if register:
        graph.nodes.createOrReplaceTempView("nodes")
        graph.edges.createOrReplaceTempView("edges")
    return graph


def table_counts(graph: Graph) -> DataFrame:
    """Row counts of both tables, every row counted: (table_name, row_count)."""
    n = graph.nodes.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("nodes").alias("table_name"), "row_count")
    e = graph.edges.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("edges").alias("table_name"), "row_count")
    return n.unionByName(e)


def type_name(dt: T.DataType) -> str:
    """SQL-style upper-case type name, with strings shown as VARCHAR."""
    if isinstance(dt, T.StringType):
        return "VARCHAR"
    if isinstance(dt, T.LongType):
        return "BIGINT"
    if isinstance(dt, T.IntegerType):
        return "INTEGER"
    if isinstance(dt, T.ShortType):
        return "SMALLINT"
    if isinstance(dt, T.ByteType):
        return "TINYINT"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dt, T.BinaryType):
        return "BLOB"
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{type_name(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{type_name(dt.keyType)}, {type_name(dt.valueType)}>"
    if isinstance(dt, T.StructType):
        return "STRUCT<" + ", ".join(f"{f.name}: {type_name(f.dataType)}" for f in dt.fields) + ">"
    return dt.simpleString().upper()


SCHEMA_ROWS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
])


def describe_schema(spark: SparkSession, graph: Graph) -> DataFrame:
    """One row per column of nodes, then edges: (table_name, ordinal, name, type, nullable).

    Only table metadata is read; the rows are built from the two schemas.
    """
    rows = []
    for table, df in (("nodes", graph.nodes), ("edges", graph.edges)):
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((table, i, f.name, type_name(f.dataType), bool(f.nullable)))
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def write_sorted_by_id(df: DataFrame, path: str) -> None:
    """Write a table as Parquet to a folder that must not exist yet, range-partitioned and
    sorted by id so that every file and row group covers a narrow id range that
    readers can skip by min/max statistics."""
    df.repartitionByRange("id").sortWithinPartitions("id").write.parquet(path)


def _newest_copy(spark: SparkSession, out_dir: str) -> int:
    """The number of the copy that was written last to a folder, 0 if there is none."""
    try:
        return spark.read.schema("copy int").parquet(f"{out_dir}/copies").agg(F.max("copy")).first()[0] or 0
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def read_written_graph(spark: SparkSession, out_dir: str) -> Graph:
    """The graph that `write_graph` last wrote to a folder."""
    copy = f"{out_dir}/copy-{_newest_copy(spark, out_dir)}"
    return Graph(spark.read.parquet(f"{copy}/nodes"), spark.read.parquet(f"{copy}/edges"))


def write_graph(spark: SparkSession, graph: Graph, out_dir: str) -> DataFrame:
    """Write all nodes and edges, columns unchanged, and report the row counts read back from the written copy.

    A copy is a folder of its own (`copy-1/nodes`, `copy-1/edges`, ...). Once it is complete, its number is added to the
    table `copies`, and `read_written_graph` opens the newest one. A second write so replaces the first at once, without
    disturbing those who still read it; earlier copies stay until their owner deletes them.
    """
    number = _newest_copy(spark, out_dir) + 1
    write_sorted_by_id(graph.nodes, f"{out_dir}/copy-{number}/nodes")
    write_sorted_by_id(graph.edges, f"{out_dir}/copy-{number}/edges")
    spark.createDataFrame([(number,)], "copy int").coalesce(1).write.mode("append").parquet(f"{out_dir}/copies")
    return table_counts(read_written_graph(spark, out_dir))
