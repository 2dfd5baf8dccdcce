"""Typed link counts kept current while edges arrive.

The edge table is read as a stream and joined with the node table (a fixed
table) on the neighbour id; a stateful aggregation keeps one running count per
(node, neighbour type) in the stream's state store. Each micro-batch emits
only the counts it changed (update mode) and appends them as `epoch=<n>`
(overwritten on replay). The current counts are, per key, the row of the
latest epoch, folded into (node_id, count, details).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphweave.operators.adjacency import count_summary, type_multiplicity
from graphweave.session import shared_dir
from graphweave.streaming.ingest import read_epochs, stream_reader, write_epoch

UPDATE_SCHEMA = T.StructType([
    T.StructField("seed_id", T.LongType()), T.StructField("node_type", T.StringType()),
    T.StructField("cnt", T.LongType())])


def stream_typed_degree(spark: SparkSession, edges_source: str, edges_schema: T.StructType, nodes: DataFrame,
                        out_dir: str, checkpoint_dir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the edge files in folder `edges_source` (names matching
    `file_glob`) and return (node_id, count, details) for every node with at
    least one counted link, equal to the batch typed degree without its zero rows."""
    edges = stream_reader(spark, edges_schema, edges_source, file_glob, max_files_per_trigger).parquet(edges_source)
    # The per-id type counts are computed once and stored in the shared
    # checkpoint folder, so each micro-batch joins a stored table instead of
    # aggregating the node table again.
    shared_dir(spark)
    types = type_multiplicity(nodes).checkpoint(eager=True)
    oriented = (edges.select(F.col("source_id").alias("seed_id"), F.col("target_id").alias("neighbor_id"))
                .unionByName(edges.select(F.col("target_id").alias("seed_id"), F.col("source_id").alias("neighbor_id"))))
    counts = (oriented.join(types, "neighbor_id")
              .groupBy("seed_id", "node_type").agg(F.sum("k").alias("cnt")))

    def append(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select("seed_id", "node_type", F.col("cnt").cast("bigint").alias("cnt")), out_dir, epoch_id)

    q = (counts.writeStream.outputMode("update").foreachBatch(append)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return current_typed_degree(spark, out_dir, nodes)


def current_typed_degree(spark: SparkSession, out_dir: str, nodes: DataFrame) -> DataFrame:
    """Fold the appended updates into the current (node_id, count, details) of
    the ids that have node rows."""
    updates = read_epochs(spark, out_dir, UPDATE_SCHEMA, keep_epoch=True)
    latest = updates.groupBy("seed_id", "node_type").agg(F.max_by("cnt", "epoch").alias("cnt"))
    summary = count_summary(latest, ["seed_id"]).join(
        nodes.select(F.col("id").alias("seed_id")).distinct(), "seed_id", "left_semi")
    return summary.select(F.col("seed_id").alias("node_id"), "count", "details")
