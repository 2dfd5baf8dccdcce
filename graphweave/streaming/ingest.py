"""Continuous ingest of raw release records into edge and node tables.

Sources are folders (or globs) of Parquet files that keep receiving new files.
Each micro-batch is appended as its own folder `<table>/epoch=<n>`, written
with overwrite: if a batch is replayed after a crash, it replaces its earlier,
possibly partial, output instead of adding to it. Together with the stream's
checkpoint (which records the files each epoch consumed) this gives exactly
one output row per input row across stops and restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphweave.operators.ingest import normalize_source
from graphweave.sources.records import RELATIONSHIP_SCHEMA, SOURCE_SCHEMAS

# Edge ids of streamed edges: epoch * 2^44 + the row's unique id within its
# micro-batch (partition index * 2^33 + position in partition). Micro-batches
# are kept below 2^11 partitions so the two parts never overlap.
EPOCH_SHIFT = 44
MAX_BATCH_PARTITIONS = 2048


def epoch_ids(batch: DataFrame, epoch_id: int) -> DataFrame:
    """Add `id`: a 64-bit value unique across all micro-batches of a stream, and
    the same when a batch is replayed from the same input files."""
    if batch.rdd.getNumPartitions() > MAX_BATCH_PARTITIONS:
        batch = batch.coalesce(MAX_BATCH_PARTITIONS)
    return batch.withColumn("id", F.lit(epoch_id << EPOCH_SHIFT) + F.monotonically_increasing_id())


def write_epoch(df: DataFrame, table_dir: str, epoch_id: int) -> None:
    """Write one micro-batch as its own folder, replacing an earlier attempt at it."""
    df.write.mode("overwrite").parquet(f"{table_dir}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, table_dir: str, schema: T.StructType, keep_epoch: bool = False) -> DataFrame:
    """The rows appended so far; the `epoch` folder column is kept only on request."""
    try:
        df = spark.read.parquet(table_dir)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            df = spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("int"))
        else:
            raise
    return df if keep_epoch else df.drop("epoch")


EDGE_STREAM_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("source_id", T.LongType()),
    T.StructField("target_id", T.LongType()), T.StructField("edge_type", T.StringType()),
    T.StructField("loaded_at", T.TimestampType())])

NODE_STREAM_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("display_name", T.StringType()),
    T.StructField("node_type", T.StringType()), T.StructField("loaded_at", T.TimestampType())])


def stream_reader(spark: SparkSession, schema: T.StructType, source: str, file_glob: str | None,
                  max_files_per_trigger: int | None):
    """A Parquet file-stream reader over the folder `source`, optionally only
    for file names matching `file_glob`. Files are taken oldest first."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def ingest_relationships(spark: SparkSession, source: str, edges_dir: str, checkpoint_dir: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn every relationship record arriving under `source` into one edge row
    (id, source_id, target_id, edge_type, loaded_at) appended under `edges_dir`.

    `source` is a folder; `file_glob` limits it to matching file names.
    Runs until the files present at start are consumed (available-now
    trigger), then returns the edge table read back. Late rows are kept:
    nothing is dropped by age. Run again with the same `checkpoint_dir` to
    pick up files that arrived since.
    """
    stream = stream_reader(spark, RELATIONSHIP_SCHEMA, source, file_glob, max_files_per_trigger).parquet(source)

    def append(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(F.col("node_id_start").alias("source_id"), F.col("node_id_end").alias("target_id"),
                            F.col("rel_type").alias("edge_type"), "loaded_at")
        write_epoch(epoch_ids(rows, epoch_id).select("id", "source_id", "target_id", "edge_type", "loaded_at"),
                    edges_dir, epoch_id)

    q = (stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_epochs(spark, edges_dir, EDGE_STREAM_SCHEMA)


def ingest_node_records(spark: SparkSession, sources: dict[str, tuple[str, str | None]], nodes_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn every record arriving in the per-type sources ({kind: (folder, file glob)}, kinds
    entity, officer, intermediary, address) into one node row (id, display_name,
    node_type, loaded_at) appended under `nodes_dir`. The four streams run as one
    query with one checkpoint. Returns the node table read back."""
    parts = []
    for kind, (folder, file_glob) in sources.items():
        reader = stream_reader(spark, SOURCE_SCHEMAS[kind], folder, file_glob, max_files_per_trigger)
        parts.append(normalize_source(reader.parquet(folder), kind, keep=("loaded_at",)))
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)

    def append(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, nodes_dir, epoch_id)

    q = (stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_epochs(spark, nodes_dir, NODE_STREAM_SCHEMA)
