"""Building the node and edge tables from one release of raw records.

Nothing is cleaned on the way: repeated records, repeated or null ids and
ragged rows all become node rows, and every relationship row becomes an edge.
Edge ids are dense (1..N) and repeatable: they follow a total order of the
relationship rows' values, so the same input always gets the same ids,
however it is partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphweave.graph import Graph
from graphweave.operators.skew import hot_keys, salted_join
from graphweave.session import shared_dir, stored
from graphweave.sources.graph_io import table_counts, write_sorted_by_id

# Node type given to the records of each source, and the column that names them.
NODE_SOURCE_TYPES = {"entity": "entity", "officer": "officer", "intermediary": "intermediary", "address": "address"}
NAME_COLUMN = {"entity": "name", "officer": "name", "intermediary": "name", "address": "address"}

RELATIONSHIP_ORDER = ["node_id_start", "node_id_end", "rel_type", "link", "status", "creation_date", "start_date",
                      "end_date", "source_label", "valid_until", "loaded_at"]


def normalize_source(records: DataFrame, kind: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map one record source to (id, display_name, node_type, *keep)."""
    return records.select(F.col("node_id").cast("bigint").alias("id"),
                          F.col(NAME_COLUMN[kind]).alias("display_name"),
                          F.lit(NODE_SOURCE_TYPES[kind]).alias("node_type"), *keep)


def union_node_sources(sources: dict[str, DataFrame], tag: bool = True) -> DataFrame:
    """Bag union of the per-type node rows, every row kept; with tag=True a
    `source_table` column names the source each row came from."""
    parts = []
    for kind, df in sources.items():
        part = normalize_source(df, kind)
        if tag:
            part = part.withColumn("source_table", F.lit(f"{kind}_rows"))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def dense_ids(df: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """Number the rows 1..N in ascending order of `order` (nulls first, text by
    code point); exact repeats get consecutive numbers.

    A global sort range-partitions the rows (ties on a hot leading key are split
    by the following columns), each row takes its position inside its sorted
    partition, and a running sum over the per-partition row counts (one small
    row per partition) gives each partition's offset. The sorted rows are
    checkpointed to the shared checkpoint folder first, so positions cannot
    shift if a task is recomputed after an executor is lost.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sorted_rows = (df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order])
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_pos", F.monotonically_increasing_id()))
    stable = sorted_rows.checkpoint(eager=True)
    sizes = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    run = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to number in one task and broadcast.
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(run), F.lit(0)).alias("_offset"))
    numbered = stable.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")).drop(
        "_part", "_pos", "_first", "_offset")


def assign_edge_ids(relationships: DataFrame) -> DataFrame:
    """Every relationship row with its dense edge id: (id, node_id_start, node_id_end, rel_type)."""
    return dense_ids(relationships, RELATIONSHIP_ORDER).select("id", "node_id_start", "node_id_end", "rel_type")


def normalize_edges(relationships: DataFrame) -> DataFrame:
    """Relationship rows as core edge columns with dense ids: (id, source_id, target_id, edge_type).
    Ends are not checked against any node table."""
    return assign_edge_ids(relationships).select(
        "id", F.col("node_id_start").alias("source_id"), F.col("node_id_end").alias("target_id"),
        F.col("rel_type").alias("edge_type"))


def build_graph(spark: SparkSession, sources: dict[str, DataFrame], relationships: DataFrame,
                out_dir: str) -> DataFrame:
    """Turn one release into node and edge tables written as Parquet under
    `out_dir/nodes` and `out_dir/edges` (new folders), and return
    (table_name, row_count) read back from the written tables."""
    nodes = union_node_sources(sources, tag=False)
    edges = normalize_edges(relationships)
    write_sorted_by_id(nodes, f"{out_dir}/nodes")
    write_sorted_by_id(edges, f"{out_dir}/edges")
    return table_counts(Graph(spark.read.parquet(f"{out_dir}/nodes"), spark.read.parquet(f"{out_dir}/edges")))


def with_known_ends(relationships: DataFrame, known: DataFrame) -> DataFrame:
    """The relationships with `start_known` and `end_known`: whether each end is one of the distinct ids `_id` of
    `known`. Ends that many relationships share are split over many tasks."""
    hot = hot_keys(relationships.select(F.explode(F.array("node_id_start", "node_id_end")).alias("id")))
    for key, other, flag in (("node_id_start", "node_id_end", "start_known"), ("node_id_end", "node_id_start", "end_known")):
        ids = known.select(F.col("_id").alias(key), F.lit(True).alias(flag))
        relationships = salted_join(relationships, ids, key, hot, spread=[other], how="left").withColumn(
            flag, F.coalesce(flag, F.lit(False)))
    return relationships


def release_link_check(sources: dict[str, DataFrame], relationships: DataFrame) -> DataFrame:
    """Every relationship row with start_known, end_known, self_loop and
    rel_type_missing flags. Known ids are the non-null node ids of the sources."""
    known = reduce(DataFrame.unionByName, [s.select(F.col("node_id").cast("bigint").alias("_id")) for s in
                                           sources.values()]).where(F.col("_id").isNotNull()).distinct()
    r = with_known_ends(relationships, known)
    return r.select("node_id_start", "node_id_end", "rel_type",
                    "start_known", "end_known",
                    (F.col("node_id_start") == F.col("node_id_end")).alias("self_loop"),
                    F.col("rel_type").isNull().alias("rel_type_missing"), *[
                        c for c in relationships.columns if c not in ("node_id_start", "node_id_end", "rel_type")])


def publish_release(sources: dict[str, DataFrame], relationships: DataFrame, out_dir: str) -> DataFrame:
    """Turn one release into a graph fit to serve; return its nodes with their numbers of published edges.

    Written under `out_dir`, which must not exist yet: `nodes` (one row per id, from its latest record; ties go to the
    smallest node_type, then display_name), `edges` (typed, both ends published, repeats merged, dense ids),
    `rejected_records` (no id) and `rejected_relationships` (with the reason).
    """
    spark = relationships.sparkSession
    records = reduce(DataFrame.unionByName, [normalize_source(s, k, ("loaded_at",)) for k, s in sources.items()])
    age = F.coalesce(-F.unix_micros("loaded_at"), F.lit((1 << 63) - 1)).alias("age")
    latest = (records.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.min(F.struct(age, "node_type", "display_name")).alias("r")).select("id", "r.node_type", "r.display_name"))
    write_sorted_by_id(latest, f"{out_dir}/nodes")
    nodes = spark.read.schema(latest.schema).parquet(f"{out_dir}/nodes")
    unnamed = [s.where(F.col("node_id").isNull()).withColumn("source", F.lit(k)) for k, s in sources.items()]
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), unnamed).write.parquet(f"{out_dir}/rejected_records")

    reason = (F.when(F.col("rel_type").isNull(), "no type").when(~F.col("start_known"), "unknown start")
              .when(~F.col("end_known"), "unknown end"))
    checked = stored(with_known_ends(relationships, nodes.select(F.col("id").alias("_id"))).withColumn("reason", reason), "checked")
    checked.where("reason IS NOT NULL").write.parquet(f"{out_dir}/rejected_relationships")
    content = [c for c in relationships.columns if c != "loaded_at"]
    merged = checked.where("reason IS NULL").groupBy(*content).agg(F.min("loaded_at").alias("loaded_at"))
    new_edges = normalize_edges(merged.select(*relationships.columns))
    write_sorted_by_id(new_edges, f"{out_dir}/edges")
    edges = spark.read.schema(new_edges.schema).parquet(f"{out_dir}/edges")

    end = F.explode(F.array(F.struct(F.col("source_id").alias("id"), F.lit(1).alias("leaves")),
                            F.struct(F.col("target_id").alias("id"), F.lit(0).alias("leaves"))))
    degrees = edges.select(end.alias("e")).groupBy("e.id").agg(
        F.sum("e.leaves").alias("edges_out"), F.sum(1 - F.col("e.leaves")).alias("edges_in"))
    return nodes.join(degrees, "id", "left").fillna(0, ["edges_out", "edges_in"])


def party_name(name: str) -> Column:
    """A name without differences in case and spacing; null if blank. The final form of sigma counts as the other."""
    spaced = F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " "))
    return F.when(spaced != "", F.translate(F.lower(spaced), "ς", "σ"))


def release_name_matches(sources: dict[str, DataFrame], nodes: DataFrame) -> DataFrame:
    """Every record of a release with the number of node ids of its type that bear its name, and the smallest of them.

    The nodes are first counted per type and name, so that a common name adds one row to the join and no record is
    compared with more than that.
    """
    named = nodes.select("node_type", party_name("display_name").alias("_name"), F.col("id").alias("match_id"))
    known = (named.where("_name IS NOT NULL").distinct().groupBy("node_type", "_name")
             .agg(F.count("*").alias("matches"), F.min("match_id").alias("match_id")))
    known = known.select(F.concat_ws(":", "node_type", "_name").alias("_party"), "matches", "match_id")
    records = union_node_sources(sources, tag=False)
    name = party_name("display_name")
    records = records.withColumn("_party", F.when(name.isNotNull(), F.concat_ws(":", "node_type", name)))
    # Records without a name match nothing; an empty key, which no node has, is spread like any other common one.
    records = records.fillna("", ["_party"])
    found = salted_join(records, known, "_party", hot_keys(records.select("_party")), spread=["id", "display_name"], how="left")
    return found.select("id", "display_name", "node_type", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"), "match_id")
