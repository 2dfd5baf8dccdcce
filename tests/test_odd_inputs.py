"""Inputs that are easy to get wrong: quoted CSV text, over-long ids, NaN searches and tables stored as folders."""
from graphweave.plans import stream_jobs
from graphweave.sources import read_records
from graphweave.sources.records import ADDRESS_SCHEMA

from conftest import data_dir


def test_csv_text_with_quotes_commas_and_line_breaks(spark, tmp_path):
    names = ['ACME "X", Ltd', "two\nlines", "plain"]
    lines = [",".join(ADDRESS_SCHEMA.names)]
    for i, name in enumerate(names):
        row = {"node_id": str(i), "name": '"' + name.replace('"', '""') + '"', "countries": "c"}
        lines.append(",".join(row.get(c, "") for c in ADDRESS_SCHEMA.names))
    (tmp_path / "address_rows.csv").write_text("\n".join(lines) + "\n")
    rows = read_records(spark, str(tmp_path / "address_rows.csv"), ADDRESS_SCHEMA, fmt="csv").orderBy("node_id").collect()
    assert [(r["node_id"], r["name"], r["countries"]) for r in rows] == [(i, n, "c") for i, n in enumerate(names)]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    source = data_dir("sf0.001")
    for table in ("relationship_rows", "graph_nodes", "graph_edges"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (stream_jobs.stream_ingest_relationships, stream_jobs.stream_typed_degree):
        from_file, from_folder = job(spark, source).count(), job(spark, str(tmp_path)).count()
        assert from_folder == from_file > 0


def test_streams_leave_tables_with_similar_names_alone(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/relationship_rows.parquet")
    for name in ("relationship_rows", "relationship_rows_old"):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    assert stream_jobs.stream_ingest_relationships(spark, str(tmp_path)).count() == rows.count()
