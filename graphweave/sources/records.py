"""Raw per-type records of a release, read with declared schemas.

A release delivers four record sources (entities, officers, intermediaries,
addresses) and one relationship source. Sources are read with the schemas
below rather than inferred ones, so a source that is absent still yields a
typed, empty DataFrame, and rows whose values sit one column too far to the
right ("ragged" rows) load like any other row instead of being dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*names: str, id_cols: tuple[str, ...] = ("node_id",)) -> T.StructType:
    fields = []
    for n in names:
        if n in id_cols:
            fields.append(T.StructField(n, T.LongType()))
        elif n == "loaded_at":
            fields.append(T.StructField(n, T.TimestampType()))
        else:
            fields.append(T.StructField(n, T.StringType()))
    return T.StructType(fields)


# Declared column lists of the five raw sources, in delivery order.
ENTITY_SCHEMA = _schema(
    "node_id", "name", "jurisdiction", "jurisdiction_description", "country_codes", "countries",
    "incorporation_date", "inactivation_date", "struck_off_date", "closed_date", "ibc_ruc", "status",
    "company_type", "service_provider", "source_label", "valid_until", "note", "loaded_at")
OFFICER_SCHEMA = _schema(
    "node_id", "name", "country_codes", "countries", "source_label", "valid_until", "note", "loaded_at")
INTERMEDIARY_SCHEMA = OFFICER_SCHEMA
ADDRESS_SCHEMA = _schema(
    "node_id", "name", "address", "country_codes", "countries", "source_label", "valid_until", "note", "loaded_at")
RELATIONSHIP_SCHEMA = _schema(
    "node_id_start", "node_id_end", "rel_type", "link", "status", "creation_date", "start_date", "end_date",
    "source_label", "valid_until", "loaded_at", id_cols=("node_id_start", "node_id_end"))

SOURCE_SCHEMAS = {
    "entity": ENTITY_SCHEMA,
    "officer": OFFICER_SCHEMA,
    "intermediary": INTERMEDIARY_SCHEMA,
    "address": ADDRESS_SCHEMA,
    "relationship": RELATIONSHIP_SCHEMA,
}


def read_records(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 line_breaks_in_text: bool = True) -> DataFrame:
    """Read one raw source with a declared schema; an absent source gives an empty DataFrame.

    Parquet columns are read by name with the declared types. CSV sources must
    have a header line; they are read in PERMISSIVE mode, which keeps a row that
    has more fields than the header (the extra trailing field is dropped) and
    fills missing trailing fields with null, so no record is lost. Text keeps
    its leading and trailing spaces; quoted text may hold
    doubled quotes, commas and line breaks, so each file is read by one task.
    For files known to hold no line breaks inside quotes, `line_breaks_in_text=False`
    gives the same rows and splits large files over many tasks.
    """
    reader = spark.read.schema(schema)
    try:
        if fmt == "parquet":
            return reader.parquet(path)
        if fmt == "csv":
            return reader.options(header=True, mode="PERMISSIVE", multiLine=line_breaks_in_text, quote='"', escape='"', enforceSchema=True,
                                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
        raise ValueError(f"unsupported source format: {fmt}")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], schema)
        raise
