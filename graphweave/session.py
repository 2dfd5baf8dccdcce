"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are planned for: adaptive execution re-plans joins
# from runtime sizes, coalesces small shuffle partitions and splits skewed
# join partitions; timestamps are rendered in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Lineage cuts (`DataFrame.checkpoint`) and job outputs whose location the
    caller does not give go here. The folder must be shared by all executors;
    only a local-mode session without the setting gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        # A local-mode session runs on one machine, so a folder of its own is shared by construction.
        path = tempfile.mkdtemp(prefix="graphweave-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/graphweave-runs/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once under `spark.checkpoint.dir` and read it back.

    This cuts the lineage: later steps neither repeat the work nor depend on any executor's local disk. Unlike
    `checkpoint()`, it computes the rows once and keeps them in compressed columns.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
