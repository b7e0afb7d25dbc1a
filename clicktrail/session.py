"""Session settings and the shared work folder for tables the jobs write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (partition coalescing and skew-join
# splitting) and a UTC session zone for any display of instants.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "clicktrail", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a new local folder is created and set
    as the checkpoint folder; on a cluster an unset folder is an error, since a
    machine-local folder would not be visible to every executor.
    """
    folder = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {WORK_DIR_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="clicktrail-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the work folder and read it back.

    Steps that read it several times start from files, also after executors are lost.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
