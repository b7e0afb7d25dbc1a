"""Landed tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

HITS = "hits"
HIT_LINES = "hit_lines"
FEED_FILES = "feed_files"
OWN_HOSTS = "own_hosts"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan.

    With ``spread``, an input that yields fewer splits than the session's default
    parallelism (a small table stored as one row group) is redistributed round-robin, so
    CPU-heavy per-row parsing uses every core.  Large inputs already have many splits and
    are read as they are.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            return df.repartition(cores)
    return df


# Error conditions Spark raises for a table folder that does not exist yet or is empty.
MISSING_TABLE_CONDITIONS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet table written by an earlier run, or None if none was written yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in MISSING_TABLE_CONDITIONS:
            return None
        raise


def hits(spark: SparkSession, folder: str) -> DataFrame:
    """Landed hit-level data: one row per page request (re-sent hits repeat the row)."""
    return read_table(spark, folder, HITS)


def hit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivered hit files, one row per text line: file_name, line_no, line.

    Parsing a line (CSV splitting and type checks) costs far more than reading it, so a
    line table with few splits is spread over all cores.
    """
    return read_table(spark, folder, HIT_LINES, spread=True)


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery manifest: one row per announced file."""
    return read_table(spark, folder, FEED_FILES)


def own_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's own host names."""
    return read_table(spark, folder, OWN_HOSTS)
