"""Ingest of delivered hit files: parsing, counts, quarantine, manifest and copy checks.

All plans read the line table of delivered files (``file_name``, ``line_no``, ``line``)
and the delivery manifest.  Per-file results are grouped aggregates; files are compared
through order-independent fingerprints, so no file's lines are ever gathered in one task.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.timeparts import utc_day
from clicktrail.plans.duckdb_sql import HIT_FIELDS_SQL, PARSED_LINES_CTE
from clicktrail.schema import CORRUPT_COLUMN, HIT_FILE_COLUMNS
from clicktrail.session import fresh_output_dir
from clicktrail.sources import tables
from clicktrail.sources.hit_files import BLANK, CLEAN, CORRUPT, HEADER, parse_hit_lines, read_hits

log = logging.getLogger(__name__)


def corrupt_hits(lines: DataFrame) -> DataFrame:
    """The raw text of every corrupt data line, resent copies included."""
    return read_hits(lines).where(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN)


def clean_hits(lines: DataFrame) -> DataFrame:
    """Every clean data line as the twelve typed columns, without the marker column."""
    return read_hits(lines).where(F.col(CORRUPT_COLUMN).isNull()).select(*HIT_FILE_COLUMNS)


def ingest_counts(lines: DataFrame) -> DataFrame:
    """One row: corrupt and clean data lines, computed in a single aggregate."""
    return parse_hit_lines(lines).agg(
        F.count_if(F.col("kind") == CORRUPT).alias("corrupt_rows"),
        F.count_if(F.col("kind") == CLEAN).alias("clean_rows"),
    )


def ingest_counts_by_file(lines: DataFrame) -> DataFrame:
    """Per file: header, blank, clean and corrupt lines and the clean hits' time span."""
    return (
        parse_hit_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("kind") == HEADER).alias("header_rows"),
            F.count_if(F.col("kind") == BLANK).alias("blank_rows"),
            F.count_if(F.col("kind") == CLEAN).alias("clean_rows"),
            F.count_if(F.col("kind") == CORRUPT).alias("corrupt_rows"),
            F.min("hit_time_gmt").alias("first_hit"),
            F.max("hit_time_gmt").alias("last_hit"),
        )
    )


def hit_file_quarantine(lines: DataFrame) -> DataFrame:
    """Corrupt lines with their file, line number, the first rule broken and the raw line."""
    return (
        parse_hit_lines(lines)
        .where(F.col("kind") == CORRUPT)
        .select("file_name", "line_no", "reason", F.col("line").alias("raw"))
    )


def _file_stats(lines: DataFrame) -> DataFrame:
    return (
        parse_hit_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("kind").isin(CLEAN, CORRUPT)).alias("actual_rows"),
            F.count_if(F.col("kind") == CORRUPT).alias("corrupt_rows"),
        )
    )


def manifest_check(lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Each announced or delivered file against its manifest row: arrival, counts, damage."""
    announced = feed_files.select("file_name", "declared_rows", F.lit(True).alias("_announced"))
    joined = announced.join(_file_stats(lines).withColumn("_delivered", F.lit(True)), "file_name", "full_outer")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_delivered").isNull(), "missing")
        .when(F.col("_announced").isNull(), "unannounced")
        .when(F.col("declared_rows").isNull(), "no_count")
        .when(actual < F.col("declared_rows"), "short")
        .when(actual > F.col("declared_rows"), "long")
        .otherwise("ok")
    )
    return joined.select(
        "file_name",
        "declared_rows",
        actual.alias("actual_rows"),
        F.coalesce(F.col("corrupt_rows"), F.lit(0)).cast("long").alias("corrupt_rows"),
        status.alias("status"),
    )


def late_hits_by_file(lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per file, clean hits whose UTC day is before the file's feed day.

    Clean hits are first reduced to (file, day) counts, so the join with the manifest
    moves one row per file and day.
    """
    per_day = (
        parse_hit_lines(lines)
        .where(F.col("kind") == CLEAN)
        .groupBy("file_name", utc_day(F.col("hit_time_gmt")).alias("_day"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("hit_time_gmt").alias("_first"))
    )
    late = per_day.join(feed_files.select("file_name", "feed_date"), "file_name").where(F.col("_day") < F.col("feed_date"))
    return late.groupBy("file_name", "feed_date").agg(
        F.sum("_rows").cast("long").alias("late_rows"),
        F.min("_first").alias("earliest_late"),
        F.max(F.datediff(F.col("feed_date"), F.col("_day"))).cast("int").alias("max_days_late"),
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two order-independent 64-bit hashes of (line_no, line)."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.hash("line_no", "line").cast("long") * F.lit(2654435761) + F.col("line_no")).alias("_h2"),
    )


def resent_file_pairs(lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Files that repeat another file's lines, with the original each copies.

    Files with equal fingerprints form a candidate group; the original is the earliest
    landed (files without a manifest row last, then by name).  Each other member is then
    checked line by line against the original only, so the check is exact and linear.
    """
    prints = file_fingerprints(lines).join(feed_files.select("file_name", "landed_at"), "file_name", "left")
    rank_key = F.struct(F.col("landed_at").isNull(), F.col("landed_at"), F.col("file_name"))
    originals = prints.groupBy("lines", "_h1", "_h2").agg(
        F.min_by("file_name", rank_key).alias("copy_of"), F.count(F.lit(1)).alias("_members")
    )
    candidates = (
        prints.join(originals.where(F.col("_members") > 1), ["lines", "_h1", "_h2"])
        .where(F.col("file_name") != F.col("copy_of"))
        .select("file_name", "copy_of", "lines")
    )
    member_lines = lines.join(candidates.select("file_name", "copy_of"), "file_name")
    original_lines = lines.select(
        F.col("file_name").alias("copy_of"), "line_no", F.col("line").alias("_original_line")
    )
    matched = (
        member_lines.join(original_lines, ["copy_of", "line_no"])
        .where(F.col("line") == F.col("_original_line"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    return candidates.join(matched, "file_name").where(F.col("_matched") == F.col("lines")).select(
        "file_name", "copy_of", "lines"
    )


def delivered_hits_dedup(lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Clean lines of original files only; resent copies of a file add no rows."""
    copies = resent_file_pairs(lines, feed_files).select("file_name")
    originals = lines.join(copies, "file_name", "left_anti")
    return (
        parse_hit_lines(originals)
        .where(F.col("kind") == CLEAN)
        .select("file_name", "line_no", *HIT_FILE_COLUMNS)
    )


def write_delivered_hits_dedup(lines: DataFrame, feed_files: DataFrame, path: str) -> DataFrame:
    """Write the de-duplicated clean hits as a Parquet table and return it read back."""
    delivered_hits_dedup(lines, feed_files).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def ingest_hit_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest delivered files not yet ingested into tables under ``out_dir``.

    Writes ``clean_hits``, ``quarantine`` (corrupt lines with the rule they break) and
    ``ingested_files`` (per-file clean and corrupt counts, written last; a file listed there is
    skipped on later runs).  The first two are partitioned by ``ingest``, the number of the run:
    one that follows a failed run has the same number and replaces what that left.  Returns the
    whole clean hits table.
    """
    spark = lines.sparkSession
    done_path = f"{out_dir}/ingested_files"
    clean_path = f"{out_dir}/clean_hits"
    done = tables.read_if_present(spark, done_path)
    pending = lines if done is None else lines.join(done.select("file_name"), "file_name", "left_anti")
    number = 1 + ((done.agg(F.max("ingest")).first()[0] or 0) if done is not None else 0)
    parsed = parse_hit_lines(pending).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = parsed.where(F.col("kind") == CLEAN).select("file_name", "line_no", *HIT_FILE_COLUMNS)
        clean.write.mode("overwrite").parquet(f"{clean_path}/ingest={number}")
        corrupt = parsed.where(F.col("kind") == CORRUPT).select("file_name", "line_no", "reason", F.col("line").alias("raw"))
        corrupt.write.mode("overwrite").parquet(f"{out_dir}/quarantine/ingest={number}")
        counts = parsed.groupBy("file_name").agg(
            F.count_if(F.col("kind") == CLEAN).alias("clean_rows"),
            F.count_if(F.col("kind") == CORRUPT).alias("corrupt_rows"),
        )
        counts.withColumn("ingest", F.lit(number)).write.mode("append").parquet(done_path)
    finally:
        parsed.unpersist()
    return spark.read.schema(clean.schema).parquet(clean_path).select(*clean.columns)


# ---------------------------------------------------------------------------------------
# Entry points over a folder of landed tables.


def read_hits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return read_hits(tables.hit_lines(spark, folder))


def corrupt_hits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return corrupt_hits(tables.hit_lines(spark, folder))


def clean_hits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return clean_hits(tables.hit_lines(spark, folder))


def corrupt_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_counts(tables.hit_lines(spark, folder)).select("corrupt_rows")


def clean_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_counts(tables.hit_lines(spark, folder)).select("clean_rows")


def ingest_counts_by_file_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_counts_by_file(tables.hit_lines(spark, folder))


def hit_file_quarantine_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return hit_file_quarantine(tables.hit_lines(spark, folder))


def manifest_check_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_check(tables.hit_lines(spark, folder), tables.feed_files(spark, folder))


def late_hits_by_file_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_hits_by_file(tables.hit_lines(spark, folder), tables.feed_files(spark, folder))


def resent_file_pairs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return resent_file_pairs(tables.hit_lines(spark, folder), tables.feed_files(spark, folder))


def delivered_hits_dedup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the de-duplicated clean hits under a new folder in the work folder."""
    return write_delivered_hits_dedup(
        tables.hit_lines(spark, folder), tables.feed_files(spark, folder), fresh_output_dir(spark, "delivered_hits")
    )


def hit_file_ingest_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all delivered files into a new folder in the work folder."""
    return ingest_hit_files(tables.hit_lines(spark, folder), fresh_output_dir(spark, "hit_file_ingest"))


# ---------------------------------------------------------------------------------------
# DuckDB statement of the copy detection (whole numbered line lists compared directly).

RESENT_FILE_PAIRS_SQL = """
WITH f AS (
  SELECT file_name, count(*) AS lines, list(line_no ORDER BY line_no) AS numbers, list(line ORDER BY line_no) AS content
  FROM hit_lines GROUP BY file_name),
m AS (SELECT f.*, ff.landed_at FROM f LEFT JOIN feed_files ff USING (file_name)),
g AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY numbers, content
                                         ORDER BY landed_at IS NULL, landed_at, file_name) AS copy_of
  FROM m)
SELECT file_name, copy_of, lines FROM g WHERE file_name <> copy_of"""

READ_HITS_SQL = f"""WITH{PARSED_LINES_CTE}
SELECT {HIT_FIELDS_SQL}, CASE WHEN kind = 'corrupt' THEN text END AS _corrupt_record
FROM parsed_lines WHERE kind IN ('clean', 'corrupt')"""

CORRUPT_HITS_SQL = f"""WITH{PARSED_LINES_CTE}
SELECT text AS _corrupt_record FROM parsed_lines WHERE kind = 'corrupt'"""

CLEAN_HITS_SQL = f"""WITH{PARSED_LINES_CTE}
SELECT {HIT_FIELDS_SQL} FROM parsed_lines WHERE kind = 'clean'"""

CORRUPT_COUNT_SQL = f"""WITH{PARSED_LINES_CTE}
SELECT count(*) FILTER (WHERE kind = 'corrupt') AS corrupt_rows FROM parsed_lines"""

CLEAN_COUNT_SQL = f"""WITH{PARSED_LINES_CTE}
SELECT count(*) FILTER (WHERE kind = 'clean') AS clean_rows FROM parsed_lines"""

INGEST_COUNTS_BY_FILE_SQL = f"""WITH{PARSED_LINES_CTE}
SELECT file_name,
       count(*) FILTER (WHERE kind = 'header') AS header_rows,
       count(*) FILTER (WHERE kind = 'blank') AS blank_rows,
       count(*) FILTER (WHERE kind = 'clean') AS clean_rows,
       count(*) FILTER (WHERE kind = 'corrupt') AS corrupt_rows,
       min(hit_time_gmt) AS first_hit, max(hit_time_gmt) AS last_hit
FROM parsed_lines GROUP BY file_name"""

HIT_FILE_QUARANTINE_SQL = f"""WITH{PARSED_LINES_CTE}
SELECT file_name, line_no, reason, line AS raw FROM parsed_lines WHERE kind = 'corrupt'"""

MANIFEST_CHECK_SQL = f"""WITH{PARSED_LINES_CTE},
stats AS (
  SELECT file_name, count(*) FILTER (WHERE kind IN ('clean', 'corrupt')) AS actual_rows,
         count(*) FILTER (WHERE kind = 'corrupt') AS corrupt_rows
  FROM parsed_lines GROUP BY file_name)
SELECT coalesce(m.file_name, s.file_name) AS file_name, m.declared_rows,
       coalesce(s.actual_rows, 0) AS actual_rows, coalesce(s.corrupt_rows, 0) AS corrupt_rows,
       CASE WHEN s.file_name IS NULL THEN 'missing'
            WHEN m.file_name IS NULL THEN 'unannounced'
            WHEN m.declared_rows IS NULL THEN 'no_count'
            WHEN s.actual_rows < m.declared_rows THEN 'short'
            WHEN s.actual_rows > m.declared_rows THEN 'long'
            ELSE 'ok' END AS status
FROM feed_files m FULL OUTER JOIN stats s ON m.file_name = s.file_name"""

LATE_HITS_BY_FILE_SQL = f"""WITH{PARSED_LINES_CTE},
days AS (
  SELECT p.file_name, f.feed_date, p.hit_time_gmt,
         CAST(make_timestamp(p.hit_time_gmt * 1000000) AS DATE) AS day
  FROM parsed_lines p JOIN feed_files f USING (file_name)
  WHERE p.kind = 'clean')
SELECT file_name, feed_date, count(*) AS late_rows, min(hit_time_gmt) AS earliest_late,
       CAST(max(date_diff('day', day, feed_date)) AS INTEGER) AS max_days_late
FROM days WHERE day < feed_date GROUP BY file_name, feed_date"""

HIT_FILE_INGEST_SQL = f"""WITH{PARSED_LINES_CTE}
SELECT file_name, line_no, {HIT_FIELDS_SQL} FROM parsed_lines WHERE kind = 'clean'"""

DELIVERED_HITS_DEDUP_SQL = (
    "WITH copies AS ("
    + RESENT_FILE_PAIRS_SQL
    + f"),{PARSED_LINES_CTE}\n"
    + f"SELECT file_name, line_no, {HIT_FIELDS_SQL} FROM parsed_lines "
    + "WHERE kind = 'clean' AND file_name NOT IN (SELECT file_name FROM copies)"
)
