"""Repair of quarantined hit lines whose meaning is still clear.

A damaged value does not have to cost the shop a purchase: a time with decimals, a missing
date beside a good epoch time, or several event codes in one field can be read all the same.
``replay_quarantine`` moves such lines from the quarantine table to the clean hits table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.timeparts import utc_wall_time
from clicktrail.plans.duckdb_sql import PARSED_LINES_CTE
from clicktrail.plans.ingest import hit_file_quarantine, ingest_hit_files
from clicktrail.schema import HIT_FILE_COLUMNS, HIT_FILE_FIELDS, PURCHASE
from clicktrail.session import fresh_output_dir, work_table
from clicktrail.sinks.replacement import replace_folder
from clicktrail.sources import tables
from clicktrail.sources.hit_files import field_texts, line_text, typed_field

DECIMAL_TIME = r"^([+-]?[0-9]+)\.[0-9]+$"
SEVERAL_CODES = r"^[+-]?[0-9]+(,[+-]?[0-9]+)+$"
# Repaired hits lie in a part of their own in the clean hits table; ingests count from 1.
REPAIRED = "ingest=0"


def repaired_lines(quarantine: DataFrame) -> DataFrame:
    """The lines of a quarantine table (``file_name``, ``line_no``, ``raw``) that can be repaired.

    * ``hit_time_gmt`` with decimals becomes its whole part;
    * an unreadable ``date_time`` becomes the UTC time of ``hit_time_gmt``;
    * several event codes become a purchase if one of them is, else the first.

    Lines without exactly twelve fields, or with any other unreadable value, are left out.
    """
    fields = quarantine.select("file_name", "line_no", field_texts(line_text(F.col("raw"))).alias("field"))
    fields = fields.where("field._corrupt_record is null")
    time, time_failed = typed_field("hit_time_gmt", F.col("field.hit_time_gmt"))
    day, day_failed = typed_field("date_time", F.col("field.date_time"))
    code, code_failed = typed_field("event_list", F.col("field.event_list"))
    whole_time = F.nullif(F.regexp_extract("field.hit_time_gmt", DECIMAL_TIME, 1), F.lit("")).try_cast("bigint")
    codes = F.transform(F.split("field.event_list", ","), lambda c: c.try_cast("int"))
    one_code = F.when(
        F.rlike("field.event_list", F.lit(SEVERAL_CODES)) & F.forall(codes, lambda c: c.isNotNull()),
        F.when(F.array_contains(codes, F.lit(PURCHASE)), F.lit(PURCHASE)).otherwise(F.get(codes, 0)),
    )
    timed = fields.select(
        "*",
        F.when(time_failed, whole_time).otherwise(time).alias("time"),
        time_failed.alias("time_failed"),
        F.when(code_failed, one_code).otherwise(code).alias("code"),
        code_failed.alias("code_failed"),
    )
    repaired = timed.select("*", F.when(day_failed, utc_wall_time(F.col("time"))).otherwise(day).alias("day"), day_failed.alias("day_failed"))
    unclear = [F.col(f"{name}_failed") & F.col(name).isNull() for name in ("time", "day", "code")]
    values = {"hit_time_gmt": F.col("time"), "date_time": F.col("day"), "event_list": F.col("code")}
    return repaired.where(~(unclear[0] | unclear[1] | unclear[2])).select(
        "file_name", "line_no", *[values.get(name, F.col(f"field.{name}")).cast(kind).alias(name) for name, kind in HIT_FILE_FIELDS]
    )


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Move repairable lines from ``<folder>/quarantine`` to ``<folder>/clean_hits``, and return them.

    Both tables are those of ``ingest_hit_files``.  Hits are added first, and only those whose
    file and line the clean table does not have; then the quarantine is replaced by what is
    left of it.  So a run that follows one stopped in between adds no hit twice.
    """
    clean_path, quarantine_path = f"{folder}/clean_hits", f"{folder}/quarantine"
    schema = "file_name string, line_no bigint, reason string, raw string, ingest int"
    held = spark.read.schema(schema).parquet(quarantine_path)
    repaired = work_table(repaired_lines(held), "repaired_lines")
    if repaired.isEmpty():
        return repaired
    present = spark.read.schema("line_no bigint, file_name string").parquet(clean_path)
    added = repaired.join(present, ["file_name", "line_no"], "left_anti")
    added.write.mode("append").parquet(f"{clean_path}/{REPAIRED}")
    left = held.join(repaired.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti").select(*held.columns)
    replace_folder(spark, quarantine_path, lambda staged: left.write.partitionBy("ingest").parquet(staged))
    return repaired


def quarantine_replay_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all delivered files into a new folder in the work folder, then replay its quarantine."""
    out = fresh_output_dir(spark, "quarantine_replay")
    ingest_hit_files(tables.hit_lines(spark, folder), out)
    return replay_quarantine(spark, out)


# ---------------------------------------------------------------------------------------
# DuckDB statement of the repaired lines.

_OTHER_FIELDS = ", ".join(f"fields[{n}] AS {name}" for n, name in enumerate(HIT_FILE_COLUMNS, 1) if n > 5)
QUARANTINE_REPLAY_SQL = f"""WITH{PARSED_LINES_CTE},
held AS (
  SELECT file_name, line_no, fields,
    CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(fields[1], '^[+-]?[0-9]+') AS BIGINT) END AS time,
    CASE WHEN regexp_full_match(fields[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN TRY_CAST(fields[2] AS TIMESTAMP) END AS day,
    CASE WHEN regexp_full_match(fields[5], '[+-]?[0-9]+(,[+-]?[0-9]+)*')
         THEN list_transform(string_split(fields[5], ','), lambda c: TRY_CAST(c AS INTEGER)) END AS codes
  FROM line_verdict WHERE reason IS NOT NULL AND reason <> 'field_count')
SELECT file_name, line_no, time AS hit_time_gmt,
       CASE WHEN fields[2] IS NOT NULL THEN coalesce(day, make_timestamp(time * 1000000)) END AS date_time,
       fields[3] AS user_agent, fields[4] AS ip,
       CASE WHEN list_contains(codes, 1) THEN 1 ELSE codes[1] END AS event_list, {_OTHER_FIELDS}
FROM held
WHERE (fields[1] IS NULL OR time IS NOT NULL) AND (fields[2] IS NULL OR day IS NOT NULL OR time IS NOT NULL)
  AND (fields[5] IS NULL OR (codes IS NOT NULL AND len(list_filter(codes, lambda c: c IS NULL)) = 0))"""
