"""Delivered tab-separated hit files.

A file starts with a header line naming the twelve columns, then one hit per line.
Fields holding a tab, a comma or a double quote are double-quoted, with inner quotes
doubled; empty fields mean NULL; a trailing carriage return is not data; blank lines are
skipped.  A line is corrupt, checked in this order, if:

1. ``field_count``: it does not split into exactly twelve fields;
2. ``hit_time_gmt``: that field is non-empty and not an integer;
3. ``date_time``: that field is non-empty and not exactly ``yyyy-MM-dd HH:mm:ss`` with a
   valid date (a time with no date, fractional seconds and unpadded fields all fail);
4. ``event_list``: that field is non-empty and not an integer (``1,2`` fails).

The verdict is computed from all twelve fields in one projection, so it never depends on
which columns a later step selects.

Two readers share these rules: ``parse_hit_lines`` over a line table (file name, line
number, text), and ``read_hit_files`` over raw files in storage, which uses Spark's CSV
reader with the same options.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clicktrail.schema import CORRUPT_COLUMN, DATE_TIME_FORMAT, HIT_FILE_COLUMNS, HIT_FILE_FIELDS, HIT_FILE_SCHEMA

# CSV options of the delivered files.
CSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DATE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

HEADER = "header"
BLANK = "blank"
CLEAN = "clean"
CORRUPT = "corrupt"

_TEXT_SCHEMA = ", ".join(f"{name} string" for name in HIT_FILE_COLUMNS) + f", {CORRUPT_COLUMN} string"


def line_text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def field_texts(text: Column) -> Column:
    """The twelve fields of a line as texts, and its own text if it has not exactly twelve."""
    return F.from_csv(text, _TEXT_SCHEMA, CSV_OPTIONS)


def typed_field(name: str, text: Column) -> tuple[Column, Column]:
    """(typed value, failed) for one field given its text."""
    if name in ("hit_time_gmt", "event_list"):
        target = "bigint" if name == "hit_time_gmt" else "int"
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))
    elif name == "date_time":
        value = F.when(text.rlike(DATE_TIME_TEXT), text.try_cast("timestamp_ntz"))
    else:
        return text, F.lit(False)
    return value, text.isNotNull() & value.isNull()


def parse_hit_lines(lines: DataFrame, line_no_col: str = "line_no") -> DataFrame:
    """Classify and parse every line of a line table (``file_name``, ``line_no``, ``line``).

    Adds ``kind`` (header, blank, clean or corrupt), ``reason`` (the first rule a corrupt
    line breaks), the twelve typed fields (NULL unless clean) and ``_corrupt_record`` (the
    line without its carriage return, for corrupt lines).
    """
    text = line_text(F.col("line"))
    staged = lines.select(
        "*",
        text.alias("_text"),
        F.when(F.col(line_no_col) == 1, F.lit(HEADER)).when(text == "", F.lit(BLANK)).alias("_layout"),
    )
    parsed = staged.select(
        "*",
        F.when(F.col("_layout").isNull(), field_texts(F.col("_text"))).alias("_fields"),
    )
    checks = {name: typed_field(name, F.col("_fields")[name]) for name, _ in HIT_FILE_FIELDS}
    reason = (
        F.when(F.col("_layout").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_fields")[CORRUPT_COLUMN].isNotNull(), F.lit("field_count"))
        .when(checks["hit_time_gmt"][1], F.lit("hit_time_gmt"))
        .when(checks["date_time"][1], F.lit("date_time"))
        .when(checks["event_list"][1], F.lit("event_list"))
    )
    with_reason = parsed.select("*", reason.alias("reason"))
    clean = F.col("_layout").isNull() & F.col("reason").isNull()
    verdict = F.struct(
        F.coalesce(F.col("_layout"), F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(CORRUPT))).alias(
            "kind"
        ),
        F.col("reason").alias("reason"),
        *[F.when(clean, checks[name][0]).cast(dtype).alias(name) for name, dtype in HIT_FILE_FIELDS],
        F.when(F.col("reason").isNotNull(), F.col("_text")).alias(CORRUPT_COLUMN),
    )
    # The verdict leaves through a generator: a later filter on ``kind`` cannot be pushed
    # beneath it, so each line is parsed once instead of once per reference.
    return with_reason.select(*lines.columns, F.inline(F.array(verdict)))


def read_hits(lines: DataFrame) -> DataFrame:
    """Data lines (not header, not blank) as the twelve typed columns plus ``_corrupt_record``."""
    parsed = parse_hit_lines(lines)
    return parsed.where(F.col("kind").isin(CLEAN, CORRUPT)).select(*HIT_FILE_COLUMNS, CORRUPT_COLUMN)


def clean_hits(parsed: DataFrame) -> DataFrame:
    """Clean lines of a parsed line table."""
    return parsed.where(F.col("kind") == CLEAN)


def corrupt_lines(parsed: DataFrame) -> DataFrame:
    """Corrupt lines of a parsed line table."""
    return parsed.where(F.col("kind") == CORRUPT)


def read_hit_files(spark: SparkSession, path: str, persist: bool = True) -> DataFrame:
    """Read raw delivered files (a file, folder or glob) with Spark's CSV reader.

    Returns the twelve typed columns plus ``_corrupt_record``.  The CSV reader only
    validates the columns a query asks for, so the full parse is persisted before any
    filter on ``_corrupt_record``; otherwise a narrow later selection would let corrupt
    lines through.  The date-time format is exact, so a time without a date is corrupt.
    """
    schema = StructType([*HIT_FILE_SCHEMA.fields, StructField(CORRUPT_COLUMN, StringType(), True)])
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .option("timestampNTZFormat", DATE_TIME_FORMAT)
        .option("enforceSchema", "true")
        .csv(path)
    )
    return df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df
