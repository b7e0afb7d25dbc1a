"""Dated tab-separated report files, written by Spark straight to any file-system URI.

A report is a folder of part files named ``<target>/<run_date>_SearchKeywordPerformance.tsv``
with a header line.  Rows keep report order across part files (the sort's range
partitions are written in order); ``single_file=True`` merges them into one part file for
small reports.  NULL is an empty field; fields holding a tab, a quote or a line break are
double-quoted with quotes doubled; leading and trailing spaces are kept.  A report replaces an
earlier one of the same date once it is complete; until then, and if the job fails, the
earlier one can be read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sinks.replacement import replace_folder

REPORT_SUFFIX = "_SearchKeywordPerformance.tsv"

# Column headings of the report file, in order.
REPORT_HEADINGS = ("Search Engine Domain", "Search Keyword", "Revenue")
REPORT_FIELDS = ("search_engine_domain", "search_keyword", "revenue")

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_path(target: str, run_date: str) -> str:
    return f"{target.rstrip('/')}/{run_date}{REPORT_SUFFIX}"


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as tab-separated text with a header, replacing ``path`` when complete."""
    rows = df.coalesce(1) if single_file else df
    return replace_folder(df.sparkSession, path, lambda staged: rows.write.options(**TSV_OPTIONS).csv(staged))


def write_report(report: DataFrame, target: str, run_date: str, single_file: bool = False) -> str:
    """Write a sorted report (``search_engine_domain``, ``search_keyword``, ``revenue``)."""
    headed = report.select(*[F.col(f).alias(h) for f, h in zip(REPORT_FIELDS, REPORT_HEADINGS)])
    return write_tsv(headed, report_path(target, run_date), single_file)


def read_tsv(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read written tab-separated text back as strings (header names unless ``columns``).

    Read as multi-line records: a quoted field may hold a line break, and a row of NULLs
    (a line of tabs only) must not be dropped as an empty line.
    """
    reader = spark.read.options(**TSV_OPTIONS).option("multiLine", "true")
    if columns is not None:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    return reader.csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, REPORT_FIELDS)


def write_report_set(
    spark: SparkSession, named: Mapping[str, DataFrame], target: str, run_date: str, title: str
) -> DataFrame:
    """Publish several named tables as one dated deliverable, one dataset per table.

    Each table goes to ``<target>/<run_date>_<title>/<name>/`` (tab-separated, header,
    columns in order).  Returns one row per table: its name, written row count and path.

    The dated folder also has a small file with the list of tables.  An earlier deliverable of
    the same date and title is replaced as a whole, when all tables are written.
    """
    base = f"{target.rstrip('/')}/{run_date}_{title}"
    written = []

    def write_all(staged: str) -> None:
        names = spark.createDataFrame([(name,) for name in named], "table_name string")
        names.coalesce(1).write.options(**TSV_OPTIONS).csv(staged)
        for name, df in named.items():
            df.write.options(**TSV_OPTIONS).csv(f"{staged}/{name}")
            count = read_tsv(spark, f"{staged}/{name}", tuple(df.columns)).count()
            written.append((name, count, f"{base}/{name}"))

    replace_folder(spark, base, write_all)
    return spark.createDataFrame(written, "table_name string, row_count bigint, path string")
