"""The batch job: delivered hit files in, dated search revenue report out.

Steps: read the files against the fixed twelve-column schema, count corrupt and clean
lines (one aggregate) and log both, keep corrupt lines out, attribute purchases and write
the report to ``<target>/<run_date>_SearchKeywordPerformance.tsv``, replacing an earlier
report of that date.  Hits from files have no id, so a visitor's same-second hits are
ordered non-purchases first, then by referrer, then by product record (NULLs first); the
report is therefore the same on every re-run.

Run it with ``spark-submit --py-files clicktrail.zip clicktrail/plans/job.py --source ...
--target ...`` or locally with ``python -m clicktrail.plans.job``.
"""

from __future__ import annotations

import argparse
import datetime
import logging
import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.product import lenient_amount
from clicktrail.plans.duckdb_sql import ATTRIBUTED_CTE, PARSED_LINES_CTE, hit_values_cte
from clicktrail.operators.attribution import file_hit_order, first_touch, report_order
from clicktrail.operators.enrich import attribution_inputs
from clicktrail.plans.report import search_revenue_report
from clicktrail.plans.rollups import keyword_revenue_totals
from clicktrail.schema import PURCHASE
from clicktrail.session import build_session, fresh_output_dir
from clicktrail.sinks.report_files import read_report, report_path, write_report, write_report_set
from clicktrail.sources import tables
from clicktrail.sources.hit_files import CLEAN, CORRUPT, parse_hit_lines, read_hit_files

log = logging.getLogger("clicktrail.job")


def file_revenue_report(clean: DataFrame, **scan) -> DataFrame:
    """The search revenue report over clean hits read from files (no hit id)."""
    inputs = attribution_inputs(clean, keep=())
    scanned = first_touch(inputs, order=file_hit_order(), **scan)
    return (
        scanned.where(F.col("event_list") == PURCHASE)
        .select(
            F.col("first_domain").alias("search_engine_domain"),
            F.col("first_keyword").alias("search_keyword"),
            lenient_amount(F.col("latest_revenue")).alias("revenue"),
        )
        .orderBy(*report_order())
    )


def run_search_revenue_job(lines: DataFrame, target: str, run_date: str, **scan) -> DataFrame:
    """Parse delivered lines, log counts, write the dated report and return the report.

    The parse is persisted for the two actions (counts, write) and released afterwards.
    """
    parsed = parse_hit_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = parsed.agg(
            F.count_if(F.col("kind") == CORRUPT).alias("corrupt"), F.count_if(F.col("kind") == CLEAN).alias("clean")
        ).first()
        log.info("corrupt lines received: %d", counts["corrupt"])
        log.info("clean lines processed: %d", counts["clean"])
        report = file_revenue_report(parsed.where(F.col("kind") == CLEAN), **scan)
        path = write_report(report, target, run_date)
    finally:
        parsed.unpersist()
    return typed_report(read_report(lines.sparkSession, path))


def typed_report(written: DataFrame) -> DataFrame:
    """A report read back from its file, with revenue as decimal(18,2), in report order."""
    return written.select(
        "search_engine_domain", "search_keyword", F.col("revenue").cast("decimal(18,2)").alias("revenue")
    ).orderBy(*report_order())


def run_search_revenue_job_on_files(spark: SparkSession, source: str, target: str, run_date: str) -> DataFrame:
    """The same job over raw delivered files in storage, read with Spark's CSV reader."""
    hits = read_hit_files(spark, source)
    try:
        counts = hits.agg(
            F.count_if(F.col("_corrupt_record").isNotNull()).alias("corrupt"),
            F.count_if(F.col("_corrupt_record").isNull()).alias("clean"),
        ).first()
        log.info("corrupt lines received: %d", counts["corrupt"])
        log.info("clean lines processed: %d", counts["clean"])
        report = file_revenue_report(hits.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record"))
        path = write_report(report, target, run_date)
    finally:
        hits.unpersist()
    return typed_report(read_report(spark, path))


def daily_search_revenue_reports(hits: DataFrame, target: str, **scan) -> DataFrame:
    """Write one report per UTC purchase day to ``<target>/<day>_SearchKeywordPerformance.tsv``.

    Attribution runs over all hits, so a first touch may come from an earlier day.  The
    attributed rows are persisted once; each day present is then written in report order,
    replacing only that day's earlier report.  Returns all rows with their day.
    """
    from clicktrail.operators.attribution import attributed_purchases
    from clicktrail.functions.timeparts import utc_day

    rows = attributed_purchases(hits, **scan).select(
        utc_day(F.col("hit_time_gmt")).alias("day"), "search_engine_domain", "search_keyword", "revenue"
    )
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        for day in sorted(days):
            write_report(rows.where(F.col("day") == F.lit(day)).orderBy(*report_order()), target, day.isoformat())
    finally:
        rows.unpersist()
    return attributed_purchases(hits, **scan).select(
        utc_day(F.col("hit_time_gmt")).alias("day"), "search_engine_domain", "search_keyword", "revenue"
    ).orderBy("day", *report_order())


# ---------------------------------------------------------------------------------------
# Entry points over a folder of landed tables.  Reports go to a new folder in the work
# folder; the run date is the date of the call.


def _today() -> str:
    return datetime.date.today().isoformat()


def search_revenue_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return run_search_revenue_job(tables.hit_lines(spark, folder), fresh_output_dir(spark, "search_revenue_job"), _today())


def write_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_output_dir(spark, "write_report")
    path = write_report(search_revenue_report(tables.hits(spark, folder)), target, _today())
    return read_report(spark, path)


def report_set_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    hits = tables.hits(spark, folder)
    named = {"search_revenue": search_revenue_report(hits), "keyword_totals": keyword_revenue_totals(hits)}
    return write_report_set(spark, named, fresh_output_dir(spark, "report_set_export"), _today(), "SearchKeywordPerformance")


def daily_search_revenue_reports_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return daily_search_revenue_reports(tables.hits(spark, folder), fresh_output_dir(spark, "daily_reports"))


# ---------------------------------------------------------------------------------------
# Command line.


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Search keyword revenue report from delivered hit files.")
    parser.add_argument("--source", required=True, help="raw hit files (file, folder or glob) or a line table")
    parser.add_argument("--target", required=True, help="folder for the dated report")
    parser.add_argument("--run-date", default=_today(), help="report date, YYYY-MM-DD (default: today)")
    parser.add_argument("--source-format", choices=("tsv", "lines"), default="tsv")
    parser.add_argument("--app_name", "--app-name", default="search_revenue_job")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.app_name)
    try:
        if args.source_format == "lines":
            run_search_revenue_job(spark.read.parquet(args.source), args.target, args.run_date)
        else:
            run_search_revenue_job_on_files(spark, args.source, args.target, args.run_date)
        log.info("report written to %s", report_path(args.target, args.run_date))
    except Exception:
        log.exception("search revenue job failed")
        raise


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------------------------------
# DuckDB statement of the job's report over the same delivered lines.

FILE_HIT_WINDOW = (
    "PARTITION BY ip ORDER BY hit_time_gmt NULLS FIRST, coalesce(event_list = 1, false), "
    "referrer NULLS FIRST, product_list NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
)

FILE_ATTRIBUTED_CTE = (
    PARSED_LINES_CTE
    + """,
clean_lines AS (SELECT * FROM parsed_lines WHERE kind = 'clean'),"""
    + hit_values_cte("clean_lines")
    + f""",
file_attributed AS (
  SELECT *,
    first_value(domain IGNORE NULLS) OVER ({FILE_HIT_WINDOW}) AS first_domain,
    first_value(keyword IGNORE NULLS) OVER ({FILE_HIT_WINDOW}) AS first_keyword,
    last_value(revenue_text IGNORE NULLS) OVER ({FILE_HIT_WINDOW}) AS latest_revenue
  FROM hit_values
)"""
)

SEARCH_REVENUE_JOB_SQL = (
    "WITH"
    + FILE_ATTRIBUTED_CTE
    + """
SELECT first_domain AS search_engine_domain, first_keyword AS search_keyword,
       TRY_CAST(trim(latest_revenue) AS DECIMAL(18,2)) AS revenue
FROM file_attributed WHERE event_list = 1
ORDER BY revenue DESC NULLS LAST, search_engine_domain NULLS FIRST, search_keyword NULLS FIRST"""
)

WRITE_REPORT_SQL = (
    "WITH"
    + ATTRIBUTED_CTE
    + """
SELECT search_engine_domain, search_keyword, CAST(revenue AS VARCHAR) AS revenue FROM report_rows"""
)

DAILY_SEARCH_REVENUE_REPORTS_SQL = (
    "WITH"
    + ATTRIBUTED_CTE
    + """
SELECT CAST(make_timestamp(hit_time_gmt * 1000000) AS DATE) AS day, search_engine_domain, search_keyword, revenue
FROM report_rows"""
)
