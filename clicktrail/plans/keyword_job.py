"""The client's job: from delivered files to revenue by external search engine and keyword.

One run checks the delivery against its manifest, counts re-sent files once, keeps malformed
lines in a quarantine table and publishes the dated report.  Run it again for the same date and
it replaces what it wrote for that date, so a re-sent file changes nothing.

    spark-submit --py-files clicktrail.zip clicktrail/plans/keyword_job.py --source ... --target ...

``--source`` is a folder with the tables ``hit_lines``, ``feed_files`` and ``own_hosts``.
"""

from __future__ import annotations

import argparse
import datetime
import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.product import TOTAL_TYPE, own_revenue
from clicktrail.operators.attribution import file_hit_order, is_purchase, scan_visitors
from clicktrail.operators.enrich import attribution_inputs
from clicktrail.operators.joins import broadcast_if_small
from clicktrail.operators.visitor_scan import FIRST, Running
from clicktrail.plans.duckdb_sql import hit_values_cte
from clicktrail.plans.ingest import DELIVERED_HITS_DEDUP_SQL, delivered_hits_dedup, hit_file_quarantine, ingest_counts, manifest_check
from clicktrail.session import build_session, fresh_output_dir, work_table
from clicktrail.sinks.replacement import replace_folder
from clicktrail.sinks.report_files import read_tsv, report_path, write_tsv
from clicktrail.sources import tables

log = logging.getLogger("clicktrail.keyword_job")

COLUMNS = ("search_engine_domain", "search_keyword", "purchases", "revenue")
HEADINGS = ("Search Engine Domain", "Search Keyword", "Purchases", "Revenue")


def external_keyword_totals(hits: DataFrame, own_hosts: DataFrame, **scan) -> DataFrame:
    """Purchases and own revenue by the engine and keyword of the visitor's first external search.

    ``hits`` are clean hits with ``file_name`` and ``line_no``.  A search counts if it has a
    keyword and a host that is not one of ``own_hosts``; purchases without one before them are
    left out.  Case matters neither in hosts nor in keywords.
    """
    line = ("file_name", "line_no")
    hosts = broadcast_if_small(own_hosts.select(F.lower("host").alias("own_host")).distinct())
    inputs = attribution_inputs(hits, keep=line).join(hosts, F.lower("domain") == F.col("own_host"), "left")
    external = F.col("keyword").isNotNull() & F.col("domain").isNotNull() & F.col("own_host").isNull()
    touch = F.when(external, F.struct(F.lower("domain").alias("domain"), F.lower("keyword").alias("keyword")))
    order = [*file_hit_order(), *map(F.col, line)]
    scanned = scan_visitors(inputs, [Running("touch", FIRST, touch)], order=order, **scan)
    credited = scanned.where(is_purchase() & F.col("touch").isNotNull())
    return (
        credited.groupBy(F.col("touch.domain").alias("search_engine_domain"), F.col("touch.keyword").alias("search_keyword"))
        .agg(F.count("*").alias("purchases"), F.sum(own_revenue(F.col("product_list"))).cast(TOTAL_TYPE).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), "search_engine_domain", "search_keyword")
    )


def run_keyword_performance_job(
    lines: DataFrame, feed_files: DataFrame, own_hosts: DataFrame, target: str, run_date: str, **scan
) -> DataFrame:
    """Check the delivery, fill the quarantine and publish the totals; returns the published rows.

    Writes under ``target``: ``<run_date>_SearchKeywordPerformance.tsv``;
    ``<run_date>_quarantine``, malformed lines with file, line number and the rule they break;
    and ``<run_date>_delivery_gaps``, announced files that are missing or short of their
    declared rows.  Each replaces what an earlier run for the date wrote.
    """
    spark, base = lines.sparkSession, f"{target.rstrip('/')}/{run_date}"
    counts = ingest_counts(lines).first()
    log.info("corrupt lines received: %d", counts["corrupt_rows"])
    log.info("clean lines received: %d", counts["clean_rows"])

    def publish(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(replace_folder(spark, f"{base}_{name}", df.write.parquet))

    publish(hit_file_quarantine(lines), "quarantine")
    gaps = publish(manifest_check(lines, feed_files).where("status in ('missing', 'short')"), "delivery_gaps")
    for row in gaps.groupBy("status").count().collect():
        log.warning("announced files that are %s: %d, listed in %s_delivery_gaps", row["status"], row["count"], base)

    hits = work_table(delivered_hits_dedup(lines, feed_files), "delivered_hits")
    totals = external_keyword_totals(hits, own_hosts, **scan)
    path = write_tsv(totals.select(*[F.col(c).alias(h) for c, h in zip(COLUMNS, HEADINGS, strict=True)]), report_path(target, run_date))
    written = read_tsv(spark, path, COLUMNS)
    return written.select(
        *COLUMNS[:2], F.col("purchases").cast("bigint").alias("purchases"), F.col("revenue").cast(TOTAL_TYPE).alias("revenue")
    ).orderBy(F.col("revenue").desc_nulls_last(), "search_engine_domain", "search_keyword")


def run_on_tables(spark: SparkSession, folder: str, target: str, run_date: str) -> DataFrame:
    return run_keyword_performance_job(
        tables.hit_lines(spark, folder), tables.feed_files(spark, folder), tables.own_hosts(spark, folder), target, run_date
    )


def keyword_performance_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish today's report under a new folder in the work folder."""
    return run_on_tables(spark, folder, fresh_output_dir(spark, "keyword_performance_job"), datetime.date.today().isoformat())


def main(argv: list[str] | None = None) -> None:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    parser = argparse.ArgumentParser(description="Revenue by external search engine and keyword, from delivered hit files.")
    parser.add_argument("--source", required=True, help="folder with the tables hit_lines, feed_files and own_hosts")
    parser.add_argument("--target", required=True, help="folder for the dated report")
    parser.add_argument("--run-date", default=datetime.date.today().isoformat(), help="report date, YYYY-MM-DD (default: today)")
    parser.add_argument("--app_name", "--app-name", default="keyword_performance_job")
    args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    try:
        run_on_tables(build_session(args.app_name), args.source, args.target, args.run_date)
        log.info("report written to %s", report_path(args.target, args.run_date))
    except Exception:
        log.exception("keyword performance job failed")
        raise


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------------------------------
# DuckDB statement of the totals.

KEYWORD_PERFORMANCE_JOB_SQL = (
    "WITH delivered AS ("
    + DELIVERED_HITS_DEDUP_SQL
    + "),"
    + hit_values_cte("delivered")
    + """,
touched AS (
  SELECT *, first_value(CASE WHEN keyword IS NOT NULL AND domain IS NOT NULL
                              AND lower(domain) NOT IN (SELECT lower(host) FROM own_hosts)
                             THEN {'d': lower(domain), 'k': lower(keyword)} END IGNORE NULLS) OVER (
    PARTITION BY ip ORDER BY hit_time_gmt NULLS FIRST, coalesce(event_list = 1, false), referrer NULLS FIRST,
      product_list NULLS FIRST, file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS touch
  FROM hit_values)
SELECT touch.d AS search_engine_domain, touch.k AS search_keyword, count(*) AS purchases,
       CAST(sum(CASE WHEN regexp_full_match(trim(revenue_text), '-?[0-9]+(\\.[0-9]+)?')
                     THEN TRY_CAST(trim(revenue_text) AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS revenue
FROM touched WHERE event_list = 1 AND touch IS NOT NULL GROUP BY 1, 2"""
)
