"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicktrail.plans import report
from clicktrail.sources import tables
from clicktrail.sources.hit_files import parse_hit_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small_folder):
    plan = _plan(report.search_revenue_report_from_tables(spark, small_folder))
    assert "Python" not in plan
    # Column pruning: the hits scan reads only what attribution needs.
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("user_agent" not in s and "geo_city" not in s for s in scans)
    # The purchase filter stays above the window that computes first touch.
    lines = plan.split("\n")
    window_at = min(i for i, line in enumerate(lines) if "Window [" in line)
    filters = [i for i, line in enumerate(lines) if "Filter" in line and "event_list" in line]
    assert filters and min(filters) < window_at


def test_delivered_lines_are_parsed_once(spark, small_folder):
    parsed = parse_hit_lines(tables.hit_lines(spark, small_folder)).where(F.col("kind") == "clean")
    assert _plan(parsed).count("from_csv") == 1
