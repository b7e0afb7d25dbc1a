"""The search revenue report and the per-hit and per-purchase views it is built from.

The report credits every purchase to the visitor's first referrer domain and first search
keyword (each chosen independently, so both may come from different hits) and to the
latest revenue amount seen so far.  Kept on purpose:

* the shop's own host can receive the credit (see ``external_search_revenue_report``);
* one row per purchase hit, re-sent copies included, with no totals;
* a purchase with a blank amount inherits the visitor's previous amount (a forward fill).

Revenue is read as decimal(18,2) after the fill, so junk text gives NULL rather than an
older amount, and it sorts as a number.  ``search_revenue_report_text`` keeps the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.product import own_revenue, revenue_text
from clicktrail.operators.attribution import (
    attributed_purchases,
    external_touch_purchases,
    first_touch,
    last_touch_purchases,
    number_rows,
    report_order,
    scan_visitors,
)
from clicktrail.operators.enrich import attribution_inputs
from clicktrail.operators.visitor_scan import FIRST, LAST, Running
from clicktrail.plans.duckdb_sql import ATTRIBUTED_CTE, HIT_VALUES_CTE, OWN_REVENUE_SQL, VISITOR_WINDOW
from clicktrail.sources import tables

REPORT_COLUMNS = ("search_engine_domain", "search_keyword", "revenue")
# Column headings of the delivered report file.
REPORT_HEADINGS = ("Search Engine Domain", "Search Keyword", "Revenue")


def search_revenue_report(hits: DataFrame, **scan) -> DataFrame:
    """One row per purchase: first-touch domain and keyword and carried revenue, sorted."""
    return attributed_purchases(hits, **scan).select(*REPORT_COLUMNS).orderBy(*report_order())


def search_revenue_report_text(hits: DataFrame, **scan) -> DataFrame:
    """The report with revenue kept as the original text and ordered as text."""
    return (
        attributed_purchases(hits, **scan)
        .select("search_engine_domain", "search_keyword", F.col("revenue_text").alias("revenue"))
        .orderBy(*report_order())
    )


def report_columns(hits: DataFrame, **scan) -> DataFrame:
    """The report's three values per purchase hit, with the purchase's hit_id, unsorted."""
    return attributed_purchases(hits, **scan).select("hit_id", *REPORT_COLUMNS)


def order_by_revenue(hits: DataFrame, **scan) -> DataFrame:
    """The report in its total order, numbered 1, 2, ... as ``position``.

    Rows equal in all three values are interchangeable, so the numbering is determined.
    Numbering sums up counts of equal rows in chunks, not in a single-partition window.
    """
    rows = attributed_purchases(hits, **scan).select(*REPORT_COLUMNS)
    order = [
        F.col("revenue").isNull(),
        -F.col("revenue"),
        F.col("search_engine_domain"),
        F.col("search_keyword"),
    ]
    numbered = number_rows(rows, order, **scan)
    return numbered.select(F.col("position").cast("long"), *REPORT_COLUMNS)


def first_touch_values(hits: DataFrame, **scan) -> DataFrame:
    """Every hit with its visitor's first domain and keyword and latest revenue text so far."""
    return first_touch(attribution_inputs(hits), **scan)


def first_touch_domain(hits: DataFrame, **scan) -> DataFrame:
    inputs = attribution_inputs(hits)
    out = scan_visitors(inputs, [Running("first_touch_domain", FIRST, F.col("domain"))], **scan)
    return out.select("hit_id", "first_touch_domain")


def first_touch_keyword(hits: DataFrame, **scan) -> DataFrame:
    inputs = attribution_inputs(hits)
    out = scan_visitors(inputs, [Running("first_touch_keyword", FIRST, F.col("keyword"))], **scan)
    return out.select("hit_id", "first_touch_keyword")


def latest_revenue(hits: DataFrame, **scan) -> DataFrame:
    inputs = attribution_inputs(hits)
    out = scan_visitors(inputs, [Running("latest_revenue", LAST, F.col("revenue_text"))], **scan)
    return out.select("hit_id", "latest_revenue")


def last_touch_revenue_report(hits: DataFrame, **scan) -> DataFrame:
    """Each purchase credited to the latest keyword touch before it, with that hit's domain."""
    return last_touch_purchases(hits, **scan).select("hit_id", *REPORT_COLUMNS)


def external_search_revenue_report(hits: DataFrame, own_hosts: DataFrame, **scan) -> DataFrame:
    """Each purchase credited to the earliest keyword touch from a host that is not the shop's."""
    return external_touch_purchases(hits, own_hosts, **scan)


def unattributed_purchases(hits: DataFrame, **scan) -> DataFrame:
    """Distinct purchases that no search keyword can be credited for."""
    rows = attributed_purchases(hits, **scan).where(F.col("search_keyword").isNull())
    return rows.select("hit_id", "ip", "hit_time_gmt", F.col("search_engine_domain").alias("first_domain")).distinct()


def carried_revenue_audit(hits: DataFrame, **scan) -> DataFrame:
    """Distinct purchases, flagging those whose reported revenue came from an earlier hit."""
    rows = attributed_purchases(hits, **scan)
    return rows.select(
        "hit_id",
        F.col("revenue").alias("reported_revenue"),
        own_revenue(F.col("product_list")).alias("own_revenue"),
        (revenue_text(F.col("product_list")).isNull() & F.col("revenue").isNotNull()).alias("carried"),
    ).distinct()


def report_reconciliation(hits: DataFrame, **scan) -> DataFrame:
    """One row checking the report against the hits: row counts, NULL counts and totals."""
    rows = attributed_purchases(hits, **scan)
    purchases = hits.where(F.col("event_list") == 1)
    distinct = purchases.select("hit_id", "product_list").distinct().select(own_revenue(F.col("product_list")).alias("own"))
    return rows.agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("hit_id").alias("distinct_purchases"),
        F.count_if(F.col("revenue").isNull()).alias("null_revenue_rows"),
        F.count_if(F.col("search_keyword").isNull()).alias("null_keyword_rows"),
        F.sum("revenue").cast("decimal(28,2)").alias("reported_total"),
    ).select(
        purchases.agg(F.count(F.lit(1))).scalar().alias("purchase_rows"),
        "report_rows",
        "distinct_purchases",
        "null_revenue_rows",
        "null_keyword_rows",
        "reported_total",
        distinct.agg(F.sum("own").cast("decimal(28,2)")).scalar().alias("own_total"),
    )


# ---------------------------------------------------------------------------------------
# Entry points over a folder of landed tables.


def search_revenue_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return search_revenue_report(tables.hits(spark, folder))


def search_revenue_report_text_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return search_revenue_report_text(tables.hits(spark, folder))


def report_columns_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return report_columns(tables.hits(spark, folder))


def order_by_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return order_by_revenue(tables.hits(spark, folder))


def first_touch_domain_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return first_touch_domain(tables.hits(spark, folder))


def first_touch_keyword_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return first_touch_keyword(tables.hits(spark, folder))


def latest_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return latest_revenue(tables.hits(spark, folder))


def last_touch_revenue_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return last_touch_revenue_report(tables.hits(spark, folder))


def external_search_revenue_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return external_search_revenue_report(tables.hits(spark, folder), tables.own_hosts(spark, folder))


def unattributed_purchases_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return unattributed_purchases(tables.hits(spark, folder))


def carried_revenue_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return carried_revenue_audit(tables.hits(spark, folder))


def report_reconciliation_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return report_reconciliation(tables.hits(spark, folder))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

SEARCH_REVENUE_REPORT_SQL = (
    "WITH"
    + ATTRIBUTED_CTE
    + """
SELECT search_engine_domain, search_keyword, revenue FROM report_rows
ORDER BY revenue DESC NULLS LAST, search_engine_domain NULLS FIRST, search_keyword NULLS FIRST"""
)

SEARCH_REVENUE_REPORT_TEXT_SQL = (
    "WITH"
    + ATTRIBUTED_CTE
    + """
SELECT search_engine_domain, search_keyword, revenue_text AS revenue FROM report_rows
ORDER BY revenue_text DESC NULLS LAST, search_engine_domain NULLS FIRST, search_keyword NULLS FIRST"""
)

REPORT_COLUMNS_SQL = "WITH" + ATTRIBUTED_CTE + "\nSELECT hit_id, search_engine_domain, search_keyword, revenue FROM report_rows"

ORDER_BY_REVENUE_SQL = (
    "WITH"
    + ATTRIBUTED_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, search_engine_domain NULLS FIRST,
                               search_keyword NULLS FIRST) AS BIGINT) AS position,
       search_engine_domain, search_keyword, revenue
FROM report_rows"""
)

FIRST_TOUCH_DOMAIN_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + f"\nSELECT hit_id, first_value(domain IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS first_touch_domain FROM hit_values"
)

FIRST_TOUCH_KEYWORD_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + f"\nSELECT hit_id, first_value(keyword IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS first_touch_keyword FROM hit_values"
)

LATEST_REVENUE_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + f"\nSELECT hit_id, last_value(revenue_text IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS latest_revenue FROM hit_values"
)

LAST_TOUCH_REVENUE_REPORT_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + f""",
touched AS (
  SELECT *,
    last_value(CASE WHEN keyword IS NOT NULL THEN {{'d': domain, 'k': keyword}} END IGNORE NULLS)
      OVER ({VISITOR_WINDOW}) AS touch,
    last_value(revenue_text IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS latest_revenue
  FROM hit_values
)
SELECT hit_id, touch.d AS search_engine_domain, touch.k AS search_keyword,
       TRY_CAST(trim(latest_revenue) AS DECIMAL(18,2)) AS revenue
FROM touched WHERE event_list = 1"""
)

EXTERNAL_SEARCH_REVENUE_REPORT_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + f""",
touched AS (
  SELECT *,
    first_value(CASE WHEN keyword IS NOT NULL AND domain IS NOT NULL
                      AND lower(domain) NOT IN (SELECT lower(host) FROM own_hosts)
                     THEN {{'d': domain, 'k': keyword}} END IGNORE NULLS)
      OVER ({VISITOR_WINDOW}) AS touch,
    last_value(revenue_text IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS latest_revenue
  FROM hit_values
)
SELECT hit_id, touch.d AS search_engine_domain, touch.k AS search_keyword,
       TRY_CAST(trim(latest_revenue) AS DECIMAL(18,2)) AS revenue
FROM touched WHERE event_list = 1"""
)

UNATTRIBUTED_PURCHASES_SQL = (
    "WITH"
    + ATTRIBUTED_CTE
    + """
SELECT DISTINCT hit_id, ip, hit_time_gmt, search_engine_domain AS first_domain
FROM report_rows WHERE search_keyword IS NULL"""
)

CARRIED_REVENUE_AUDIT_SQL = (
    "WITH"
    + ATTRIBUTED_CTE
    + f"""
SELECT DISTINCT hit_id, revenue AS reported_revenue, {OWN_REVENUE_SQL} AS own_revenue,
       (nullif(string_split(product_list, ';')[4], '') IS NULL AND revenue IS NOT NULL) AS carried
FROM report_rows"""
)

REPORT_RECONCILIATION_SQL = (
    "WITH"
    + ATTRIBUTED_CTE
    + f""",
own AS (SELECT DISTINCT hit_id, {OWN_REVENUE_SQL} AS own_revenue FROM hits WHERE event_list = 1)
SELECT (SELECT count(*) FROM hits WHERE event_list = 1) AS purchase_rows,
       count(*) AS report_rows,
       count(DISTINCT hit_id) AS distinct_purchases,
       count(*) FILTER (WHERE revenue IS NULL) AS null_revenue_rows,
       count(*) FILTER (WHERE search_keyword IS NULL) AS null_keyword_rows,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS reported_total,
       (SELECT CAST(sum(own_revenue) AS DECIMAL(28,2)) FROM own) AS own_total
FROM report_rows"""
)
