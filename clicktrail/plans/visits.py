"""Visits: a visitor's hits split where more than 30 minutes pass without a hit.

``visit_revenue_report`` credits each purchase to the first referrer domain and first
search keyword of its own visit rather than of the visitor's whole history, which keeps
a returning visitor's new search from being credited to a weeks-old touch.  Visit
numbers come from two chunked scans (the previous hit's time, then a running count of
visit starts), and the per-visit values from a third scan keyed by (visitor, visit), so
a long proxy visit is spread over many tasks like any hot visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.product import TOTAL_TYPE, lenient_amount, own_revenue
from clicktrail.functions.strings import blank_to_null
from clicktrail.functions.url import referrer_domain, search_keyword
from clicktrail.operators.attribution import landed_hit_order, scan_visitors
from clicktrail.operators.dedup import distinct_hits
from clicktrail.operators.enrich import attribution_inputs
from clicktrail.operators.joins import broadcast_if_small
from clicktrail.operators.visitor_scan import FIRST, LAST, PRIOR, SUM, Running, running_values
from clicktrail.plans.duckdb_sql import HIT_VALUES_CTE, OWN_REVENUE_SQL, hit_values_cte
from clicktrail.plans.rollups import visitors_count
from clicktrail.schema import PURCHASE
from clicktrail.session import work_table
from clicktrail.sources import tables

VISIT_GAP_SECONDS = 1800


def numbered_visits(
    inputs: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, until: str = "hit_time_gmt", **scan
) -> DataFrame:
    """Add ``visit_no`` (1, 2, ... per visitor): a visit starts at a visitor's first hit and
    at every hit more than ``gap_seconds`` after the previous one.

    A row can stand for several hits of one visit; ``until`` has the time of the last of them."""
    with_prior = scan_visitors(inputs, [Running("_prior_time", PRIOR, F.col(until))], **scan)
    starts = with_prior.withColumn(
        "_starts",
        (F.col("_prior_time").isNull() | (F.col("hit_time_gmt") - F.col("_prior_time") > gap_seconds)).cast("long"),
    ).drop("_prior_time")
    return scan_visitors(starts, [Running("visit_no", SUM, F.col("_starts"))], **scan).drop("_starts")


def visit_revenue_report(hits: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, **scan) -> DataFrame:
    """One row per purchase hit: its visitor, visit number, the visit's first domain and
    keyword up to the purchase, and the latest revenue within the visit."""
    visits = numbered_visits(attribution_inputs(hits), gap_seconds, **scan)
    credited = running_values(
        visits,
        ["ip", "visit_no"],
        landed_hit_order(),
        [
            Running("first_domain", FIRST, F.col("domain")),
            Running("first_keyword", FIRST, F.col("keyword")),
            Running("latest_revenue", LAST, F.col("revenue_text")),
        ],
        **scan,
    )
    return credited.where(F.col("event_list") == PURCHASE).select(
        "ip",
        F.col("visit_no").cast("long"),
        "hit_id",
        F.col("first_domain").alias("search_engine_domain"),
        F.col("first_keyword").alias("search_keyword"),
        lenient_amount(F.col("latest_revenue")).alias("revenue"),
    )


def returning_visitor_revenue(hits: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, **scan) -> DataFrame:
    """Purchases, purchasing visitors and own revenue on first visits versus returning ones.

    Distinct purchases are classed by their visit number: ``first_visit`` when bought in
    the visitor's first visit, ``returning`` otherwise.
    """
    visits = numbered_visits(attribution_inputs(hits), gap_seconds, **scan)
    purchases = (
        visits.where(F.col("event_list") == PURCHASE)
        .select("hit_id", "ip", "visit_no", own_revenue(F.col("product_list")).alias("own_revenue"))
        .distinct()
    )
    kind = F.when(F.col("visit_no") == 1, F.lit("first_visit")).otherwise(F.lit("returning"))
    return purchases.groupBy(kind.alias("visit_kind")).agg(
        F.count(F.lit(1)).alias("purchases"),
        visitors_count(),
        F.sum("own_revenue").cast(TOTAL_TYPE).alias("revenue"),
    )


def landing_page_performance(
    hits: DataFrame, own_hosts: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, **scan
) -> DataFrame:
    """What visits that begin with an external search bring, per keyword and landing page.

    Counts visits, those of a single hit (bounces) and those with a purchase, and totals the
    purchases' own revenue.  A keyword's case does not matter; a blank page name is NULL.

    Hits are summed up per visitor and slice of time first.  A slice is too short to hold a
    gap between visits, so only these few sums per visitor are put in order.
    """
    columns = ["ip", "hit_time_gmt", "event_list", "product_list", "referrer", "pagename"]
    seen = distinct_hits(hits, columns)
    time = F.col("hit_time_gmt")
    bought = F.col("event_list") == PURCHASE
    slices = (
        seen.groupBy(
            "ip",
            (time - F.pmod(time, F.lit(gap_seconds + 1))).alias("slice"),
            # A hit without a time is a visit of its own.
            F.when(time.isNull(), F.struct(*seen.columns)).alias("untimed"),
        )
        .agg(
            F.min(F.struct("hit_time_gmt", "hit_id", "referrer", "pagename")).alias("first"),
            F.max("hit_time_gmt").alias("last_time"),
            F.count(F.lit(1)).alias("hits"),
            F.count_if(bought).alias("bought"),
            F.sum(F.when(bought, own_revenue(F.col("product_list")))).alias("revenue"),
        )
        .select("ip", "first.hit_time_gmt", "first.hit_id", "first", "last_time", "hits", "bought", "revenue")
    )
    visits = (
        numbered_visits(work_table(slices, "visit_slices"), gap_seconds, until="last_time", **scan)
        .groupBy("ip", "visit_no")
        .agg(F.min("first").alias("first"), *[F.sum(c).alias(c) for c in ("hits", "bought", "revenue")])
        .select(
            F.lower(referrer_domain(F.col("first.referrer"))).alias("host"),
            F.lower(search_keyword(F.col("first.referrer"))).alias("keyword"),
            blank_to_null(F.col("first.pagename")).alias("landing_page"),
            "hits",
            "bought",
            "revenue",
        )
        .where("host is not null and keyword is not null")
    )
    own = broadcast_if_small(own_hosts.select(F.lower("host").alias("host")).distinct())
    return visits.join(own, "host", "left_anti").groupBy("keyword", "landing_page").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("hits") == 1).alias("bounces"),
        F.count_if(F.col("bought") > 0).alias("buying_visits"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL_TYPE).alias("revenue"),
    )


def visit_revenue_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return visit_revenue_report(tables.hits(spark, folder))


def returning_visitor_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return returning_visitor_revenue(tables.hits(spark, folder))


def landing_page_performance_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return landing_page_performance(tables.hits(spark, folder), tables.own_hosts(spark, folder))


_NUMBERED_VISITS = """,
gaps AS (
  SELECT *, CASE WHEN lag(hit_time_gmt) OVER (PARTITION BY ip ORDER BY hit_time_gmt, hit_id) IS NULL
                   OR hit_time_gmt - lag(hit_time_gmt) OVER (PARTITION BY ip ORDER BY hit_time_gmt, hit_id) > 1800
                 THEN 1 ELSE 0 END AS starts
  FROM hit_values
),
visits AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY hit_time_gmt, hit_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM gaps
)"""
_VISITS_CTE = HIT_VALUES_CTE + _NUMBERED_VISITS

VISIT_REVENUE_REPORT_SQL = (
    "WITH"
    + _VISITS_CTE
    + """,
credited AS (
  SELECT *,
    first_value(domain IGNORE NULLS) OVER w AS first_domain,
    first_value(keyword IGNORE NULLS) OVER w AS first_keyword,
    last_value(revenue_text IGNORE NULLS) OVER w AS latest_revenue
  FROM visits
  WINDOW w AS (PARTITION BY ip, visit_no ORDER BY hit_time_gmt, hit_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT ip, CAST(visit_no AS BIGINT) AS visit_no, hit_id, first_domain AS search_engine_domain,
       first_keyword AS search_keyword, TRY_CAST(trim(latest_revenue) AS DECIMAL(18,2)) AS revenue
FROM credited WHERE event_list = 1"""
)

RETURNING_VISITOR_REVENUE_SQL = (
    "WITH"
    + _VISITS_CTE
    + f""",
p AS (SELECT DISTINCT hit_id, ip, visit_no, {OWN_REVENUE_SQL} AS own_revenue FROM visits WHERE event_list = 1)
SELECT CASE WHEN visit_no = 1 THEN 'first_visit' ELSE 'returning' END AS visit_kind, count(*) AS purchases,
       count(DISTINCT ip) + coalesce(max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END), 0) AS visitors,
       CAST(sum(own_revenue) AS DECIMAL(28,2)) AS revenue
FROM p GROUP BY 1"""
)

LANDING_PAGE_PERFORMANCE_SQL = (
    "WITH seen AS (SELECT DISTINCT hit_id, ip, hit_time_gmt, event_list, product_list, referrer, pagename FROM hits),"
    + hit_values_cte("seen")
    + _NUMBERED_VISITS
    + f""",
placed AS (
  SELECT *, {OWN_REVENUE_SQL} AS own_revenue,
    row_number() OVER (PARTITION BY ip, visit_no ORDER BY hit_time_gmt, hit_id) AS place,
    count(*) OVER (PARTITION BY ip, visit_no) AS hits,
    count(*) FILTER (WHERE event_list = {PURCHASE}) OVER (PARTITION BY ip, visit_no) AS bought,
    sum(own_revenue) FILTER (WHERE event_list = {PURCHASE}) OVER (PARTITION BY ip, visit_no) AS revenue_in_visit
  FROM visits)
SELECT lower(keyword) AS keyword, nullif(pagename, '') AS landing_page, count(*) AS visits,
  count(*) FILTER (WHERE hits = 1) AS bounces, count(*) FILTER (WHERE bought > 0) AS buying_visits,
  CAST(coalesce(sum(revenue_in_visit), 0) AS DECIMAL(28,2)) AS revenue
FROM placed
WHERE place = 1 AND keyword IS NOT NULL AND domain IS NOT NULL
  AND lower(domain) NOT IN (SELECT lower(host) FROM own_hosts)
GROUP BY 1, 2"""
)
