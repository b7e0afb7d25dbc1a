"""Week by week: keywords that gain or lose revenue, and the visitors each engine brought.

Weeks run from Sunday to Saturday, UTC, and are named by their Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.functions.product import TOTAL_TYPE, own_revenue
from clicktrail.functions.timeparts import utc_day
from clicktrail.functions.url import referrer_domain, search_keyword
from clicktrail.operators.attribution import is_purchase, scan_visitors
from clicktrail.operators.dedup import distinct_hits
from clicktrail.operators.joins import broadcast_if_small
from clicktrail.operators.visitor_scan import FIRST, Running
from clicktrail.plans.duckdb_sql import ATTRIBUTED_CTE, HIT_VALUES_CTE, OWN_REVENUE_SQL, VISITOR_WINDOW
from clicktrail.plans.rollups import credited_purchases
from clicktrail.session import work_table
from clicktrail.sources import tables


def utc_week(epoch_seconds: Column) -> Column:
    """The Sunday on or before the UTC date of epoch seconds."""
    day = utc_day(epoch_seconds)
    return F.date_sub(day, F.dayofweek(day) - 1)


def keyword_revenue_trend(hits: DataFrame, **scan) -> DataFrame:
    """Own revenue per first-touch keyword and week, with that of the week before and the change.

    A keyword has a row for every week with a purchase and for the one after, so one that
    stops selling shows its fall.  The first week of all has nothing to compare with.
    """
    weekly = (
        credited_purchases(hits, **scan)
        .groupBy(F.lower("first_keyword").alias("keyword"), utc_week(F.col("hit_time_gmt")).alias("week"))
        .agg(F.count("*").alias("purchases"), F.coalesce(F.sum("own_revenue"), F.lit(0)).cast(TOTAL_TYPE).alias("revenue"))
    )
    weekly = work_table(weekly, "weekly_keywords")
    nothing = F.lit(0).cast(TOTAL_TYPE)
    own = weekly.select("*", nothing.alias("previous_revenue"))
    later = weekly.select(
        "keyword", F.date_add("week", 7).alias("week"), F.lit(0).cast("bigint").alias("purchases"),
        nothing.alias("revenue"), F.col("revenue").alias("previous_revenue"),
    )
    first, last = weekly.agg(F.min("week")).scalar(), weekly.agg(F.max("week")).scalar()
    rows = own.unionAll(later).where(F.col("week") <= last).groupBy("keyword", "week")
    summed = rows.agg(*[F.sum(c).alias(c) for c in ("purchases", "revenue", "previous_revenue")])
    previous = F.when(F.col("week") > first, F.col("previous_revenue"))
    return summed.select(
        "keyword", "week", "purchases", F.col("revenue").cast(TOTAL_TYPE).alias("revenue"),
        previous.cast(TOTAL_TYPE).alias("previous_revenue"), (F.col("revenue") - previous).cast(TOTAL_TYPE).alias("change"),
    )


def engine_cohort_revenue(hits: DataFrame, own_hosts: DataFrame, **scan) -> DataFrame:
    """Visitors by the engine and week of their first external search, followed week by week.

    Per week since then in which any of them comes: how many there are, come and buy, and what
    the cohort has spent so far.
    """
    hosts = broadcast_if_small(own_hosts.select(F.lower("host").alias("own_host")).distinct())
    valued = distinct_hits(hits, ["ip", "hit_time_gmt", "event_list", "product_list", "referrer"]).select(
        "hit_id", "ip", "hit_time_gmt", "event_list", "product_list",
        F.lower(referrer_domain(F.col("referrer"))).alias("domain"), search_keyword(F.col("referrer")).alias("keyword"),
    )
    valued = valued.join(hosts, F.col("domain") == F.col("own_host"), "left")
    external = F.col("keyword").isNotNull() & F.col("domain").isNotNull() & F.col("own_host").isNull()
    touch = F.when(external, F.struct(F.col("domain").alias("engine"), utc_week(F.col("hit_time_gmt")).alias("week")))
    followed = scan_visitors(valued, [Running("touch", FIRST, touch)], **scan).where("touch is not null")
    visitors = followed.groupBy(
        F.col("touch.engine").alias("engine"),
        F.col("touch.week").alias("cohort_week"),
        (F.datediff(utc_week(F.col("hit_time_gmt")), F.col("touch.week")) / 7).cast("int").alias("weeks_since"),
        "ip",
    ).agg(F.max(is_purchase()).alias("bought"), F.sum(F.when(is_purchase(), own_revenue(F.col("product_list")))).alias("spent"))
    weeks = visitors.groupBy("engine", "cohort_week", "weeks_since").agg(
        F.count("*").alias("active_visitors"), F.count_if("bought").alias("buyers"), F.coalesce(F.sum("spent"), F.lit(0)).alias("spent")
    )
    # A cohort has one row a week, and all its visitors come in the first.
    so_far = Window.partitionBy("engine", "cohort_week").orderBy("weeks_since")
    return weeks.select(
        "engine", "cohort_week", "weeks_since", F.first("active_visitors").over(so_far).alias("cohort_visitors"),
        "active_visitors", "buyers", F.sum("spent").over(so_far).cast(TOTAL_TYPE).alias("revenue_to_date"),
    )


# ---------------------------------------------------------------------------------------
# Entry points over a folder of landed tables.


def keyword_revenue_trend_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_revenue_trend(tables.hits(spark, folder))


def engine_cohort_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return engine_cohort_revenue(tables.hits(spark, folder), tables.own_hosts(spark, folder))


# ---------------------------------------------------------------------------------------
# DuckDB statements.


def _week_sql(seconds: str) -> str:
    day = f"CAST(make_timestamp({seconds} * 1000000) AS DATE)"
    return f"({day} - CAST(dayofweek({day}) AS INTEGER))"


KEYWORD_REVENUE_TREND_SQL = (
    "WITH"
    + ATTRIBUTED_CTE
    + f""",
bought AS (SELECT DISTINCT hit_id, lower(search_keyword) AS keyword, {_week_sql('hit_time_gmt')} AS week, {OWN_REVENUE_SQL} AS own FROM report_rows),
weekly AS (SELECT keyword, week, count(*) AS purchases, coalesce(sum(own), 0) AS revenue FROM bought GROUP BY 1, 2),
shown AS (SELECT keyword, week FROM weekly UNION SELECT keyword, week + 7 FROM weekly WHERE week + 7 <= (SELECT max(week) FROM weekly)),
joined AS (
  SELECT s.keyword, s.week, coalesce(w.purchases, 0) AS purchases, coalesce(w.revenue, 0) AS revenue,
         CASE WHEN s.week > (SELECT min(week) FROM weekly) THEN coalesce(p.revenue, 0) END AS previous_revenue
  FROM shown s
  LEFT JOIN weekly w ON s.keyword IS NOT DISTINCT FROM w.keyword AND s.week = w.week
  LEFT JOIN weekly p ON s.keyword IS NOT DISTINCT FROM p.keyword AND s.week = p.week + 7)
SELECT *, revenue - previous_revenue AS change FROM joined"""
)

ENGINE_COHORT_REVENUE_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + f""",
touched AS (
  SELECT *, {_week_sql('hit_time_gmt')} AS week, {OWN_REVENUE_SQL} AS own,
    first_value(CASE WHEN keyword IS NOT NULL AND domain IS NOT NULL AND lower(domain) NOT IN (SELECT lower(host) FROM own_hosts)
                     THEN {{'e': lower(domain), 'w': {_week_sql('hit_time_gmt')}}} END IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS touch
  FROM (SELECT DISTINCT ON (hit_id) * FROM hit_values)),
followed AS (
  SELECT touch.e AS engine, touch.w AS cohort_week, CAST((week - touch.w) // 7 AS INTEGER) AS weeks_since,
         coalesce(ip, 'no address') AS visitor, event_list, own
  FROM touched WHERE touch IS NOT NULL),
cohorts AS (SELECT engine, cohort_week, count(DISTINCT visitor) AS cohort_visitors FROM followed GROUP BY 1, 2),
weeks AS (
  SELECT engine, cohort_week, weeks_since, count(DISTINCT visitor) AS active_visitors,
         count(DISTINCT visitor) FILTER (WHERE event_list = 1) AS buyers, coalesce(sum(own) FILTER (WHERE event_list = 1), 0) AS spent
  FROM followed GROUP BY 1, 2, 3)
SELECT engine, cohort_week, weeks_since, cohort_visitors, active_visitors, buyers,
       sum(spent) OVER (PARTITION BY engine, cohort_week ORDER BY weeks_since) AS revenue_to_date
FROM weeks JOIN cohorts USING (engine, cohort_week)"""
)
