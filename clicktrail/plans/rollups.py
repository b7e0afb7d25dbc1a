"""Totals over purchases and traffic: by keyword, domain, product, place, hour and day.

Purchases are counted once per ``hit_id``.  Unless a report says "reported", revenue is a
purchase's *own* amount from its product record, not the carried report value: summing
the carried value would count a blank purchase's inherited amount twice.  Every total is
a grouped aggregate with map-side partial aggregation, so no group is gathered in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.product import TOTAL_TYPE, item_count, own_revenue, product_slot
from clicktrail.functions.strings import blank_to_null, normal_keyword
from clicktrail.functions.timeparts import utc_day, utc_hour
from clicktrail.functions.url import referrer_domain, search_keyword
from clicktrail.operators.attribution import attributed_purchases
from clicktrail.operators.dedup import distinct_hits
from clicktrail.operators.ranking import rank_descending, top_k_per_group
from clicktrail.plans.duckdb_sql import ATTRIBUTED_CTE, HIT_VALUES_CTE, ITEMS_SQL, OWN_REVENUE_SQL
from clicktrail.schema import PURCHASE
from clicktrail.sources import tables


def visitors_count(name: str = "visitors"):
    """Distinct ip values, NULL counted as one value."""
    return (F.count_distinct("ip") + F.coalesce(F.max(F.col("ip").isNull().cast("int")), F.lit(0))).alias(name)


def revenue_total(col: str = "own_revenue", name: str = "revenue"):
    return F.sum(col).cast(TOTAL_TYPE).alias(name)


def credited_purchases(hits: DataFrame, **scan) -> DataFrame:
    """Distinct purchases with first-touch domain and keyword, reported and own revenue."""
    return (
        attributed_purchases(hits, **scan)
        .select(
            "hit_id",
            "ip",
            "hit_time_gmt",
            F.col("search_engine_domain").alias("domain"),
            F.col("search_keyword").alias("first_keyword"),
            F.col("revenue").alias("reported_revenue"),
            own_revenue(F.col("product_list")).alias("own_revenue"),
        )
        .distinct()
    )


def keyword_groups(hits: DataFrame, **scan) -> DataFrame:
    """Purchases and own revenue per first-touch domain and lower-cased first-touch keyword."""
    return (
        credited_purchases(hits, **scan)
        .groupBy("domain", F.lower(F.col("first_keyword")).alias("keyword"))
        .agg(F.count(F.lit(1)).alias("purchases"), revenue_total())
    )


def keyword_revenue_totals(hits: DataFrame, **scan) -> DataFrame:
    """Keyword groups ranked by own revenue over all groups (ties share a rank, NULL last)."""
    return rank_descending(keyword_groups(hits, **scan), "revenue", "rank", **scan).select(
        "domain", "keyword", "purchases", "revenue", "rank"
    )


def top_keywords_by_revenue(hits: DataFrame, k: int = 3, **scan) -> DataFrame:
    """Per first-touch domain, the ``k`` lower-cased keywords with the most own revenue."""
    groups = keyword_groups(hits, **scan).where(F.col("keyword").isNotNull() & F.col("revenue").isNotNull())
    top = top_k_per_group(
        groups, ["domain"], [F.col("revenue").desc(), F.col("keyword").asc()], k, tie_col="keyword"
    )
    return top.select("domain", F.col("position").cast("int"), "keyword", "revenue", "purchases")


def domain_revenue_totals(hits: DataFrame, **scan) -> DataFrame:
    """Purchases, purchasing visitors, own and reported revenue per first-touch domain."""
    return credited_purchases(hits, **scan).groupBy("domain").agg(
        F.count(F.lit(1)).alias("purchases"),
        visitors_count(),
        revenue_total("own_revenue", "own_revenue"),
        revenue_total("reported_revenue", "reported_revenue"),
    )


def keyword_revenue_by_day(hits: DataFrame, **scan) -> DataFrame:
    """Daily purchases and own revenue per lower-cased first-touch keyword."""
    return (
        credited_purchases(hits, **scan)
        .groupBy(utc_day(F.col("hit_time_gmt")).alias("day"), F.lower(F.col("first_keyword")).alias("keyword"))
        .agg(F.count(F.lit(1)).alias("purchases"), revenue_total())
    )


def _own_purchases(hits: DataFrame) -> DataFrame:
    needed = ["ip", "hit_time_gmt", "product_list", "geo_country", "geo_region"]
    return distinct_hits(hits.where(F.col("event_list") == PURCHASE), needed).withColumn(
        "own_revenue", own_revenue(F.col("product_list"))
    )


def product_revenue(hits: DataFrame) -> DataFrame:
    """Purchases, items and own revenue per product category and name."""
    slots = _own_purchases(hits).select(
        "*",
        blank_to_null(product_slot(F.col("product_list"), 0)).alias("category"),
        blank_to_null(product_slot(F.col("product_list"), 1)).alias("name"),
        item_count(F.col("product_list")).alias("items"),
    )
    return slots.groupBy("category", "name").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("items").cast("long").alias("items"), revenue_total()
    )


def geo_revenue(hits: DataFrame) -> DataFrame:
    """Purchases, purchasing visitors and own revenue per country and region."""
    return (
        _own_purchases(hits)
        .groupBy(
            blank_to_null(F.col("geo_country")).alias("geo_country"),
            blank_to_null(F.col("geo_region")).alias("geo_region"),
        )
        .agg(F.count(F.lit(1)).alias("purchases"), visitors_count(), revenue_total())
    )


def hourly_purchases(hits: DataFrame) -> DataFrame:
    """Purchases, purchasing visitors and own revenue per UTC hour."""
    return (
        _own_purchases(hits)
        .groupBy(utc_hour(F.col("hit_time_gmt")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("purchases"), visitors_count(), revenue_total())
    )


def referrer_traffic_by_day(hits: DataFrame) -> DataFrame:
    """Hits, visitors and keyword-carrying hits per UTC day and referrer domain."""
    return (
        distinct_hits(hits, ["ip", "hit_time_gmt", "referrer"])
        .select(
            "ip",
            utc_day(F.col("hit_time_gmt")).alias("day"),
            referrer_domain(F.col("referrer")).alias("domain"),
            search_keyword(F.col("referrer")).isNotNull().cast("int").alias("_kw"),
        )
        .groupBy("day", "domain")
        .agg(F.count(F.lit(1)).alias("hits"), visitors_count(), F.sum("_kw").cast("long").alias("keyword_hits"))
    )


def keyword_case_variants(hits: DataFrame) -> DataFrame:
    """Keywords that differ only in case or spacing, grouped under their normal form."""
    per_variant = (
        distinct_hits(hits, ["referrer"])
        .select(search_keyword(F.col("referrer")).alias("keyword"))
        .where(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("_hits"))
        .withColumn("normal", normal_keyword(F.col("keyword")))
    )
    return (
        per_variant.groupBy("normal")
        .agg(
            F.array_sort(F.collect_list("keyword")).alias("variants"),
            F.sum("_hits").cast("long").alias("hits"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


# ---------------------------------------------------------------------------------------
# Entry points over a folder of landed tables.


def keyword_revenue_totals_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_revenue_totals(tables.hits(spark, folder))


def top_keywords_by_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_keywords_by_revenue(tables.hits(spark, folder))


def domain_revenue_totals_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return domain_revenue_totals(tables.hits(spark, folder))


def keyword_revenue_by_day_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_revenue_by_day(tables.hits(spark, folder))


def product_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_revenue(tables.hits(spark, folder))


def geo_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return geo_revenue(tables.hits(spark, folder))


def hourly_purchases_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_purchases(tables.hits(spark, folder))


def referrer_traffic_by_day_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return referrer_traffic_by_day(tables.hits(spark, folder))


def keyword_case_variants_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_case_variants(tables.hits(spark, folder))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results.

_CREDITED_CTE = (
    ATTRIBUTED_CTE
    + f""",
credited AS (
  SELECT DISTINCT hit_id, ip, hit_time_gmt, search_engine_domain AS domain, search_keyword AS first_keyword,
         revenue AS reported_revenue, {OWN_REVENUE_SQL} AS own_revenue
  FROM report_rows
),
kw_groups AS (
  SELECT domain, lower(first_keyword) AS keyword, count(*) AS purchases,
         CAST(sum(own_revenue) AS DECIMAL(28,2)) AS revenue
  FROM credited GROUP BY 1, 2
)"""
)

_VISITORS_SQL = "count(DISTINCT ip) + coalesce(max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END), 0)"

KEYWORD_REVENUE_TOTALS_SQL = (
    "WITH"
    + _CREDITED_CTE
    + """
SELECT domain, keyword, purchases, revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM kw_groups"""
)

TOP_KEYWORDS_BY_REVENUE_SQL = (
    "WITH"
    + _CREDITED_CTE
    + """
SELECT domain, position, keyword, revenue, purchases FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY domain ORDER BY revenue DESC, keyword) AS INTEGER) AS position
  FROM kw_groups WHERE keyword IS NOT NULL AND revenue IS NOT NULL)
WHERE position <= 3"""
)

DOMAIN_REVENUE_TOTALS_SQL = (
    "WITH"
    + _CREDITED_CTE
    + f"""
SELECT domain, count(*) AS purchases, {_VISITORS_SQL} AS visitors,
       CAST(sum(own_revenue) AS DECIMAL(28,2)) AS own_revenue,
       CAST(sum(reported_revenue) AS DECIMAL(28,2)) AS reported_revenue
FROM credited GROUP BY domain"""
)

KEYWORD_REVENUE_BY_DAY_SQL = (
    "WITH"
    + _CREDITED_CTE
    + """
SELECT CAST(make_timestamp(hit_time_gmt * 1000000) AS DATE) AS day, lower(first_keyword) AS keyword,
       count(*) AS purchases, CAST(sum(own_revenue) AS DECIMAL(28,2)) AS revenue
FROM credited GROUP BY 1, 2"""
)

_OWN_PURCHASES_CTE = f"""
own_purchases AS (
  SELECT DISTINCT *, {OWN_REVENUE_SQL} AS own_revenue, {ITEMS_SQL} AS items
  FROM hits WHERE event_list = 1
)"""

PRODUCT_REVENUE_SQL = (
    "WITH"
    + _OWN_PURCHASES_CTE
    + """
SELECT nullif(string_split(product_list, ';')[1], '') AS category,
       nullif(string_split(product_list, ';')[2], '') AS name,
       count(*) AS purchases, CAST(sum(items) AS BIGINT) AS items,
       CAST(sum(own_revenue) AS DECIMAL(28,2)) AS revenue
FROM own_purchases GROUP BY 1, 2"""
)

GEO_REVENUE_SQL = (
    "WITH"
    + _OWN_PURCHASES_CTE
    + f"""
SELECT nullif(geo_country, '') AS geo_country, nullif(geo_region, '') AS geo_region,
       count(*) AS purchases, {_VISITORS_SQL} AS visitors, CAST(sum(own_revenue) AS DECIMAL(28,2)) AS revenue
FROM own_purchases GROUP BY 1, 2"""
)

HOURLY_PURCHASES_SQL = (
    "WITH"
    + _OWN_PURCHASES_CTE
    + f"""
SELECT make_timestamp((hit_time_gmt // 3600) * 3600 * 1000000) AS hour,
       count(*) AS purchases, {_VISITORS_SQL} AS visitors, CAST(sum(own_revenue) AS DECIMAL(28,2)) AS revenue
FROM own_purchases GROUP BY 1"""
)

REFERRER_TRAFFIC_BY_DAY_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + f""",
d AS (SELECT DISTINCT hit_id, ip, hit_time_gmt, domain, keyword FROM hit_values)
SELECT CAST(make_timestamp(hit_time_gmt * 1000000) AS DATE) AS day, domain,
       count(*) AS hits, {_VISITORS_SQL} AS visitors, count(keyword) AS keyword_hits
FROM d GROUP BY 1, 2"""
)

KEYWORD_CASE_VARIANTS_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + """,
d AS (SELECT DISTINCT hit_id, keyword FROM hit_values WHERE keyword IS NOT NULL),
v AS (SELECT keyword, count(*) AS hits,
             regexp_replace(regexp_replace(lower(keyword), '\\s+', ' ', 'g'), '^ | $', '', 'g') AS normal
      FROM d GROUP BY keyword)
SELECT normal, list_sort(list(keyword)) AS variants, CAST(sum(hits) AS BIGINT) AS hits
FROM v GROUP BY normal HAVING count(*) >= 2"""
)
