"""Approximate and heavy-hitter summaries in bounded memory per task.

Each is one grouped aggregate.  Spark merges partial states map-side: HyperLogLog++ sketches
for distinct counts, quantile summaries for percentiles, and frequent-item sketches for the
commonest keywords and visitors, whose size does not grow with the number of different ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.functions.url import referrer_domain, search_keyword
from clicktrail.operators.dedup import distinct_hits
from clicktrail.plans.duckdb_sql import HIT_VALUES_CTE
from clicktrail.plans.rollups import credited_purchases
from clicktrail.schema import PURCHASE
from clicktrail.sources import tables

TOP_KEYWORDS = 20
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
HOT_SHARE = 0.01
# Values are dealt to this many sketches by a hash, each of which tracks a bounded number of
# them.  A count is then too high by less than 3.5 / 8192 of the rows of its sketch.
SKETCHES, TRACKED = 16, 8192
# Values taken from each sketch before they are ranked together.
LISTED = 1000


def frequent_values(rows: DataFrame, column: str) -> DataFrame:
    """The most frequent values of ``column``, NULL being one, as ``column``, ``hits`` and ``total``.

    ``hits`` is an estimate and ``total`` the number of rows.  Rare values may be missing, or be
    listed too high, within the error of the sketch; with few different values all is exact.
    """
    dealt = rows.groupBy(F.pmod(F.xxhash64(column), F.lit(SKETCHES)).alias("sketch")).agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(`{column}`, {LISTED}, {TRACKED})").alias("top")
    )
    # At most one row for each sketch is left here.
    counted = dealt.select(F.sum("rows").over(Window.partitionBy()).alias("total"), "top")
    return counted.select("total", F.inline("top")).select(F.col("item").alias(column), F.col("count").alias("hits"), "total")


def approx_top_keywords(hits: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """The ``k`` most frequent lower-cased keywords over distinct hits, with their estimated counts."""
    keywords = (
        distinct_hits(hits, ["referrer"])
        .select(F.lower(search_keyword(F.col("referrer"))).alias("keyword"))
        .where(F.col("keyword").isNotNull())
    )
    return frequent_values(keywords, "keyword").select("keyword", "hits").orderBy(F.desc("hits"), F.asc("keyword")).limit(k)


def approx_distinct_visitors_by_domain(hits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ip values per referrer domain (HyperLogLog++)."""
    return (
        hits.select(referrer_domain(F.col("referrer")).alias("domain"), "ip")
        .groupBy("domain")
        .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("visitors"))
    )


def approx_revenue_quantiles_by_domain(hits: DataFrame, accuracy: int = QUANTILE_ACCURACY, **scan) -> DataFrame:
    """Approximate median and 90th percentile of own revenue per first-touch domain."""
    return (
        credited_purchases(hits, **scan)
        .where(F.col("own_revenue").isNotNull())
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.percentile_approx("own_revenue", 0.5, accuracy).cast("decimal(18,2)").alias("p50"),
            F.percentile_approx("own_revenue", 0.9, accuracy).cast("decimal(18,2)").alias("p90"),
        )
    )


def _visitor_hits(hits: DataFrame) -> DataFrame:
    return (
        distinct_hits(hits, ["ip", "event_list"])
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("event_list") == PURCHASE).alias("purchases"))
    )


def heavy_hitter_visitors(hits: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Visitors holding at least ``share`` of all distinct hits, with their estimated hit counts.

    Estimates are never too low, so none is missed; one that is up to half a thousandth of all
    hits short of the share may be listed too.
    """
    found = frequent_values(distinct_hits(hits, ["ip"]).select("ip"), "ip")
    return found.where(F.col("hits") >= F.col("total") * F.lit(share)).select("ip", "hits")


def hot_visitors(hits: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Visitor addresses with at least ``share`` of all hits, such as proxies."""
    per_visitor = _visitor_hits(hits)
    total = per_visitor.agg(F.sum("hits")).scalar()
    return (
        per_visitor.select("ip", "hits", "purchases", (F.col("hits") / total).alias("share"))
        .where(F.col("share") >= share)
    )


# ---------------------------------------------------------------------------------------
# Entry points over a folder of landed tables.


def approx_top_keywords_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_keywords(tables.hits(spark, folder))


def approx_distinct_visitors_by_domain_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_visitors_by_domain(tables.hits(spark, folder))


def approx_revenue_quantiles_by_domain_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_revenue_quantiles_by_domain(tables.hits(spark, folder))


def heavy_hitter_visitors_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_visitors(tables.hits(spark, folder))


def hot_visitors_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return hot_visitors(tables.hits(spark, folder))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the exact results (the approximate queries are checked against
# these within their error bounds in the tests).

APPROX_TOP_KEYWORDS_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + """
SELECT keyword, hits FROM (
  SELECT lower(keyword) AS keyword, count(*) AS hits
  FROM (SELECT DISTINCT hit_id, keyword FROM hit_values) WHERE keyword IS NOT NULL GROUP BY 1)
ORDER BY hits DESC, keyword LIMIT 20"""
)

EXACT_DISTINCT_VISITORS_BY_DOMAIN_SQL = (
    "WITH" + HIT_VALUES_CTE + "\nSELECT domain, CAST(count(DISTINCT ip) AS DOUBLE) AS visitors FROM hit_values GROUP BY domain"
)

HEAVY_HITTER_VISITORS_SQL = """
WITH d AS (SELECT DISTINCT hit_id, ip FROM hits)
SELECT ip, count(*) AS hits FROM d GROUP BY ip HAVING count(*) >= 0.01 * (SELECT count(*) FROM d)"""

HOT_VISITORS_SQL = """
WITH d AS (SELECT DISTINCT hit_id, ip, event_list FROM hits)
SELECT ip, count(*) AS hits, count(*) FILTER (WHERE event_list = 1) AS purchases,
       count(*) / (SELECT count(*) FROM d) AS share
FROM d GROUP BY ip HAVING count(*) / (SELECT count(*) FROM d) >= 0.01"""
