"""Hit-level views and checks over landed hits: enrichment, copies, purchases, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.product import (
    TWO_DECIMALS,
    item_count,
    own_revenue,
    product_slot,
    REVENUE_SLOT,
)
from clicktrail.functions.strings import blanks_to_null
from clicktrail.functions.timeparts import seconds_between, utc_day, utc_wall_time
from clicktrail.functions.url import raw_keyword, search_keyword
from clicktrail.operators import enrich
from clicktrail.operators.dedup import distinct_hits, duplicate_hits
from clicktrail.plans.duckdb_sql import HIT_VALUES_CTE, ITEMS_SQL, OWN_REVENUE_SQL
from clicktrail.schema import HIT_COLUMNS, PURCHASE
from clicktrail.session import fresh_output_dir
from clicktrail.sources import tables


def purchase_hits(hits: DataFrame, purchase_code: int = PURCHASE) -> DataFrame:
    """Rows whose event_list is the purchase code, all columns unchanged.  Inside attribution
    this filter must run after the per-visitor values, never before."""
    return hits.where(F.col("event_list") == purchase_code)


def purchase_revenue_amounts(hits: DataFrame) -> DataFrame:
    """Each distinct purchase with its own revenue and item count (nothing carried)."""
    return distinct_hits(purchase_hits(hits), ["ip", "hit_time_gmt", "product_list"]).select(
        "hit_id",
        "ip",
        "hit_time_gmt",
        item_count(F.col("product_list")).alias("items"),
        own_revenue(F.col("product_list")).alias("own_revenue"),
    )


def revenue_value_issues(hits: DataFrame) -> DataFrame:
    """Distinct purchases whose revenue slot is blank, non-numeric, negative or padded."""
    raw = product_slot(F.col("product_list"), REVENUE_SLOT)
    trimmed = F.trim(raw)
    issue = (
        F.when(raw.isNull() | (raw == ""), "blank")
        .when(~trimmed.rlike(TWO_DECIMALS), "not_numeric")
        .when(trimmed.try_cast("decimal(38,2)") < 0, "negative")
        .when(raw != trimmed, "padded")
    )
    return (
        distinct_hits(purchase_hits(hits), ["product_list"])
        .select("hit_id", raw.alias("raw"), issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def keyword_decode_issues(hits: DataFrame) -> DataFrame:
    """Distinct hits whose keyword did not decode cleanly: invalid UTF-8, a stray "%" or raw
    non-ASCII text."""
    raw = raw_keyword(F.col("referrer"))
    keyword = search_keyword(F.col("referrer"))
    issue = (
        F.when(F.instr(keyword, "�") > 0, "invalid_utf8")
        .when(raw.rlike(r"%(?![0-9A-Fa-f]{2})"), "stray_percent")
        .when(raw.rlike(r"[^\x00-\x7F]"), "raw_non_ascii")
    )
    return (
        distinct_hits(hits, ["referrer"])
        .select("hit_id", raw.alias("raw"), keyword.alias("keyword"), issue.alias("issue"))
        .where(F.col("keyword").isNotNull() & F.col("issue").isNotNull())
    )


def date_time_mismatch(hits: DataFrame) -> DataFrame:
    """Distinct hits whose date_time is missing or differs from the UTC time of hit_time_gmt."""
    utc = utc_wall_time(F.col("hit_time_gmt"))
    return (
        distinct_hits(hits, ["hit_time_gmt", "date_time"])
        .select("hit_id", "hit_time_gmt", "date_time", seconds_between(utc, F.col("date_time")).alias("diff_seconds"))
        .where(F.col("date_time").isNull() | (F.col("diff_seconds") != 0))
    )


def event_code_counts(hits: DataFrame) -> DataFrame:
    """Hits and visitors per UTC day and event code (NULL code and NULL ip each one value)."""
    return (
        distinct_hits(hits, ["hit_time_gmt", "event_list", "ip"])
        .groupBy(utc_day(F.col("hit_time_gmt")).alias("day"), "event_list")
        .agg(F.count(F.lit(1)).alias("hits"), _visitors())
    )


def _visitors(name: str = "visitors"):
    """Distinct ip values, NULL counted as one value."""
    return (F.count_distinct("ip") + F.max(F.col("ip").isNull().cast("int"))).alias(name)


def enriched_hits(hits: DataFrame) -> DataFrame:
    return enrich.enriched_hits(hits)


def write_enriched_hits(hits: DataFrame, path: str) -> DataFrame:
    """Write the enriched hits as a Parquet table at ``path`` and return it read back."""
    enrich.enriched_hits(hits).write.mode("errorifexists").parquet(path)
    return hits.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------------------
# Entry points over a folder of landed tables.


def product_fields_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.product_fields(tables.hits(spark, folder))


def referrer_domain_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.with_referrer_domain(tables.hits(spark, folder))


def search_keyword_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.with_search_keyword(tables.hits(spark, folder))


def blanks_to_null_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return blanks_to_null(tables.hits(spark, folder).select(*HIT_COLUMNS))


def enriched_hits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build the enriched hit table and write it under a new folder in the work folder."""
    return write_enriched_hits(tables.hits(spark, folder), fresh_output_dir(spark, "enriched_hits"))


def purchase_hits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_hits(tables.hits(spark, folder)).select(*HIT_COLUMNS)


def purchase_revenue_amounts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_revenue_amounts(tables.hits(spark, folder))


def revenue_value_issues_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_value_issues(tables.hits(spark, folder))


def keyword_decode_issues_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_decode_issues(tables.hits(spark, folder))


def date_time_mismatch_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return date_time_mismatch(tables.hits(spark, folder))


def event_code_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return event_code_counts(tables.hits(spark, folder))


def hits_dedup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_hits(tables.hits(spark, folder)).select(*HIT_COLUMNS)


def duplicate_hits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_hits(tables.hits(spark, folder))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results.

_SLOT = "string_split(product_list, ';')"

PRODUCT_FIELDS_SQL = f"""
SELECT hit_id, {_SLOT}[1] AS pl_category, {_SLOT}[2] AS pl_product_name,
       {_SLOT}[3] AS pl_number_of_items, {_SLOT}[4] AS pl_total_revenue,
       {_SLOT}[5] AS pl_custom_event, {_SLOT}[6] AS pl_merchandising_evar
FROM hits"""

REFERRER_DOMAIN_SQL = "WITH" + HIT_VALUES_CTE + "\nSELECT hit_id, referrer, domain AS search_engine_domain FROM hit_values"

SEARCH_KEYWORD_SQL = "WITH" + HIT_VALUES_CTE + "\nSELECT hit_id, referrer, keyword AS search_keyword FROM hit_values"

BLANKS_TO_NULL_SQL = """
SELECT hit_id, hit_time_gmt, date_time, nullif(user_agent, '') AS user_agent, nullif(ip, '') AS ip, event_list,
       nullif(geo_city, '') AS geo_city, nullif(geo_region, '') AS geo_region, nullif(geo_country, '') AS geo_country,
       nullif(pagename, '') AS pagename, nullif(page_url, '') AS page_url,
       nullif(product_list, '') AS product_list, nullif(referrer, '') AS referrer
FROM hits"""

ENRICHED_HITS_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + f"""
SELECT hit_id, nullif(ip, '') AS ip, hit_time_gmt, event_list,
       nullif({_SLOT}[1], '') AS pl_category, nullif({_SLOT}[2], '') AS pl_product_name,
       nullif({_SLOT}[3], '') AS pl_number_of_items, nullif({_SLOT}[4], '') AS pl_total_revenue,
       nullif({_SLOT}[5], '') AS pl_custom_event, nullif({_SLOT}[6], '') AS pl_merchandising_evar,
       domain AS search_engine_domain, keyword AS search_keyword
FROM hit_values"""
)

PURCHASE_HITS_SQL = "SELECT * FROM hits WHERE event_list = 1"

PURCHASE_REVENUE_AMOUNTS_SQL = f"""
SELECT DISTINCT hit_id, ip, hit_time_gmt, {ITEMS_SQL} AS items, {OWN_REVENUE_SQL} AS own_revenue
FROM hits WHERE event_list = 1"""

REVENUE_VALUE_ISSUES_SQL = f"""
SELECT hit_id, raw, issue FROM (
  SELECT DISTINCT hit_id, {_SLOT}[4] AS raw,
    CASE WHEN {_SLOT}[4] IS NULL OR {_SLOT}[4] = '' THEN 'blank'
         WHEN NOT regexp_full_match(trim({_SLOT}[4]), '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN 'not_numeric'
         WHEN CAST(trim({_SLOT}[4]) AS DECIMAL(38,2)) < 0 THEN 'negative'
         WHEN {_SLOT}[4] <> trim({_SLOT}[4]) THEN 'padded' END AS issue
  FROM hits WHERE event_list = 1)
WHERE issue IS NOT NULL"""

KEYWORD_DECODE_ISSUES_SQL = (
    "WITH"
    + HIT_VALUES_CTE
    + """
SELECT DISTINCT hit_id, raw_keyword AS raw, keyword,
  CASE WHEN contains(keyword, chr(65533)) THEN 'invalid_utf8'
       WHEN regexp_matches(regexp_replace(raw_keyword, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN 'stray_percent'
       WHEN regexp_matches(raw_keyword, '[^\\x00-\\x7F]') THEN 'raw_non_ascii' END AS issue
FROM hit_values
WHERE keyword IS NOT NULL AND (contains(keyword, chr(65533))
   OR regexp_matches(regexp_replace(raw_keyword, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
   OR regexp_matches(raw_keyword, '[^\\x00-\\x7F]'))"""
)

DATE_TIME_MISMATCH_SQL = """
SELECT DISTINCT hit_id, hit_time_gmt, date_time,
       CAST(date_diff('second', make_timestamp(hit_time_gmt * 1000000), date_time) AS BIGINT) AS diff_seconds
FROM hits
WHERE date_time IS NULL OR date_time <> make_timestamp(hit_time_gmt * 1000000)"""

EVENT_CODE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT hit_id, hit_time_gmt, event_list, ip FROM hits)
SELECT CAST(make_timestamp(hit_time_gmt * 1000000) AS DATE) AS day, event_list,
       count(*) AS hits, count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS visitors
FROM d GROUP BY 1, 2"""

HITS_DEDUP_SQL = "SELECT DISTINCT * FROM hits"

DUPLICATE_HITS_SQL = """
SELECT hit_id, count(*) AS copies, any_value(ip) AS ip, any_value(hit_time_gmt) AS hit_time_gmt
FROM hits GROUP BY hit_id HAVING count(*) > 1"""
