"""Carts that visitors left behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.product import item_count, own_revenue, product_slot
from clicktrail.functions.strings import blank_to_null
from clicktrail.functions.url import referrer_domain, search_keyword
from clicktrail.operators.attribution import is_purchase, landed_hit_order, scan_visitors
from clicktrail.operators.dedup import distinct_hits
from clicktrail.operators.visitor_scan import FIRST, LAST, Running, running_values
from clicktrail.plans.duckdb_sql import ITEMS_SQL, OWN_REVENUE_SQL, VISITOR_WINDOW, hit_values_cte
from clicktrail.schema import CART, PURCHASE
from clicktrail.session import work_table
from clicktrail.sources import tables


def _product() -> Column:
    """A hit's product: category and name, or NULL without a name."""
    name = blank_to_null(product_slot(F.col("product_list"), 1))
    category = blank_to_null(product_slot(F.col("product_list"), 0))
    return F.when(name.isNotNull(), F.struct(category.alias("category"), name.alias("product_name")))


def purchase_prices(purchases: DataFrame) -> DataFrame:
    """What one item of a product cost in each purchase that states a positive amount and count."""
    paid, items = own_revenue(F.col("product_list")), item_count(F.col("product_list"))
    return purchases.where((paid > 0) & (items > 0)).select(
        "hit_id", "hit_time_gmt", _product().alias("product"), (paid.cast("double") / items).alias("paid")
    ).where("product is not null")


def abandoned_carts(hits: DataFrame, **scan) -> DataFrame:
    """Products that a visitor put in the cart and did not buy afterwards, one row per visitor
    and product, for win-back campaigns.

    The row is the latest such cart, with the first domain and keyword that brought the visitor
    and the price that any visitor last paid for the product before.  A cart that names no
    product is for the one that the visitor met last.

    Carts and purchases of a visitor's product meet in one aggregate.  The price is a running
    value over the product's purchases and open carts, so a bestseller is spread over tasks too.
    """
    seen = distinct_hits(hits, ["ip", "hit_time_gmt", "event_list", "product_list", "referrer"])
    scanned = scan_visitors(
        seen,
        [
            Running("first_domain", FIRST, referrer_domain(F.col("referrer"))),
            Running("first_keyword", FIRST, search_keyword(F.col("referrer"))),
            Running("met", LAST, _product()),
        ],
        **scan,
    )
    in_cart = F.col("event_list") == CART
    place = [F.col("hit_time_gmt"), F.col("hit_id")]
    latest = (
        scanned.where(in_cart | is_purchase())
        .withColumn("product", F.when(in_cart, F.col("met")).otherwise(_product()))
        .where("product is not null")
        .groupBy("ip", "product")
        .agg(
            F.max(F.when(in_cart, F.struct(*place, "first_domain", "first_keyword"))).alias("cart"),
            F.max(F.when(is_purchase(), F.struct(*place))).alias("bought"),
        )
    )
    bought_later = F.col("bought") > F.struct("cart.hit_time_gmt", "cart.hit_id")
    left = latest.where(F.col("cart").isNotNull() & ~F.coalesce(bought_later, F.lit(False))).select(
        "cart.hit_id", "cart.hit_time_gmt", "product", "ip", "cart.first_domain", "cart.first_keyword", F.lit(True).alias("left")
    )
    priced = work_table(left.unionByName(purchase_prices(seen.where(is_purchase())), allowMissingColumns=True), "carts")
    priced = running_values(priced, ["product"], landed_hit_order(), [Running("price", LAST, F.col("paid"))], **scan)
    return priced.where("left").select(
        "hit_id",
        "ip",
        "product.category",
        "product.product_name",
        F.col("first_domain").alias("search_engine_domain"),
        F.col("first_keyword").alias("search_keyword"),
        "price",
    )


def abandoned_carts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return abandoned_carts(tables.hits(spark, folder))


ABANDONED_CARTS_SQL = f"""
WITH seen AS (SELECT DISTINCT hit_id, ip, hit_time_gmt, event_list, product_list, referrer FROM hits),
{hit_values_cte('seen')},
named AS (
  SELECT *, CASE WHEN string_split(product_list, ';')[2] <> '' THEN
    {{'category': nullif(string_split(product_list, ';')[1], ''), 'name': string_split(product_list, ';')[2]}} END AS product
  FROM hit_values),
scanned AS (
  SELECT hit_id, ip, hit_time_gmt, event_list, product, {OWN_REVENUE_SQL} AS paid, {ITEMS_SQL} AS items,
    first_value(domain IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS first_domain,
    first_value(keyword IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS first_keyword,
    last_value(product IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS met
  FROM named),
carts AS (
  SELECT * FROM scanned WHERE event_list = {CART} AND met IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ip, met ORDER BY hit_time_gmt DESC, hit_id DESC) = 1),
purchases AS (SELECT * FROM scanned WHERE event_list = {PURCHASE} AND product IS NOT NULL)
SELECT c.hit_id, c.ip, c.met.category AS category, c.met.name AS product_name,
  c.first_domain AS search_engine_domain, c.first_keyword AS search_keyword,
  CAST(p.paid AS DOUBLE) / p.items AS price
FROM carts c LEFT JOIN purchases p
  ON p.product IS NOT DISTINCT FROM c.met AND p.paid > 0 AND p.items > 0
  AND (p.hit_time_gmt < c.hit_time_gmt OR p.hit_time_gmt = c.hit_time_gmt AND p.hit_id < c.hit_id)
WHERE NOT EXISTS (
  SELECT 1 FROM purchases b WHERE b.ip IS NOT DISTINCT FROM c.ip AND b.product IS NOT DISTINCT FROM c.met
  AND (b.hit_time_gmt > c.hit_time_gmt OR b.hit_time_gmt = c.hit_time_gmt AND b.hit_id > c.hit_id))
QUALIFY row_number() OVER (PARTITION BY c.hit_id ORDER BY p.hit_time_gmt DESC NULLS LAST, p.hit_id DESC) = 1"""
