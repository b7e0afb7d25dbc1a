"""Builders of small hit tables for tests."""

from __future__ import annotations

from pyspark.sql import functions as F


def hit_rows(spark, rows):
    """Build a hits DataFrame from tuples (hit_id, time, ip, event, product_list, referrer)."""
    df = spark.createDataFrame(
        rows,
        "hit_id bigint, hit_time_gmt bigint, ip string, event_list int, product_list string, referrer string",
    )
    return df.select(
        "hit_id",
        "hit_time_gmt",
        F.lit(None).cast("timestamp_ntz").alias("date_time"),
        F.lit("Agent/1.0").alias("user_agent"),
        "ip",
        "event_list",
        F.lit("City").alias("geo_city"),
        F.lit("RG").alias("geo_region"),
        F.lit("CC").alias("geo_country"),
        F.lit("page").alias("pagename"),
        F.lit("https://shop.example/").alias("page_url"),
        "product_list",
        "referrer",
    )
