"""Column names and types of hits and of delivered hit files."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The twelve columns of a delivered hit file, in file order.
HIT_FILE_FIELDS = (
    ("hit_time_gmt", LongType()),
    ("date_time", TimestampNTZType()),
    ("user_agent", StringType()),
    ("ip", StringType()),
    ("event_list", IntegerType()),
    ("geo_city", StringType()),
    ("geo_region", StringType()),
    ("geo_country", StringType()),
    ("pagename", StringType()),
    ("page_url", StringType()),
    ("product_list", StringType()),
    ("referrer", StringType()),
)
HIT_FILE_COLUMNS = tuple(name for name, _ in HIT_FILE_FIELDS)
HIT_FILE_SCHEMA = StructType([StructField(n, t, True) for n, t in HIT_FILE_FIELDS])

# Landed hits carry the feed's own id in front of the file columns.
HIT_COLUMNS = ("hit_id",) + HIT_FILE_COLUMNS

CORRUPT_COLUMN = "_corrupt_record"
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

PURCHASE = 1
PRODUCT_VIEW = 2
CHECKOUT = 11
CART = 12
