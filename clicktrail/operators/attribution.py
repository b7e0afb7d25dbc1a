"""Purchase attribution over per-visitor hit sequences.

A visitor is the ``ip`` column exactly as stored (NULL is one visitor), and its hits are
ordered by time with a tie-break.  Every value below is "up to and including this hit",
computed by ``running_values`` so that a very hot visitor is spread over many tasks.
Filters on purchases must come after these values are computed, never before: a
purchase's own referrer is usually the checkout page, while the credit belongs to an
earlier touch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.product import lenient_amount, own_revenue, revenue_text
from clicktrail.functions.strings import blank_to_null
from clicktrail.functions.url import referrer_domain, search_keyword
from clicktrail.operators.enrich import attribution_inputs
from clicktrail.operators.joins import broadcast_if_small
from clicktrail.operators.visitor_scan import (
    DEFAULT_ROWS_PER_CHUNK,
    FIRST,
    LAST,
    SUM,
    Running,
    running_values,
)
from clicktrail.schema import PURCHASE
from clicktrail.session import work_table

VISITOR = ("ip",)
# Equal rows that one step of ``number_rows`` makes out of their count.
NUMBERED_AT_ONCE = 4096


def landed_hit_order() -> list[Column]:
    """Order of a visitor's landed hits: time, then the feed's hit id."""
    return [F.col("hit_time_gmt"), F.col("hit_id")]


def file_hit_order() -> list[Column]:
    """Order of hits read from files (no id): time, non-purchases first, referrer, product."""
    return [
        F.col("hit_time_gmt"),
        F.coalesce(F.col("event_list") == PURCHASE, F.lit(False)),
        F.col("referrer"),
        F.col("product_list"),
    ]


def is_purchase(code: int = PURCHASE) -> Column:
    return F.col("event_list") == F.lit(code)


def scan_visitors(
    df: DataFrame,
    values: Sequence[Running],
    order: Sequence[Column] | None = None,
    visitor: Sequence[str] = VISITOR,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """``running_values`` over visitors, ordered by ``order`` (landed-hit order by default)."""
    return running_values(
        df,
        list(visitor),
        list(order) if order is not None else landed_hit_order(),
        values,
        rows_per_chunk=rows_per_chunk,
    )


def first_touch(inputs: DataFrame, **scan) -> DataFrame:
    """Add first_domain, first_keyword (first non-NULL each, independently) and latest_revenue
    (latest non-NULL revenue text, a forward fill, not a sum) to attribution inputs.

    The values are derived from the raw ``referrer`` and ``product_list`` inside the scan,
    so each branch of the scan evaluates them only for the rows it needs."""
    return scan_visitors(
        inputs,
        [
            Running("first_domain", FIRST, referrer_domain(F.col("referrer"))),
            Running("first_keyword", FIRST, search_keyword(F.col("referrer"))),
            Running("latest_revenue", LAST, blank_to_null(revenue_text(F.col("product_list")))),
        ],
        **scan,
    )


def attributed_purchases(
    hits: DataFrame, purchase_code: int = PURCHASE, visitor: Sequence[str] = VISITOR, **scan
) -> DataFrame:
    """One row per purchase hit (copies included) with first-touch domain and keyword and the
    carried revenue text.  A purchase with a blank amount inherits the visitor's previous
    amount, so summing ``revenue`` can count an amount twice.

    ``visitor`` names the columns that identify a visitor (the address by default; adding
    the user agent separates people behind one proxy address)."""
    extra = tuple(c for c in visitor if c != "ip")
    scanned = first_touch(attribution_inputs(hits, keep=("hit_id", *extra)), visitor=visitor, **scan)
    return scanned.where(is_purchase(purchase_code)).select(
        "hit_id",
        "ip",
        "hit_time_gmt",
        "product_list",
        F.col("first_domain").alias("search_engine_domain"),
        F.col("first_keyword").alias("search_keyword"),
        F.col("latest_revenue").alias("revenue_text"),
        lenient_amount(F.col("latest_revenue")).alias("revenue"),
    )


def last_touch_purchases(hits: DataFrame, **scan) -> DataFrame:
    """Per purchase: domain and keyword of the latest hit up to it that carries a keyword."""
    inputs = attribution_inputs(hits)
    touch = F.when(F.col("keyword").isNotNull(), F.struct(F.col("domain").alias("d"), F.col("keyword").alias("k")))
    scanned = scan_visitors(
        inputs,
        [Running("touch", LAST, touch), Running("latest_revenue", LAST, F.col("revenue_text"))],
        **scan,
    )
    return scanned.where(is_purchase()).select(
        "hit_id",
        F.col("touch.d").alias("search_engine_domain"),
        F.col("touch.k").alias("search_keyword"),
        lenient_amount(F.col("latest_revenue")).alias("revenue"),
        own_revenue(F.col("product_list")).alias("own_revenue"),
    )


def external_touch_purchases(hits: DataFrame, own_hosts: DataFrame, **scan) -> DataFrame:
    """Per purchase: the earliest touch whose keyword is set and whose host is not the shop's
    own (compared case-insensitively).  ``own_hosts`` is a small dimension table; it is
    broadcast only after its size is checked."""
    inputs = attribution_inputs(hits)
    hosts = broadcast_if_small(own_hosts.select(F.lower(F.col("host")).alias("_own_host")).distinct())
    marked = inputs.join(hosts, F.lower(F.col("domain")) == F.col("_own_host"), "left").select(
        *inputs.columns,
        F.when(
            F.col("keyword").isNotNull() & F.col("domain").isNotNull() & F.col("_own_host").isNull(),
            F.struct(F.col("domain").alias("d"), F.col("keyword").alias("k")),
        ).alias("external_touch"),
    )
    touch = F.col("external_touch")
    scanned = scan_visitors(
        marked,
        [Running("touch", FIRST, touch), Running("latest_revenue", LAST, F.col("revenue_text"))],
        **scan,
    )
    return scanned.where(is_purchase()).select(
        "hit_id",
        F.col("touch.d").alias("search_engine_domain"),
        F.col("touch.k").alias("search_keyword"),
        lenient_amount(F.col("latest_revenue")).alias("revenue"),
    )


def report_order(revenue: str = "revenue") -> list[Column]:
    """Report order: revenue descending with NULLs last, then domain and keyword ascending."""
    return [
        F.col(revenue).desc_nulls_last(),
        F.col("search_engine_domain").asc_nulls_first(),
        F.col("search_keyword").asc_nulls_first(),
    ]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position", **scan) -> DataFrame:
    """Number rows 1, 2, ... in an order without gathering them, or equal ones, in one task.

    ``order`` is ascending with NULLs first.  Equal rows are counted first, and the counts,
    stored in the work folder, are summed up along the order; so a value that most rows
    share is one row there.  Each count then becomes rows again, in pieces dealt to all tasks.
    """
    counts = work_table(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows")), "row_counts")
    summed = running_values(
        counts.withColumn("_all", F.lit(0)), ["_all"], list(order), [Running("_through", SUM, F.col("_rows"))], **scan
    )
    first, last = F.col("_through") - F.col("_rows") + 1, F.col("_through")
    pieces = summed.select(*df.columns, last.alias("_last"), F.explode(F.sequence(first, last, F.lit(NUMBERED_AT_ONCE))).alias("_first"))
    dealt = pieces.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_first")
    end = F.least(F.col("_last"), F.col("_first") + (NUMBERED_AT_ONCE - 1))
    return dealt.select(*df.columns, F.explode(F.sequence("_first", end)).alias(name))
