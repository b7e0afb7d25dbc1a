"""Per-hit enrichment: product slots, referrer domain, search keyword, blanks as NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.product import PRODUCT_SLOTS, product_slots, revenue_text
from clicktrail.functions.strings import blank_to_null, blanks_to_null
from clicktrail.functions.url import referrer_domain, search_keyword


def product_fields(hits: DataFrame) -> DataFrame:
    """Split product_list into its six named slots (slots past the end are NULL)."""
    slots = product_slots(F.col("product_list"))
    return hits.select("hit_id", *[F.get(slots, i).alias(name) for i, name in enumerate(PRODUCT_SLOTS)])


def with_referrer_domain(hits: DataFrame) -> DataFrame:
    """hit_id, referrer and its host as search_engine_domain."""
    return hits.select("hit_id", "referrer", referrer_domain(F.col("referrer")).alias("search_engine_domain"))


def with_search_keyword(hits: DataFrame) -> DataFrame:
    """hit_id, referrer and the decoded q (else p) parameter as search_keyword."""
    return hits.select("hit_id", "referrer", search_keyword(F.col("referrer")).alias("search_keyword"))


def enriched_hits(hits: DataFrame) -> DataFrame:
    """Visitor, time, event, the six product slots, domain and keyword, with '' as NULL."""
    slots = product_slots(F.col("product_list"))
    wide = hits.select(
        "hit_id",
        "ip",
        "hit_time_gmt",
        "event_list",
        *[F.get(slots, i).alias(name) for i, name in enumerate(PRODUCT_SLOTS)],
        referrer_domain(F.col("referrer")).alias("search_engine_domain"),
        search_keyword(F.col("referrer")).alias("search_keyword"),
    )
    return blanks_to_null(wide)


def attribution_inputs(hits: DataFrame, keep: tuple[str, ...] = ("hit_id",)) -> DataFrame:
    """The narrow per-hit inputs of attribution: visitor, order keys, event and the three values.

    ``keep`` names id columns carried along (landed hits have ``hit_id``; file lines do not).
    """
    return hits.select(
        *keep,
        "ip",
        "hit_time_gmt",
        "event_list",
        "product_list",
        "referrer",
        referrer_domain(F.col("referrer")).alias("domain"),
        search_keyword(F.col("referrer")).alias("keyword"),
        blank_to_null(revenue_text(F.col("product_list"))).alias("revenue_text"),
    )


__all__ = [
    "product_fields",
    "with_referrer_domain",
    "with_search_keyword",
    "enriched_hits",
    "attribution_inputs",
    "blanks_to_null",
]
