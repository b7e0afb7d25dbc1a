"""Hand-written visitor journeys through the attribution rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from builders import hit_rows
from pyspark.sql import functions as F

from clicktrail.plans import report

G = "http://www.google.example/search?q=Ipod"
B = "http://www.bing.example/search?q=Zune"
SHOP = "https://shop.example/cart/"


def _report(spark, rows, **scan):
    return [tuple(r) for r in report.search_revenue_report(hit_rows(spark, rows), **scan).collect()]


@pytest.mark.parametrize("chunk", [1_000_000, 1])
def test_journeys(spark, chunk):
    scan = {"rows_per_chunk": chunk}
    # Search, no purchase: no row.
    assert _report(spark, [(1, 10, "v", None, None, G)], **scan) == []
    # Search A, search B, purchase 10: credited to A.
    rows = [(1, 10, "v", None, None, G), (2, 20, "v", None, None, B), (3, 30, "v", 1, "c;n;1;10;", SHOP)]
    assert _report(spark, rows, **scan) == [("www.google.example", "Ipod", Decimal("10.00"))]
    # Search A, purchase 10, search B, purchase 20: both to A.
    rows = [(1, 10, "v", None, None, G), (2, 20, "v", 1, "c;n;1;10;", SHOP), (3, 30, "v", None, None, B),
            (4, 40, "v", 1, "c;n;1;20;", SHOP)]
    assert _report(spark, rows, **scan) == [("www.google.example", "Ipod", Decimal("20.00")),
                                            ("www.google.example", "Ipod", Decimal("10.00"))]
    # Shop referrer, then search A: the shop's domain with A's keyword.
    rows = [(1, 10, "v", None, None, SHOP), (2, 20, "v", None, None, G), (3, 30, "v", 1, "c;n;1;10;", None)]
    assert _report(spark, rows, **scan) == [("shop.example", "Ipod", Decimal("10.00"))]
    # Purchase with no referrer, then search: NULL domain and keyword.
    rows = [(1, 10, "v", 1, "c;n;1;10;", None), (2, 20, "v", None, None, G)]
    assert _report(spark, rows, **scan) == [(None, None, Decimal("10.00"))]
    # Purchase 10, then a purchase with blank revenue: both 10.00 (carried).
    rows = [(1, 10, "v", 1, "c;n;1;10;", None), (2, 20, "v", 1, "c;n;1;;", None)]
    assert _report(spark, rows, **scan) == [(None, None, Decimal("10.00"))] * 2
    # Purchase 10, then revenue n/a: 10.00 and NULL.
    rows = [(1, 10, "v", 1, "c;n;1;10;", None), (2, 20, "v", 1, "c;n;1;n/a;", None)]
    assert _report(spark, rows, **scan) == [(None, None, Decimal("10.00")), (None, None, None)]
    # 90, 290, 1000: numeric order.
    rows = [(i, i, f"v{i}", 1, f"c;n;1;{a};", None) for i, a in enumerate(["90", "290", "1000"])]
    assert [r[2] for r in _report(spark, rows, **scan)] == [Decimal("1000.00"), Decimal("290.00"), Decimal("90.00")]
    # Same-second purchases: each keeps its own amount.
    rows = [(1, 10, "v", 1, "c;n;1;10;", None), (2, 10, "v", 1, "c;n;1;20;", None)]
    assert sorted(r[2] for r in _report(spark, rows, **scan)) == [Decimal("10.00"), Decimal("20.00")]
    # NULL ip is one visitor.
    rows = [(1, 10, None, None, None, G), (2, 20, None, 1, "c;n;1;5;", None)]
    assert _report(spark, rows, **scan) == [("www.google.example", "Ipod", Decimal("5.00"))]


def test_text_mode_orders_as_text(spark):
    rows = [(i, i, f"v{i}", 1, f"c;n;1;{a};", None) for i, a in enumerate(["90", "290", "1000"])]
    got = report.search_revenue_report_text(hit_rows(spark, rows)).collect()
    assert [r.revenue for r in got] == ["90", "290", "1000"]


def test_empty_hits_give_empty_report(spark):
    empty = hit_rows(spark, [(1, 1, "v", 2, None, None)]).where(F.lit(False))
    out = report.search_revenue_report(empty)
    assert out.columns == ["search_engine_domain", "search_keyword", "revenue"] and out.count() == 0


def test_report_is_the_same_under_repartitioning(spark, small_folder):
    from clicktrail.sources import tables

    hits = tables.hits(spark, small_folder)
    base = report.report_columns(hits).collect()
    shuffled = report.report_columns(hits.repartition(7, "hit_time_gmt")).collect()
    assert sorted(base) == sorted(shuffled)


def test_visitor_key_can_be_widened(spark):
    from clicktrail.operators.attribution import attributed_purchases

    rows = [(1, 10, "proxy", None, None, G), (2, 20, "proxy", 1, "c;n;1;10;", SHOP)]
    hits = hit_rows(spark, rows).withColumn(
        "user_agent", F.when(F.col("hit_id") == 1, F.lit("Agent/A")).otherwise(F.lit("Agent/B"))
    )
    by_ip = attributed_purchases(hits).first()
    by_ip_and_agent = attributed_purchases(hits, visitor=("ip", "user_agent")).first()
    assert by_ip.search_keyword == "Ipod" and by_ip_and_agent.search_keyword is None


@pytest.mark.parametrize("query", ["report_columns", "order_by_revenue", "last_touch_revenue_report"])
def test_forced_chunking_changes_nothing_on_real_hits(spark, odd_folder, query):
    from clicktrail.sources import tables

    hits = tables.hits(spark, odd_folder)
    build = getattr(report, query)
    plain = build(hits).collect()
    chunked = build(hits, rows_per_chunk=25).collect()
    assert sorted(plain, key=str) == sorted(chunked, key=str)
