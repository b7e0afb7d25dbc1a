"""Visits of a few made-up visitors, with what they bring per landing page."""

from __future__ import annotations

import pytest
from builders import hit_rows

from clicktrail.plans import visits

BUY = 1
SEARCH, OTHER = "http://s.example/?q=Lamp", "http://s.example/?q=rug"


@pytest.fixture
def own_hosts(spark):
    return spark.createDataFrame([("shop.example",)], "host string")


def test_landing_pages_split_visits_after_the_gap_only(spark, own_hosts):
    rows = [
        # 1,800 seconds between hits are one visit, 1,801 are two; times may lie before 1970.
        (1, -2000, "a", None, None, SEARCH),
        (2, -200, "a", BUY, "home;lamp;1;10;", None),
        (3, 1600, "a", BUY, "home;lamp;1;5;", OTHER),
        (4, 3401, "a", None, None, OTHER),
        (4, 3401, "a", None, None, OTHER),
        # Hits without a time are visits of their own, also those without an address.
        (5, None, "a", None, None, OTHER),
        (6, None, "a", None, None, OTHER),
        (7, None, None, BUY, "home;rug;1;7;", OTHER),
        (8, 10, None, None, None, "http://Shop.example/?q=rug"),
        (9, 20, None, None, None, OTHER),
    ]
    want = {("lamp", "page", 1, 0, 1, "15.00"), ("rug", "page", 4, 4, 1, "7.00")}
    for scan in ({}, {"rows_per_chunk": 2}):
        found = visits.landing_page_performance(hit_rows(spark, rows), own_hosts, **scan).collect()
        assert {(*r[:-1], str(r.revenue)) for r in found} == want


def test_landing_pages_order_few_rows_of_a_busy_visitor(spark, own_hosts, monkeypatch):
    ordered, number = [], visits.numbered_visits

    def counted(inputs, *args, **kwargs):
        ordered.append(inputs.count())
        return number(inputs, *args, **kwargs)

    monkeypatch.setattr(visits, "numbered_visits", counted)
    rows = [(n, n, "proxy", None, None, SEARCH) for n in range(3000)]
    found = visits.landing_page_performance(hit_rows(spark, rows), own_hosts).collect()
    assert [tuple(r)[:5] for r in found] == [("lamp", "page", 1, 0, 0)]
    assert ordered == [2]
