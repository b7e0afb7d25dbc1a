"""Abandoned carts of a few made-up visitors."""

from __future__ import annotations

from builders import hit_rows

from clicktrail.plans.carts import abandoned_carts

CART, BUY = 12, 1


def test_carts_are_left_until_their_product_is_bought(spark):
    rows = [
        # "a" buys the lamp at 10 each, then puts it in the cart again.
        (1, 10, "a", None, None, "http://s.example/?q=lamp"),
        (2, 20, "a", CART, "home;lamp;;;", None),
        (3, 30, "a", BUY, "home;lamp;2;20;", None),
        (4, 40, "a", CART, "home;lamp;;;", None),
        (4, 40, "a", CART, "home;lamp;;;", None),
        # A visitor without an address looks at a rug, then fills the cart without naming it.
        (5, 15, None, None, ";rug;;;", None),
        (6, 50, None, CART, None, None),
        # "b" buys what was in the cart; the amount is no price, as it names no items.
        (7, 60, "b", CART, ";rug;;;", None),
        (8, 60, "b", BUY, ";rug;;5;", None),
        # "c" has met no product, and the same name in another category is another product.
        (9, 70, "c", CART, None, None),
        (10, 80, "c", CART, "garden;lamp;;;", None),
    ]
    want = {
        (4, "a", "home", "lamp", "s.example", "lamp", 10.0),
        (6, None, None, "rug", None, None, None),
        (10, "c", "garden", "lamp", None, None, None),
    }
    for scan in ({}, {"rows_per_chunk": 2}):
        found = abandoned_carts(hit_rows(spark, rows), **scan).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert abandoned_carts(hit_rows(spark, rows).limit(0)).count() == 0
