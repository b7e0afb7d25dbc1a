"""Referrer domain, keyword decoding and product slots on hand-written and real referrers."""

from __future__ import annotations

import urllib.parse

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.product import PRODUCT_SLOTS, lenient_amount, own_revenue, product_slot
from clicktrail.functions.strings import normal_keyword
from clicktrail.functions.url import raw_keyword, referrer_domain, search_keyword
from clicktrail.sources import tables

DOMAIN_CASES = [
    ("http://a.example/search?q=red+hat", "a.example"),
    ("a.example/search?q=x", "a.example"),
    ("http://a.example", "a.example"),
    ("https://a.example/?q=x", "a.example"),
    ("http://a.example/s?p=y&q=x", "a.example"),
    ("http://a.example:8080/s?q=x", "a.example"),
    ("https://user:pw@A.Example/x", "A.Example"),
    ("ftp://files.example/x", "files.example"),
    ("", None),
    ("/?q=x", None),
    (None, None),
]

KEYWORD_CASES = [
    ("http://e.example/s?q=red+hat", "red hat"),
    ("http://e.example/s?p=y&q=x", "x"),
    ("http://e.example/s?q=&p=y", "y"),
    ("http://e.example/s?q=&q=b", "b"),
    ("http://e.example/s?aq=f&oq=z", None),
    ("http://e.example/s#x?q=z", None),
    ("http://e.example/s?q=z#frag", "z"),
    ("http://e.example/s?q=caf%C3%A9", "café"),
    ("http://e.example/s?q=c%2B%2B", "c++"),
    ("http://e.example/s?q=100%", "100%"),
    ("http://e.example/s?q=a b", "a b"),
    ("http://e.example/s?q=%FF", "�"),
    ("http://e.example/s?q=%cafe", "�fe"),
    ("http://e.example/s?q=a;b", "a;b"),
    ("http://e.example/s?Q=upper", None),
    ("http://e.example/s?q==x", "=x"),
    ("e.example/?p=2", "2"),
    (None, None),
]


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "referrer string")


def test_domain_cases(spark):
    df = _one_column(spark, [c for c, _ in DOMAIN_CASES])
    got = [r[0] for r in df.select(referrer_domain(F.col("referrer"))).collect()]
    assert got == [want for _, want in DOMAIN_CASES]


def test_keyword_cases(spark):
    df = _one_column(spark, [c for c, _ in KEYWORD_CASES])
    got = [r[0] for r in df.select(search_keyword(F.col("referrer"))).collect()]
    assert got == [want for _, want in KEYWORD_CASES]


def _python_keyword(referrer):
    """Brute-force keyword: split the query on "&" only and decode with urllib."""
    if referrer is None:
        return None
    head, sep, rest = referrer.partition("?")
    if not sep or "#" in head:
        return None
    query = rest.split("#", 1)[0]
    for key in ("q", "p"):
        for part in query.split("&"):
            k, eq, v = part.partition("=")
            if eq and k == key and v:
                return urllib.parse.unquote_plus(v, errors="replace")
    return None


def test_keyword_agrees_with_urllib_on_real_referrers(spark, odd_folder):
    hits = tables.hits(spark, odd_folder)
    rows = hits.select("referrer", search_keyword(F.col("referrer")).alias("k")).distinct().collect()
    mismatches = [(r.referrer, r.k, _python_keyword(r.referrer)) for r in rows if r.k != _python_keyword(r.referrer)]
    assert not mismatches[:5]


def test_raw_keyword_is_undecoded(spark):
    df = _one_column(spark, ["http://e.example/s?q=caf%C3%A9+x"])
    assert df.select(raw_keyword(F.col("referrer"))).first()[0] == "caf%C3%A9+x"


PRODUCT_CASES = [
    ("a;b;1;9;e;m", ["a", "b", "1", "9", "e", "m"]),
    ("a;b;1;9;", ["a", "b", "1", "9", "", None]),
    ("a;b;1;;", ["a", "b", "1", "", "", None]),
    ("a;b;1;9;e;m;extra", ["a", "b", "1", "9", "e", "m"]),
    ("", ["", None, None, None, None, None]),
    (None, [None] * 6),
]


def test_product_slots(spark):
    df = spark.createDataFrame([(p,) for p, _ in PRODUCT_CASES], "product_list string")
    got = df.select(*[product_slot(F.col("product_list"), i).alias(n) for i, n in enumerate(PRODUCT_SLOTS)]).collect()
    assert [list(r) for r in got] == [want for _, want in PRODUCT_CASES]


@pytest.mark.parametrize(
    "text, lenient, plain",
    [
        ("290", "290.00", "290.00"),
        (" 12.5 ", "12.50", "12.50"),
        ("-3", "-3.00", "-3.00"),
        ("n/a", None, None),
        ("1,299.00", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_amounts(spark, text, lenient, plain):
    df = spark.createDataFrame([(text, f"c;n;1;{text};" if text is not None else None)], "t string, p string")
    row = df.select(lenient_amount(F.col("t")).cast("string"), own_revenue(F.col("p")).cast("string")).first()
    assert (row[0], row[1]) == (lenient, plain)


def test_normal_keyword_ignores_case_and_spacing(spark):
    df = spark.createDataFrame([("  Solar   Charger ",), ("solar charger",), ("SOLAR\tcharger",)], "k string")
    assert {r[0] for r in df.select(normal_keyword(F.col("k"))).collect()} == {"solar charger"}
