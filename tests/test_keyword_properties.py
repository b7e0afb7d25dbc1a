"""Property test: keyword extraction agrees with a brute-force urllib parser on random referrers."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from test_functions import _python_keyword

from clicktrail.functions.url import search_keyword

# Pieces of query strings, valid and broken: escapes (valid UTF-8 and single invalid
# bytes), stray and doubled percent signs, separators, fragments and non-ASCII text.
PIECES = ["a", "B", " ", "+", "%", "%2", "%41", "%2B", "%C3%A9", "%E2%82%AC", "%FF", "%zz", "%25",
          "&", "=", "q", "p", "q=", "p=", "&q=", "&p=", "#", "?", "é", "x;y", "oq="]

referrers = st.builds(
    lambda host, parts: f"http://{host}/s?" + "".join(parts),
    st.sampled_from(["e.example", "E.Example", "a.b.example:8080"]),
    st.lists(st.sampled_from(PIECES), max_size=12),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(referrers, min_size=1, max_size=60))
def test_keyword_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "referrer string")
    got = [r[0] for r in df.select(search_keyword(F.col("referrer"))).collect()]
    assert got == [_python_keyword(v) for v in values]


SPACE = " \t\n\x0b\f\r"


def _python_domain(url):
    """Brute-force host: optional scheme, optional user part, then a run of host characters."""
    if url is None:
        return None
    rest = url
    if rest[:1].isascii() and rest[:1].isalpha():
        i = 1
        while i < len(rest) and rest[i].isascii() and (rest[i].isalnum() or rest[i] in "+.-"):
            i += 1
        if rest[i:i + 3] == "://":
            rest = rest[i + 3:]
    at = rest.find("@")
    if at >= 0 and not any(c in "/?#@" + SPACE for c in rest[:at]):
        rest = rest[at + 1:]
    host = ""
    for c in rest:
        if c in "/?#:" + SPACE:
            break
        host += c
    return host or None


HOST_PIECES = ["http://", "HTTPS://", "ftp://", "a+b.c-d://", "1x://", "://", "user@", "u:p@", "@",
               "www", ".", "Ex", "é", "-", ":8080", "/", "?q=x", "#f", " ", "\t", "a/b@c"]

urls = st.lists(st.sampled_from(HOST_PIECES), max_size=8).map("".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(urls, min_size=1, max_size=60))
def test_domain_matches_brute_force(spark, values):
    from clicktrail.functions.url import referrer_domain

    df = spark.createDataFrame([(v,) for v in values], "referrer string")
    got = [r[0] for r in df.select(referrer_domain(F.col("referrer"))).collect()]
    assert got == [_python_domain(v) for v in values]


# Made-up field values for delivered lines: valid and damaged typed values, quoted text
# holding tabs, commas and doubled quotes, and empty fields.
TIME_VALUES = ["1772328492", "", "1772328492.0", "+5", "-3", "12a", "99999999999999999999"]
DATE_VALUES = ["2026-03-01 01:02:03", "", "01:02:03", "2026-03-01 01:02:03.5", "2026-02-30 01:02:03", "2026-3-1 1:2:3"]
EVENT_VALUES = ["", "1", "2", "12", "1,2", "x", "2147483648"]
TEXT_VALUES = ["", "a", "Agent/1.0", '"A, b"', '"tab\there"', '"say ""hi"""', "é", "a;b;1;;"]


@st.composite
def delivered_lines(draw):
    fields = [draw(st.sampled_from(TIME_VALUES)), draw(st.sampled_from(DATE_VALUES))]
    fields += [draw(st.sampled_from(TEXT_VALUES)) for _ in range(2)]
    fields += [draw(st.sampled_from(EVENT_VALUES))]
    fields += [draw(st.sampled_from(TEXT_VALUES)) for _ in range(7)]
    cut = draw(st.sampled_from([12, 12, 12, 11, 13]))
    fields = fields[:cut] + ["extra"] * (cut - 12)
    return "\t".join(fields) + draw(st.sampled_from(["", "\r"]))


@settings(max_examples=8, deadline=None)
@given(st.lists(delivered_lines(), min_size=1, max_size=60))
def test_line_verdicts_match_brute_force(spark, lines):
    from test_hit_files import _brute_force

    from clicktrail.sources.hit_files import parse_hit_lines

    rows = [("f.tsv", i + 2, line) for i, line in enumerate(lines)]
    parsed = parse_hit_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    got = {r.line_no: (r.kind, r.reason) for r in parsed.collect()}
    assert got == {n: _brute_force(n, line) for _, n, line in rows}
