"""Referrer URL expressions: the host name and the decoded search keyword.

All are native Spark expressions, so they stay inside whole-stage code generation and
never fail on odd input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host of a URL, in three steps that never backtrack into each other: drop an optional
# scheme (a letter, then letters, digits, "+", "." or "-", then "://"), drop an optional
# user part ending in "@", then take the longest run of characters other than "/", "?",
# "#", ":" and white space.
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
USER_PATTERN = r"^[^/?#@\s]*@"
HOST_RUN_PATTERN = r"^([^/?#:\s]*)"

# Query string: the text after the first "?" and before the next "#".  A "#" before any
# "?" means there is no query.
QUERY_PATTERN = r"^[^?#]*\?([^#]*)"

# Search keyword parameters, in priority order.
KEYWORD_KEYS = ("q", "p")

# A "%" that does not start a two-digit hex escape stays literal.
STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def referrer_domain(referrer: Column) -> Column:
    """Host name of a referrer URL, case and subdomains kept; NULL when empty."""
    rest = F.regexp_replace(F.regexp_replace(referrer, SCHEME_PATTERN, ""), USER_PATTERN, "")
    return F.nullif(F.regexp_extract(rest, HOST_RUN_PATTERN, 1), F.lit(""))


def query_string(url: Column) -> Column:
    """The query part of a URL, or '' when it has none (NULL stays NULL)."""
    return F.regexp_extract(url, QUERY_PATTERN, 1)


def parameter_value(query: Column, key: str) -> Column:
    """First non-empty value of ``key`` in a query split on "&"; keys match literally."""
    pattern = r"(?:^|&)" + _literal(key) + r"=([^&]+)"
    return F.nullif(F.regexp_extract(query, pattern, 1), F.lit(""))


def raw_keyword(referrer: Column, keys: tuple[str, ...] = KEYWORD_KEYS) -> Column:
    """The undecoded keyword: the first non-empty value of the first key present."""
    query = query_string(referrer)
    return F.coalesce(*[parameter_value(query, k) for k in keys])


def url_decode_lenient(value: Column) -> Column:
    """Decode "+" and %XX escapes as UTF-8; invalid bytes become U+FFFD, stray "%" stays."""
    return F.try_url_decode(F.regexp_replace(value, STRAY_PERCENT, "%25"))


def search_keyword(referrer: Column, keys: tuple[str, ...] = KEYWORD_KEYS) -> Column:
    """Decoded search keyword of a referrer URL, case and spaces kept; NULL if none."""
    return F.nullif(url_decode_lenient(raw_keyword(referrer, keys)), F.lit(""))


def _literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
