"""DuckDB statements of the per-hit values, used to test the Spark plans.

The plans' own SQL constants start with these common table expressions over a view
``hits``: ``hit_values`` adds domain, raw keyword, keyword and revenue text per hit.
Keyword decoding splits the raw value into escape runs that form valid UTF-8 sequences,
truncated or invalid escapes (each one U+FFFD), literal text and stray "%".
"""

_C = "%[89ABab][0-9A-Fa-f]"
_X = "[0-9A-Fa-f]"
# Token pattern for decoding: valid 4-, 3-, 2- and 1-byte escapes, truncated sequences,
# any other escape, literal runs and a stray "%".
KEYWORD_TOKEN_PATTERN = "|".join(
    [
        f"%[Ff]0%[9ABab]{_X}{_C}{_C}",
        f"%[Ff][1-3]{_C}{_C}{_C}",
        f"%[Ff]4%8{_X}{_C}{_C}",
        f"%[Ee]0%[ABab]{_X}{_C}",
        f"%[Ee][1-9A-Ca-cEeFf]{_C}{_C}",
        f"%[Ee][Dd]%[89]{_X}{_C}",
        f"%[Cc][2-9A-Fa-f]{_C}",
        f"%[Dd]{_X}{_C}",
        f"%[0-7]{_X}",
        f"%[Ff]0%[9ABab]{_X}(?:{_C})?",
        f"%[Ff][1-3]{_C}(?:{_C})?",
        f"%[Ff]4%8{_X}(?:{_C})?",
        f"%[Ee]0%[ABab]{_X}",
        f"%[Ee][1-9A-Ca-cEeFf]{_C}",
        f"%[Ee][Dd]%[89]{_X}",
        f"%{_X}{_X}",
        "[^%]+",
        "%",
    ]
)

HOST_SQL = (
    "nullif(regexp_extract(regexp_replace(regexp_replace(referrer, '^[A-Za-z][A-Za-z0-9+.\\-]*://', ''), "
    "'^[^/?#@\\s]*@', ''), '^([^/?#:\\s]*)', 1), '')"
)


def decode_sql(raw: str) -> str:
    """DuckDB expression decoding a raw keyword like the Spark plans do."""
    return (
        f"CASE WHEN {raw} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all(replace({raw}, '+', ' '), '{KEYWORD_TOKEN_PATTERN}'), "
        "lambda t: CASE WHEN regexp_full_match(t, '(%[0-9A-Fa-f]{2})+') "
        "THEN coalesce(try(url_decode(t)), chr(65533)) ELSE t END), '') END"
    )


def _param(key: str) -> str:
    return (
        f"nullif(regexp_extract(regexp_extract(referrer, '^[^?#]*\\?([^#]*)', 1), '(?:^|&){key}=([^&]+)', 1), '')"
    )


def hit_values_cte(source: str = "hits") -> str:
    """``hit_raw`` and ``hit_values`` over the view ``source``."""
    return f"""
hit_raw AS (
  SELECT *,
    {HOST_SQL} AS domain,
    coalesce({_param('q')}, {_param('p')}) AS raw_keyword,
    nullif(string_split(product_list, ';')[4], '') AS revenue_text
  FROM {source}
),
hit_values AS (
  SELECT *, {decode_sql('raw_keyword')} AS keyword FROM hit_raw
)"""


HIT_VALUES_CTE = hit_values_cte()

# Plain-number readings of product slots (trimmed spaces, optional leading minus).
OWN_REVENUE_SQL = (
    "CASE WHEN regexp_full_match(trim(string_split(product_list, ';')[4]), '-?[0-9]+(\\.[0-9]+)?') "
    "THEN TRY_CAST(trim(string_split(product_list, ';')[4]) AS DECIMAL(18,2)) END"
)
ITEMS_SQL = (
    "CASE WHEN regexp_full_match(trim(string_split(product_list, ';')[3]), '-?[0-9]+') "
    "THEN TRY_CAST(trim(string_split(product_list, ';')[3]) AS INTEGER) END"
)
VISITOR_WINDOW = "PARTITION BY ip ORDER BY hit_time_gmt, hit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


# Per hit: first-touch domain and keyword and the carried revenue text.
def attributed_cte(source: str = "hits") -> str:
    """``hit_values``, ``attributed`` and ``report_rows`` (one row per purchase) over ``source``."""
    return (
        hit_values_cte(source)
        + f""",
attributed AS (
  SELECT *,
    first_value(domain IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS first_domain,
    first_value(keyword IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS first_keyword,
    last_value(revenue_text IGNORE NULLS) OVER ({VISITOR_WINDOW}) AS latest_revenue
  FROM hit_values
),
report_rows AS (
  SELECT hit_id, ip, hit_time_gmt, product_list,
    first_domain AS search_engine_domain, first_keyword AS search_keyword,
    latest_revenue AS revenue_text,
    TRY_CAST(trim(latest_revenue) AS DECIMAL(18,2)) AS revenue
  FROM attributed WHERE event_list = 1
)"""
    )


ATTRIBUTED_CTE = attributed_cte()


# Delivered lines parsed like ``sources.hit_files``: a field is a double-quoted run (inner
# quotes doubled) or a run without tabs; the verdict checks the rules in their order.
PARSED_LINES_CTE = """
line_text AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM hit_lines),
line_split AS (
  SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'blank' END AS layout,
         regexp_extract_all(text || chr(9), '("(?:[^"]|"")*"|[^\\t]*)\\t', 1) AS raw_fields
  FROM line_text),
line_fields AS (
  SELECT *, list_transform(raw_fields, lambda x: nullif(
           CASE WHEN length(x) >= 2 AND x LIKE '"%' AND x LIKE '%"' THEN replace(x[2:length(x) - 1], '""', '"')
                ELSE x END, '')) AS fields
  FROM line_split),
line_verdict AS (
  SELECT *,
    CASE WHEN layout IS NOT NULL THEN NULL
         WHEN len(fields) <> 12 THEN 'field_count'
         WHEN fields[1] IS NOT NULL AND NOT (regexp_full_match(fields[1], '[+-]?[0-9]+')
              AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL) THEN 'hit_time_gmt'
         WHEN fields[2] IS NOT NULL AND NOT (regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND TRY_CAST(fields[2] AS TIMESTAMP) IS NOT NULL) THEN 'date_time'
         WHEN fields[5] IS NOT NULL AND NOT (regexp_full_match(fields[5], '[+-]?[0-9]+')
              AND TRY_CAST(fields[5] AS INTEGER) IS NOT NULL) THEN 'event_list'
    END AS reason
  FROM line_fields),
parsed_lines AS (
  SELECT file_name, line_no, line, text, reason,
    coalesce(layout, CASE WHEN reason IS NULL THEN 'clean' ELSE 'corrupt' END) AS kind,
    CASE WHEN layout IS NULL AND reason IS NULL THEN TRY_CAST(fields[1] AS BIGINT) END AS hit_time_gmt,
    CASE WHEN layout IS NULL AND reason IS NULL THEN TRY_CAST(fields[2] AS TIMESTAMP) END AS date_time,
    CASE WHEN layout IS NULL AND reason IS NULL THEN fields[3] END AS user_agent,
    CASE WHEN layout IS NULL AND reason IS NULL THEN fields[4] END AS ip,
    CASE WHEN layout IS NULL AND reason IS NULL THEN TRY_CAST(fields[5] AS INTEGER) END AS event_list,
    CASE WHEN layout IS NULL AND reason IS NULL THEN fields[6] END AS geo_city,
    CASE WHEN layout IS NULL AND reason IS NULL THEN fields[7] END AS geo_region,
    CASE WHEN layout IS NULL AND reason IS NULL THEN fields[8] END AS geo_country,
    CASE WHEN layout IS NULL AND reason IS NULL THEN fields[9] END AS pagename,
    CASE WHEN layout IS NULL AND reason IS NULL THEN fields[10] END AS page_url,
    CASE WHEN layout IS NULL AND reason IS NULL THEN fields[11] END AS product_list,
    CASE WHEN layout IS NULL AND reason IS NULL THEN fields[12] END AS referrer
  FROM line_verdict)"""

HIT_FIELDS_SQL = (
    "hit_time_gmt, date_time, user_agent, ip, event_list, geo_city, geo_region, geo_country, "
    "pagename, page_url, product_list, referrer"
)
