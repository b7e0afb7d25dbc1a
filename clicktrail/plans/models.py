"""Learned and data-driven views: purchase propensity, bot and proxy traffic, Markov credit.

* ``purchase_propensity_model`` trains a logistic regression (Spark ML, distributed
  tree aggregation) on per visitor-day activity and scores every visitor-day.
* ``bot_visitor_detection`` classifies each visitor address from per-visitor aggregates.
* ``markov_removal_attribution`` credits referrer domains by their removal effect in a
  first-order Markov chain of visitor paths.  Paths are never materialised: touches are
  numbered with the chunked scan and consecutive touches are paired by an equi-join on
  (visitor, number); the chain is solved by joins over its transition table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.product import product_slot
from clicktrail.functions.timeparts import utc_day
from clicktrail.functions.url import referrer_domain, search_keyword
from clicktrail.operators.attribution import scan_visitors
from clicktrail.operators.dedup import distinct_hits
from clicktrail.operators.joins import broadcast_if_small
from clicktrail.operators.visitor_scan import SUM, Running
from clicktrail.plans.duckdb_sql import attributed_cte
from clicktrail.schema import CART, CHECKOUT, PRODUCT_VIEW, PURCHASE
from clicktrail.session import work_table
from clicktrail.sources import tables

TRAIN_LAST_DAY = 21

# ---------------------------------------------------------------------------------------
# Purchase propensity.

# Features the model trains on.  The day's other-hit count carries most of the signal;
# held-out checks showed further counts (views, carts, pages, active minutes) mostly add
# correlated noise, so the model keeps the hit count and whether the day reached checkout.
FEATURES = ("log_hits", "has_checkout")


def visitor_day_examples(hits: DataFrame) -> DataFrame:
    """One row per (ip, UTC day) with its label and features from that day's other hits.

    Features use only hits whose event is not a purchase, and never the revenue slot.
    """
    distinct = distinct_hits(hits, ["ip", "hit_time_gmt", "event_list", "referrer", "product_list", "pagename"])
    day = utc_day(F.col("hit_time_gmt"))
    not_purchase = F.col("event_list").isNull() | (F.col("event_list") != PURCHASE)

    def count_when(cond):
        return F.count_if(not_purchase & cond)

    per_day = distinct.groupBy("ip", day.alias("day")).agg(
        F.max((F.col("event_list") == PURCHASE).cast("int")).alias("label"),
        F.count_if(not_purchase).alias("hits"),
        count_when(F.col("event_list") == PRODUCT_VIEW).alias("views"),
        count_when(F.col("event_list") == CART).alias("carts"),
        count_when(F.col("event_list") == CHECKOUT).alias("checkouts"),
        count_when(search_keyword(F.col("referrer")).isNotNull()).alias("keyword_hits"),
        count_when(F.coalesce(product_slot(F.col("product_list"), 1), F.lit("")) != "").alias("products"),
        F.approx_count_distinct(F.when(not_purchase, F.col("pagename"))).alias("pages"),
        F.approx_count_distinct(F.when(not_purchase, F.floor(F.col("hit_time_gmt") / 60))).alias("active_minutes"),
    )
    first_day = distinct.agg(F.min(day)).scalar()
    return per_day.select(
        "ip",
        "day",
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"),
        (F.datediff(F.col("day"), first_day) + 1).alias("day_of_span"),
        F.col("hits").alias("other_hits"),
        F.log1p("hits").alias("log_hits"),
        F.log1p("views").alias("log_views"),
        F.log1p("carts").alias("log_carts"),
        F.log1p("checkouts").alias("log_checkouts"),
        F.log1p("keyword_hits").alias("log_keyword_hits"),
        F.log1p("products").alias("log_products"),
        F.log1p("pages").alias("log_pages"),
        (F.col("carts") > 0).cast("double").alias("has_cart"),
        (F.col("checkouts") > 0).cast("double").alias("has_checkout"),
        F.log1p("active_minutes").alias("log_active_minutes"),
    )


def purchase_propensity_model(hits: DataFrame, train_last_day: int = TRAIN_LAST_DAY) -> DataFrame:
    """Train on days 1..``train_last_day`` of the span and score every visitor-day.

    Returns ip, day, label and score (the model's purchase probability).
    """
    examples = visitor_day_examples(hits)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0),
        ]
    )
    model = pipeline.fit(examples.where(F.col("day_of_span") <= train_last_day))
    scored = model.transform(examples)
    return scored.select("ip", "day", "label", vector_to_array("probability")[1].alias("score"))


# ---------------------------------------------------------------------------------------
# Bot and proxy traffic.

# Substrings of user agents that announce automated clients (matched case-insensitively).
BOT_AGENT_PATTERN = r"(?i)(bot|crawl|spider|slurp|scrape|curl|wget|python-requests|headless|httpclient)"
PROXY_MIN_AGENTS = 20
PROXY_MIN_SHARE = 0.01
BURST_HITS_PER_MINUTE = 30


def bot_visitor_detection(hits: DataFrame) -> DataFrame:
    """Classify each visitor address as ``bot``, ``proxy`` or ``person``.

    ``bot``: most hits carry an automated user agent, or the address bursts above
    ``BURST_HITS_PER_MINUTE`` hits in a minute.  ``proxy``: many distinct user agents and
    at least ``PROXY_MIN_SHARE`` of all hits (many people behind one address).
    """
    distinct = distinct_hits(hits, ["ip", "hit_time_gmt", "user_agent", "event_list"])
    per_minute = (
        distinct.groupBy("ip", F.floor(F.col("hit_time_gmt") / 60).alias("_minute"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(F.col("ip").alias("_minute_ip"))
        .agg(F.max("_n").alias("peak_hits_per_minute"))
    )
    per_visitor = distinct.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("user_agent").alias("user_agents"),
        F.count_if(F.col("user_agent").rlike(BOT_AGENT_PATTERN)).alias("bot_agent_hits"),
        F.count_if(F.col("event_list") == PURCHASE).alias("purchases"),
    )
    total = distinct.agg(F.count(F.lit(1))).scalar()
    joined = per_visitor.join(per_minute, F.col("ip").eqNullSafe(F.col("_minute_ip")), "left")
    share = F.col("hits") / total
    traffic = (
        F.when(
            (F.col("bot_agent_hits") * 2 > F.col("hits")) | (F.col("peak_hits_per_minute") > BURST_HITS_PER_MINUTE),
            "bot",
        )
        .when((F.col("user_agents") >= PROXY_MIN_AGENTS) & (share >= PROXY_MIN_SHARE), "proxy")
        .otherwise("person")
    )
    return joined.select(
        "ip",
        "hits",
        "user_agents",
        "bot_agent_hits",
        "peak_hits_per_minute",
        "purchases",
        share.alias("share"),
        traffic.alias("traffic_class"),
    )


def human_search_revenue_report(hits: DataFrame, **scan) -> DataFrame:
    """The search revenue report over visitors not classified as bots.

    Proxy addresses stay: they carry real people.  The bot list is one row per flagged
    address; it is broadcast only after its size is checked, otherwise joined by shuffle.
    """
    from clicktrail.plans.report import search_revenue_report

    bots = broadcast_if_small(
        bot_visitor_detection(hits).where(F.col("traffic_class") == "bot").select(F.col("ip").alias("_bot_ip"))
    )
    people = hits.join(bots, F.col("ip").eqNullSafe(F.col("_bot_ip")), "left_anti")
    return search_revenue_report(people, **scan)


# ---------------------------------------------------------------------------------------
# Markov removal-effect attribution.

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def channel_transitions(hits: DataFrame, own_hosts: DataFrame, **scan) -> DataFrame:
    """Transition counts between channels over all visitor paths.

    A visitor's path is its external referrer domains (lower-cased, not the shop's own
    hosts) in hit order, repeats of the same channel collapsed, ending in conversion if
    the visitor purchases at or after its first touch and in null otherwise.
    """
    hosts = broadcast_if_small(own_hosts.select(F.lower(F.col("host")).alias("_own")).distinct())
    valued = distinct_hits(hits, ["ip", "hit_time_gmt", "event_list", "referrer"]).select(
        "hit_id", "ip", "hit_time_gmt", "event_list", F.lower(referrer_domain(F.col("referrer"))).alias("_domain")
    )
    valued = valued.join(hosts, F.col("_domain") == F.col("_own"), "left").select(
        "hit_id",
        "ip",
        "hit_time_gmt",
        "event_list",
        F.when(F.col("_own").isNull(), F.col("_domain")).alias("channel"),
    )
    numbered = scan_visitors(valued, [Running("_touch_no", SUM, F.col("channel").isNotNull().cast("long"))], **scan)
    numbered = numbered.withColumn("_vk", F.struct("ip"))
    touches = numbered.where(F.col("channel").isNotNull()).select("_vk", "_touch_no", "channel")
    outcome = numbered.groupBy("_vk").agg(
        F.max(F.when((F.col("event_list") == PURCHASE) & (F.col("_touch_no") > 0), 1).otherwise(0)).alias("_converted"),
        F.max("_touch_no").alias("_touches"),
    ).where(F.col("_touches") > 0)
    nxt = touches.select(
        F.col("_vk").alias("_nvk"), (F.col("_touch_no") - 1).alias("_prev_no"), F.col("channel").alias("_to")
    )
    steps = touches.join(nxt, (touches["_vk"] == nxt["_nvk"]) & (touches["_touch_no"] == nxt["_prev_no"])).select(
        F.col("channel").alias("from_state"), F.col("_to").alias("to_state")
    ).where(F.col("from_state") != F.col("to_state"))
    starts = touches.where(F.col("_touch_no") == 1).select(F.lit(START).alias("from_state"), F.col("channel").alias("to_state"))
    last_touch = touches.join(
        outcome, (touches["_vk"] == outcome["_vk"]) & (touches["_touch_no"] == outcome["_touches"])
    ).select(
        F.col("channel").alias("from_state"),
        F.when(F.col("_converted") == 1, F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("to_state"),
    )
    return (
        steps.unionByName(starts)
        .unionByName(last_touch)
        .groupBy("from_state", "to_state")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def expected_visits(steps: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """How often a walk from each channel is expected to visit each channel, its start included.

    ``steps`` has the chance ``p`` of going on from channel ``a`` to channel ``b``.  Each round
    doubles the number of steps that are counted, so the rounds grow with the logarithm of the
    longest walks.  Rounds end when less than ``tolerance`` of every walk is still under way.
    """
    channels = steps.select("a").union(steps.select("b")).distinct()
    start = channels.select(F.lit(True).alias("visits"), "a", F.col("a").alias("b"), F.lit(1.0).alias("p"))
    both = work_table(start.unionByName(steps.select(F.lit(False).alias("visits"), "a", "b", "p")), "channel_walks")
    while True:
        ahead = both.where(~F.col("visits")).select("a", "b", "p")
        if (ahead.groupBy("a").agg(F.sum("p").alias("left")).agg(F.max("left")).first()[0] or 0.0) < tolerance:
            return both.where("visits").select("a", "b", "p")
        further = both.alias("x").join(ahead.alias("y"), F.col("x.b") == F.col("y.a"))
        further = further.select("visits", "x.a", "y.b", (F.col("x.p") * F.col("y.p")).alias("p"))
        counted = both.where("visits").unionByName(further).groupBy("visits", "a", "b").agg(F.sum("p").alias("p"))
        both = work_table(counted, "channel_walks")


def markov_removal_attribution(hits: DataFrame, own_hosts: DataFrame, **scan) -> DataFrame:
    """Credit per referrer channel: its removal effect and its share of conversions.

    ``removal_effect`` is the relative drop in the chain's conversion probability when the
    channel is removed; ``credited_conversions`` shares the observed conversions in
    proportion to removal effects.

    What is lost without a channel are the conversions whose path visits it.  Split at their
    last visit, these are the visits to the channel times the chance of converting from there
    without coming back, which is the chance of converting at all over the expected visits of
    a walk from the channel to itself.
    """
    counts = work_table(channel_transitions(hits, own_hosts, **scan), "channel_transitions")
    left = counts.where(F.col("from_state") != START).groupBy(F.col("from_state").alias("a")).agg(
        F.sum("transitions").alias("channel_visits"),
        F.sum(F.when(F.col("to_state") == CONVERSION, F.col("transitions")).otherwise(0)).alias("converted"),
    )
    between = counts.where((F.col("from_state") != START) & ~F.col("to_state").isin(CONVERSION, NULL))
    steps = between.join(left, F.col("from_state") == F.col("a")).select(
        "a", F.col("to_state").alias("b"), (F.col("transitions") / F.col("channel_visits")).alias("p")
    )
    ends = left.select(F.col("a").alias("b"), (F.col("converted") / F.col("channel_visits")).alias("converts"))
    alone = left.select("a", F.col("a").alias("b"), F.lit(0.0).alias("p"))
    chances = (
        expected_visits(steps.unionByName(alone))
        .join(ends, "b")
        .groupBy("a")
        .agg(
            F.sum(F.col("p") * F.col("converts")).alias("chance"),
            F.sum(F.when(F.col("a") == F.col("b"), F.col("p"))).alias("own_visits"),
        )
    )
    conversions = left.agg(F.sum("converted")).first()[0] or 0
    lost = F.col("channel_visits") * F.col("chance") / F.col("own_visits")
    effects = work_table(
        left.join(chances, "a").select(
            F.col("a").alias("channel"),
            (lost / conversions if conversions else F.lit(0.0)).alias("removal_effect"),
        ),
        "removal_effects",
    )
    total = effects.agg(F.sum("removal_effect")).first()[0] or 0.0
    credit = F.col("removal_effect") * (conversions / total if total else 0.0)
    return effects.withColumn("credited_conversions", credit)


# ---------------------------------------------------------------------------------------
# Entry points over a folder of landed tables.


def purchase_propensity_model_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_propensity_model(tables.hits(spark, folder))


def bot_visitor_detection_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return bot_visitor_detection(tables.hits(spark, folder))


def human_search_revenue_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return human_search_revenue_report(tables.hits(spark, folder))


def markov_removal_attribution_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return markov_removal_attribution(tables.hits(spark, folder), tables.own_hosts(spark, folder))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results.

BOT_VISITOR_DETECTION_SQL = f"""
WITH d AS (SELECT DISTINCT hit_id, ip, hit_time_gmt, user_agent, event_list FROM hits),
minutes AS (SELECT ip, max(n) AS peak FROM (SELECT ip, floor(hit_time_gmt / 60), count(*) AS n FROM d GROUP BY 1, 2)
            GROUP BY ip),
v AS (SELECT ip, count(*) AS hits, count(DISTINCT user_agent) AS user_agents,
             count(*) FILTER (WHERE regexp_matches(user_agent, '{BOT_AGENT_PATTERN}')) AS bot_agent_hits,
             count(*) FILTER (WHERE event_list = 1) AS purchases
      FROM d GROUP BY ip)
SELECT v.ip, hits, user_agents, bot_agent_hits, peak AS peak_hits_per_minute, purchases,
       hits / (SELECT count(*) FROM d) AS share,
       CASE WHEN bot_agent_hits * 2 > hits OR peak > {BURST_HITS_PER_MINUTE} THEN 'bot'
            WHEN user_agents >= {PROXY_MIN_AGENTS} AND hits / (SELECT count(*) FROM d) >= {PROXY_MIN_SHARE} THEN 'proxy'
            ELSE 'person' END AS traffic_class
FROM v LEFT JOIN minutes m ON v.ip IS NOT DISTINCT FROM m.ip"""

HUMAN_SEARCH_REVENUE_REPORT_SQL = (
    "WITH bots AS (SELECT ip FROM ("
    + BOT_VISITOR_DETECTION_SQL
    + ") WHERE traffic_class = 'bot'),\n"
    + "people AS (SELECT * FROM hits h WHERE NOT EXISTS (SELECT 1 FROM bots b WHERE b.ip IS NOT DISTINCT FROM h.ip)),"
    + attributed_cte("people")
    + """
SELECT search_engine_domain, search_keyword, revenue FROM report_rows
ORDER BY revenue DESC NULLS LAST, search_engine_domain NULLS FIRST, search_keyword NULLS FIRST"""
)
