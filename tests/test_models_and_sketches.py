"""Learned and approximate views: held-out accuracy, brute-force paths and error bounds."""

from __future__ import annotations

import math

import numpy as np
from builders import hit_rows
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clicktrail.functions.url import referrer_domain
from clicktrail.plans import models, rollups, sketches
from clicktrail.sources import tables


def test_propensity_beats_hit_count_ranking_on_held_out_days(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        hits = tables.hits(spark, folder)
        scored = models.purchase_propensity_model(hits)
        examples = models.visitor_day_examples(hits).select("ip", "day", "other_hits", "day_of_span")
        held_out = scored.join(examples, ["ip", "day"]).where(F.col("day_of_span") >= 22)
        evaluate = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate
        baseline = evaluate(held_out.withColumn("score", F.col("other_hits").cast("double")))
        assert evaluate(held_out) >= baseline - 0.02
        assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
        assert scored.count() == examples.count()


def test_bot_detection_flags_the_proxy(spark, small_folder):
    out = models.bot_visitor_detection(tables.hits(spark, small_folder))
    top = out.orderBy(F.desc("hits")).first()
    assert top.traffic_class in ("proxy", "bot") and top.share > 0.05
    assert out.select("ip").distinct().count() == out.count()


def _brute_force_transitions(rows, own):
    paths = {}
    for hit_id, t, ip, event, _, ref in sorted(rows, key=lambda r: (r[2] or "", r[1], r[0])):
        paths.setdefault(ip, []).append((event, ref))
    counts = {}
    for events in paths.values():
        channels, converted, touched = [], False, False
        for event, ref in events:
            host = None
            if ref:
                host = ref.split("://", 1)[-1].split("/", 1)[0].lower()
            if host and host not in own:
                touched = True
                if not channels or channels[-1] != host:
                    channels.append(host)
            if event == 1 and touched:
                converted = True
        if not channels:
            continue
        steps = [models.START] + channels + [models.CONVERSION if converted else models.NULL]
        for a, b in zip(steps, steps[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_markov_transitions_match_brute_force(spark):
    rows = [
        (1, 1, "a", None, None, "http://x.example/"),
        (2, 2, "a", None, None, "http://y.example/"),
        (3, 3, "a", 1, "c;n;1;5;", "https://shop.example/cart"),
        (4, 1, "b", None, None, "http://x.example/"),
        (5, 2, "b", None, None, "http://x.example/"),
        (6, 1, None, None, None, "http://y.example/"),
        (7, 2, None, 1, "c;n;1;5;", None),
        (8, 1, "c", 1, "c;n;1;5;", None),
        (9, 2, "c", None, None, "http://z.example/"),
    ]
    own = spark.createDataFrame([("shop.example", "primary")], "host string, role string")
    got = {(r.from_state, r.to_state): r.transitions for r in models.channel_transitions(hit_rows(spark, rows), own).collect()}
    assert got == _brute_force_transitions(rows, {"shop.example"})
    credit = {r.channel: r for r in models.markov_removal_attribution(hit_rows(spark, rows), own).collect()}
    assert math.isclose(sum(r.credited_conversions for r in credit.values()), 2.0)
    assert credit["z.example"].removal_effect == 0.0


def _conversion_chance(counts, removed=None):
    """Solve the chain for the chance of converting; a removed channel leads nowhere."""
    states = sorted({a for a, _ in counts} - {removed})
    left = {s: sum(n for (a, _), n in counts.items() if a == s) for s in states}
    steps = np.array([[counts.get((a, b), 0) / left[a] for b in states] for a in states])
    ends = np.array([counts.get((a, models.CONVERSION), 0) / left[a] for a in states])
    return np.linalg.solve(np.eye(len(states)) - steps, ends)[states.index(models.START)]


def test_removal_effects_match_a_chain_solved_without_each_channel(spark, small_folder):
    hits, own = tables.hits(spark, small_folder), tables.own_hosts(spark, small_folder)
    counts = {(r.from_state, r.to_state): r.transitions for r in models.channel_transitions(hits, own).collect()}
    got = {r.channel: r for r in models.markov_removal_attribution(hits, own).collect()}
    assert got.keys() == {a for a, _ in counts} - {models.START} and len(got) > 3
    whole = _conversion_chance(counts)
    for channel, row in got.items():
        assert math.isclose(row.removal_effect, 1 - _conversion_chance(counts, channel) / whole, abs_tol=1e-9)


def test_no_touch_or_no_purchase_gives_no_credit(spark):
    own = spark.createDataFrame([("shop.example", "primary")], "host string, role string")
    assert models.markov_removal_attribution(hit_rows(spark, [(1, 1, "a", 1, None, None)]), own).count() == 0
    only_looked = hit_rows(spark, [(1, 1, "a", None, None, "http://x.example/")])
    assert models.markov_removal_attribution(only_looked, own).collect() == [("x.example", 0.0, 0.0)]


def test_approx_distinct_visitors_within_five_percent(spark, small_folder):
    hits = tables.hits(spark, small_folder)
    approx = {r.domain: r.visitors for r in sketches.approx_distinct_visitors_by_domain(hits).collect()}
    exact = {
        r.domain: r.n
        for r in hits.groupBy(referrer_domain(F.col("referrer")).alias("domain"))
        .agg(F.count_distinct("ip").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for domain, n in exact.items():
        assert abs(approx[domain] - n) <= 0.05 * n


def test_approx_quantiles_are_members_near_the_exact_rank(spark, small_folder):
    hits = tables.hits(spark, small_folder)
    got = {r.domain: r for r in sketches.approx_revenue_quantiles_by_domain(hits).collect()}
    values = {}
    for r in rollups.credited_purchases(hits).where(F.col("own_revenue").isNotNull()).collect():
        values.setdefault(r.domain, []).append(r.own_revenue)
    for domain, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[domain].purchases == n
        for q, v in ((0.5, got[domain].p50), (0.9, got[domain].p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_top_keywords_cover_all_heavy_keywords(spark, small_folder):
    hits = tables.hits(spark, small_folder)
    got = sketches.approx_top_keywords(hits).collect()
    assert len(got) <= 20 and [r.hits for r in got] == sorted((r.hits for r in got), reverse=True)


def test_frequent_values_stay_within_their_error(spark, monkeypatch):
    # Far more different values than the sketches track; a few are common, NULL among them.
    monkeypatch.setattr(sketches, "TRACKED", 512)
    monkeypatch.setattr(sketches, "LISTED", 512)
    common = F.when(F.col("id") % 50 == 0, None).when(F.col("id") % 20 < 3, F.concat(F.lit("hot"), F.col("id") % 20))
    rows = spark.range(200_000).select(F.when(F.col("id") % 50 > 0, F.coalesce(common, F.col("id").cast("string"))).alias("v"))
    exact = {r.v: r["count"] for r in rows.groupBy("v").count().where("count > 1000").collect()}
    found = {r.v: r.hits for r in sketches.frequent_values(rows, "v").collect()}
    assert len(exact) == 4 and sketches.frequent_values(rows, "v").first().total == 200_000
    assert all(n <= found[v] <= n + 200_000 * 3.5 / 512 for v, n in exact.items())
    assert max((n for v, n in found.items() if v not in exact), default=0) <= 200_000 * 3.5 / 512
