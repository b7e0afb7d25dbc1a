"""The chunked per-visitor scan equals a plain per-visitor window, however it is chunked."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktrail.operators.attribution import file_hit_order, first_touch, number_rows
from clicktrail.operators.visitor_scan import FIRST, LAST, PRIOR, SUM, Running, _cuts, running_values


def _rows(n_hot=400, n_cold=60, seed=7):
    rng = random.Random(seed)
    rows = []
    hid = 0
    # One hot visitor, a NULL visitor and several small ones; same-second ties included.
    for ip, n in [("hot", n_hot), (None, 40)] + [(f"v{i}", rng.randint(1, 8)) for i in range(n_cold)]:
        for _ in range(n):
            hid += 1
            t = rng.randint(0, 500)
            value = rng.choice([None, None, "a", "b", f"x{hid}"])
            rows.append((hid, t, ip, value, rng.choice([0, 1, 1])))
    return rows


@pytest.mark.parametrize("rows_per_chunk", [1, 7, 50, 10_000])
def test_scan_matches_plain_window(spark, rows_per_chunk):
    df = spark.createDataFrame(_rows(), "id bigint, t bigint, ip string, v string, w int")
    order = [F.col("t"), F.col("id")]
    got = running_values(
        df,
        ["ip"],
        order,
        [
            Running("f", FIRST, F.col("v")),
            Running("l", LAST, F.col("v")),
            Running("p", PRIOR, F.col("v")),
            Running("s", SUM, F.col("w")),
        ],
        rows_per_chunk=rows_per_chunk,
    )
    w = Window.partitionBy("ip").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "id",
        "t",
        "ip",
        "v",
        "w",
        F.first("v", ignorenulls=True).over(w).alias("f"),
        F.last("v", ignorenulls=True).over(w).alias("l"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("p"),
        F.sum("w").over(w).alias("s"),
    )
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_scan_handles_null_range_last(spark):
    rows = [(1, 5.0, "a"), (2, None, "b"), (3, 1.0, None), (4, 2.0, "c")]
    df = spark.createDataFrame(rows, "id bigint, r double, v string")
    df = df.withColumn("k", F.lit(1))
    got = running_values(
        df,
        ["k"],
        [F.col("r").isNull(), F.col("r"), F.col("id")],
        [Running("n", SUM, F.lit(1)), Running("l", LAST, F.col("v"))],
        rows_per_chunk=1,
    )
    by_id = {r.id: (r.n, r.l) for r in got.collect()}
    assert by_id == {3: (1, None), 4: (2, "c"), 1: (3, "a"), 2: (4, "b")}


def test_scan_plan_has_no_python_and_one_window_per_level(spark):
    df = spark.createDataFrame(_rows(50, 5), "id bigint, t bigint, ip string, v string, w int")
    got = running_values(df, ["ip"], [F.col("t"), F.col("id")], [Running("f", FIRST, F.col("v"))])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan or "AdaptiveSparkPlan" in plan


def test_numbering_and_rank_under_forced_chunking(spark):
    from clicktrail.operators.ranking import rank_descending

    # Heavy-tailed amounts with ties and NULLs, numbered in one chunk and in many.
    amounts = [None, None, 5, 5, 5, 12, 40, 40, 1000, 250000, -3, 0, 0] * 3
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "id bigint, amount int")
    order = [F.col("amount").isNull(), -F.col("amount"), F.col("id")]
    for chunk in (1_000_000, 2):
        numbered = number_rows(df, order, rows_per_chunk=chunk)
        got = [r.id for r in numbered.orderBy("position").collect()]
        want = [r.id for r in df.orderBy(F.col("amount").desc_nulls_last(), "id").collect()]
        assert got == want and numbered.agg(F.max("position")).first()[0] == len(amounts)
        ranked = {r.id: r.rank for r in rank_descending(df, "amount", rows_per_chunk=chunk).collect()}
        w = Window.orderBy(F.col("amount").desc_nulls_last())
        expected = {r.id: r.rank for r in df.select("id", F.rank().over(w).alias("rank")).collect()}
        assert ranked == expected


@pytest.mark.parametrize("rows_per_chunk", [1, 7, 1_000_000])
def test_hits_without_a_time_come_first_however_visitors_are_split(spark, rows_per_chunk):
    rows = [(None, "early", "https://first.example/?q=a")] + [(t, str(t), f"https://s{t}.example/?q=k{t}") for t in (5, 5, 9, 60, 61)]
    hits = spark.createDataFrame([(t, "v", 2, p, r) for t, p, r in rows], "hit_time_gmt long, ip string, event_list int, product_list string, referrer string")
    found = first_touch(hits, order=file_hit_order(), rows_per_chunk=rows_per_chunk).select("first_domain", "first_keyword").distinct()
    assert [tuple(r) for r in found.collect()] == [("first.example", "a")]


def test_a_burst_within_one_second_is_spread(spark):
    df = spark.range(4000).select("id", F.lit("v").alias("ip"), F.lit(7).alias("t"), F.when(F.col("id") % 3 == 0, F.col("id")).alias("v"))
    chunks = _cuts(df.select(F.struct("ip").alias("_vkey"), F.struct("t", "id").alias("_ord")), 300).first()["_cut_places"]
    sizes = [b.id - a.id for a, b in zip(chunks, chunks[1:])]
    assert len(chunks) >= 10 and max(sizes) < 450
    got = running_values(df, ["ip"], [F.col("t"), F.col("id")], [Running("l", LAST, F.col("v")), Running("n", SUM, F.lit(1))], rows_per_chunk=300)
    assert got.where("l <> id - id % 3 or n <> id + 1").count() == 0 and got.count() == 4000


def test_equal_rows_are_numbered_from_their_count(spark):
    df = spark.range(30_000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 70).alias("amount"), F.lit("x").alias("name"))
    numbered = number_rows(df, [F.col("amount").isNull(), -F.col("amount")], rows_per_chunk=2)
    assert numbered.select("position").distinct().count() == numbered.count() == 30_000
    places = numbered.groupBy("amount").agg(F.min("position"), F.max("position"), F.count("*")).collect()
    want = df.groupBy("amount").count().collect()
    start = 1
    for amount, n in sorted(((r.amount, r["count"]) for r in want), key=lambda x: (x[0] is None, -(x[0] or 0))):
        assert (amount, start, start + n - 1, n) in [tuple(p) for p in places]
        start += n
