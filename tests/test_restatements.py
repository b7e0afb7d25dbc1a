"""Restated reports against a replay file by file, and repair of the quarantine."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from clicktrail.plans.ingest import ingest_hit_files
from clicktrail.plans.keyword_job import main, run_keyword_performance_job
from clicktrail.plans.quarantine import repaired_lines, replay_quarantine
from clicktrail.plans.restatements import report_restatements
from clicktrail.sources import tables


def report_at(hits, purchase):
    """Domain, keyword and revenue of a purchase from the given hits, by reading them in order."""
    order = lambda h: (h["time"] is not None, h["time"] or 0, h["event"] == 1, h["ref"] is not None, h["ref"] or "", h["rev"] is not None, h["rev"] or "", h["file"], h["line"])
    upto = [h for h in sorted(hits, key=order) if h["ip"] == purchase["ip"] and order(h) <= order(purchase)]
    domain = next((h["ref"] for h in upto if h["ref"]), None)
    keyword = next((f"k{h['ref']}" for h in upto if h["ref"] and h["ref"] > "m"), None)
    revenue = next((h["rev"] for h in reversed(upto) if h["rev"]), None)
    return domain, keyword, revenue


@pytest.mark.parametrize("rows_per_chunk", [5, 2_000_000])
def test_restatements_equal_a_replay_by_file(spark, rows_per_chunk):
    # Made-up hits of few visitors in 23 files, some of which land together and two unannounced.
    rng = random.Random(8)
    landed = {f"f{i:02}": rng.randint(0, 14) for i in range(21)}
    hits = [
        {"file": f"f{rng.randrange(23):02}", "line": n, "ip": rng.choice(["a", "a", "b", None]), "time": rng.choice([None, *range(60)]),
         "event": rng.choice([1, 2, None]), "ref": rng.choice([None, None, *"cdmnxyz"]), "rev": rng.choice([None, None, "1", "2", "3"])}
        for n in range(400)
    ]
    want = {}
    for p in (h for h in hits if h["event"] == 1):
        now = landed.get(p["file"], 99)
        versions = report_at([h for h in hits if landed.get(h["file"], 99) <= now], p), report_at(hits, p)
        if versions[0] != versions[1]:
            want[p["file"], p["line"]] = versions[0] + versions[1]
    rows = [
        (h["file"], h["line"], h["time"], h["ip"], h["event"], h["rev"] and f"c;n;1;{h['rev']}",
         h["ref"] and f"https://{h['ref']}/" + (f"?q=k{h['ref']}" if h["ref"] > "m" else "")) for h in hits
    ]
    table = spark.createDataFrame(rows, "file_name string, line_no long, hit_time_gmt long, ip string, event_list int, product_list string, referrer string")
    start = datetime.datetime(2026, 3, 1)
    files = spark.createDataFrame([(f, start + datetime.timedelta(hours=t)) for f, t in landed.items()], "file_name string, landed_at timestamp")
    text = lambda v: v if v is None or isinstance(v, str) else str(int(v))
    found = {(r[0], r[1]): tuple(map(text, r[2:])) for r in report_restatements(table, files, rows_per_chunk=rows_per_chunk).collect()}
    assert found == want and len(want) > 20
    together = files.withColumn("landed_at", F.lit(start)).unionAll(spark.createDataFrame([(f, start) for f in ("f21", "f22")], files.schema))
    assert report_restatements(table, together).count() == 0


def line(time="100", day="2026-03-01 00:00:00", event="2", fields=12):
    return "\t".join([time, day, "agent", "1.2.3.4", event, "", "", "", "page", "url", 'c;"n";1;2', "ref"][:fields])


def test_only_clear_values_are_repaired(spark):
    cases = [
        (line(time="100.5"), (100, "2026-03-01 00:00:00", 2)), (line(day="12:00:00"), (100, "1970-01-01 00:01:40", 2)),
        (line(time="100.9", day="x", event="3,1"), (100, "1970-01-01 00:01:40", 1)), (line(event="12,2"), (100, "2026-03-01 00:00:00", 12)),
        (line(event="1,x"), None), (line(event="99999999999"), None), (line(time="", day="x"), None), (line(time="1e3"), None),
        (line(time="1.5", fields=11), None), (line(event="2,99999999999"), None), (line(time="", event="1,2") + "\r", (None, "2026-03-01 00:00:00", 1)),
    ]
    held = spark.createDataFrame([("f", n, raw) for n, (raw, _) in enumerate(cases)], "file_name string, line_no long, raw string")
    found = {r.line_no: (r.hit_time_gmt, str(r.date_time), r.event_list) for r in repaired_lines(held).collect()}
    assert found == {n: want for n, (_, want) in enumerate(cases) if want}


def test_replay_adds_each_hit_once(spark, small_folder, tmp_path):
    out = str(tmp_path / "hits")
    before = ingest_hit_files(tables.hit_lines(spark, small_folder), out).count()
    held = spark.read.parquet(f"{out}/quarantine").count()
    repaired = replay_quarantine(spark, out).count()
    left = spark.read.parquet(f"{out}/quarantine").count()
    assert repaired > 0 and left == held - repaired
    assert spark.read.parquet(f"{out}/clean_hits").count() == before + repaired
    assert replay_quarantine(spark, out).count() == 0
    # A run that was stopped between its two writes: the hits are there, the quarantine is still full.
    old = next((tmp_path / "hits" / "_replaced").iterdir())
    (tmp_path / "hits" / "quarantine").rename(tmp_path / "hits" / "_aside")
    old.rename(tmp_path / "hits" / "quarantine")
    assert replay_quarantine(spark, out).count() == repaired
    clean = spark.read.parquet(f"{out}/clean_hits")
    assert clean.count() == before + repaired == clean.select("file_name", "line_no").distinct().count()
    assert spark.read.parquet(f"{out}/quarantine").count() == left


def test_a_resent_file_changes_nothing_in_the_keyword_report(spark, small_folder, tmp_path):
    lines, files, hosts = (f(spark, small_folder) for f in (tables.hit_lines, tables.feed_files, tables.own_hosts))
    first = run_keyword_performance_job(lines, files, hosts, str(tmp_path), "2026-03-31").collect()
    name = lines.where("file_name not like '%resend%'").agg(F.max("file_name")).first()[0]
    again = lines.unionAll(lines.where(F.col("file_name") == name).withColumn("file_name", F.lit("a_second_name.tsv")))
    assert run_keyword_performance_job(again, files, hosts, str(tmp_path), "2026-03-31").collect() == first and first
    written = {p.name for p in tmp_path.iterdir()}
    assert written == {"2026-03-31_SearchKeywordPerformance.tsv", "2026-03-31_quarantine", "2026-03-31_delivery_gaps", "_replaced"}
    main(["--source", small_folder, "--target", str(tmp_path / "cli"), "--run-date", "2026-03-30"])
    text = spark.read.text(str(tmp_path / "cli" / "2026-03-30_SearchKeywordPerformance.tsv"))
    assert text.where("value = 'Search Engine Domain\\tSearch Keyword\\tPurchases\\tRevenue'").count() >= 1
