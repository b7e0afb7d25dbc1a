"""Report files, the batch job and incremental ingest: write, read back, replace, re-run."""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from clicktrail.plans import ingest, job, report, sketches
from clicktrail.sinks.report_files import read_report, report_path, write_report, write_report_set
from clicktrail.sources import tables


def test_report_survives_write_and_read_back(spark, small_folder, tmp_path):
    rep = report.search_revenue_report(tables.hits(spark, small_folder))
    path = write_report(rep, str(tmp_path), "2026-03-31")
    assert path == report_path(str(tmp_path), "2026-03-31") and path.endswith("2026-03-31_SearchKeywordPerformance.tsv")
    back = read_report(spark, path)
    want = rep.select(*[F.col(c).cast("string") for c in rep.columns])
    assert sorted(back.collect(), key=str) == sorted(want.collect(), key=str)
    first_part = sorted(glob.glob(os.path.join(path, "part-*")))[0]
    assert open(first_part).readline().rstrip("\n") == "Search Engine Domain\tSearch Keyword\tRevenue"


def test_report_replaces_same_day_and_keeps_odd_values(spark, tmp_path):
    # Made-up report rows with a tab, a quote, padding and an all-NULL row.
    rows = [("a\tb", 'say "hi"', "1.00"), (" pad ", None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "search_engine_domain string, search_keyword string, revenue string")
    write_report(df.limit(1), str(tmp_path), "2026-03-31", single_file=True)
    path = write_report(df, str(tmp_path), "2026-03-31", single_file=True)
    assert sorted(read_report(spark, path).collect(), key=str) == sorted(df.collect(), key=str)


def test_report_set(spark, small_folder, tmp_path):
    hits = tables.hits(spark, small_folder)
    named = {"search_revenue": report.search_revenue_report(hits), "top": sketches.approx_top_keywords(hits)}
    out = {r.table_name: r for r in write_report_set(spark, named, str(tmp_path), "2026-03-31", "Weekly").collect()}
    assert out["search_revenue"].row_count == named["search_revenue"].count()
    assert out["top"].path.endswith("2026-03-31_Weekly/top")


def test_job_writes_report_and_reruns_identically(spark, small_folder, tmp_path):
    lines = tables.hit_lines(spark, small_folder)
    first = job.run_search_revenue_job(lines, str(tmp_path), "2026-03-31").collect()
    again = job.run_search_revenue_job(lines, str(tmp_path), "2026-03-31").collect()
    assert first == again
    back = read_report(spark, report_path(str(tmp_path), "2026-03-31")).collect()
    assert len(back) == len(first)
    clean_purchases = ingest.clean_hits(lines).where(F.col("event_list") == 1).count()
    assert len(first) == clean_purchases


def test_job_on_raw_files_matches_line_table(spark, small_folder, tmp_path):
    rows = tables.hit_lines(spark, small_folder).orderBy("file_name", "line_no").collect()
    src = tmp_path / "in"
    src.mkdir()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, texts in by_file.items():
        (src / name).write_text("\n".join(texts) + "\n")
    from_files = job.run_search_revenue_job_on_files(spark, str(src), str(tmp_path / "out"), "2026-03-31")
    from_lines = job.run_search_revenue_job(tables.hit_lines(spark, small_folder), str(tmp_path / "out2"), "2026-03-31")
    assert from_files.collect() == from_lines.collect()


def test_incremental_ingest_skips_done_files(spark, small_folder, tmp_path):
    lines = tables.hit_lines(spark, small_folder)
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first_half = lines.where(F.col("file_name").isin(names[: len(names) // 2]))
    out = str(tmp_path / "ingest")
    ingest.ingest_hit_files(first_half, out)
    everything = ingest.ingest_hit_files(lines, out)
    again = ingest.ingest_hit_files(lines, out)
    want = ingest.ingest_counts(lines).first().clean_rows
    assert everything.count() == want and again.count() == want
    done = spark.read.parquet(out + "/ingested_files")
    assert done.count() == len(names)
    assert done.agg(F.sum("corrupt_rows")).first()[0] == ingest.ingest_counts(lines).first().corrupt_rows


def test_resent_pairs_are_exact_copies(spark, small_folder):
    lines = tables.hit_lines(spark, small_folder)
    pairs = ingest.resent_file_pairs(lines, tables.feed_files(spark, small_folder)).collect()
    content = {}
    for r in lines.collect():
        content.setdefault(r.file_name, {})[r.line_no] = r.line
    # Brute force: every pair of files with identical numbered lines.
    groups = {}
    for name, numbered in content.items():
        groups.setdefault(tuple(sorted(numbered.items())), []).append(name)
    want_members = {n for names in groups.values() if len(names) > 1 for n in names}
    got = {r.file_name for r in pairs} | {r.copy_of for r in pairs}
    assert got == want_members
    for r in pairs:
        assert content[r.file_name] == content[r.copy_of] and r.lines == len(content[r.file_name])


def test_daily_reports_write_one_folder_per_day(spark, small_folder, tmp_path):
    from clicktrail.operators.attribution import attributed_purchases

    hits = tables.hits(spark, small_folder)
    rows = job.daily_search_revenue_reports(hits, str(tmp_path)).collect()
    days = sorted({r.day for r in rows})
    folders = sorted(p.name for p in tmp_path.iterdir())
    assert folders == [f"{d.isoformat()}_SearchKeywordPerformance.tsv" for d in days]
    assert len(rows) == attributed_purchases(hits).count()
    first = read_report(spark, report_path(str(tmp_path), days[0].isoformat())).count()
    assert first == sum(1 for r in rows if r.day == days[0])
    # A re-run over the last day's hits only replaces that day's folder.
    before = {p.name: p.stat().st_mtime_ns for p in tmp_path.iterdir()}
    last_day = days[-1]
    start = (last_day - datetime.date(1970, 1, 1)).days * 86400
    job.daily_search_revenue_reports(hits.where(F.col("hit_time_gmt") >= start), str(tmp_path)).collect()
    after = {p.name: p.stat().st_mtime_ns for p in tmp_path.iterdir()}
    changed = {name for name in after if after[name] != before.get(name) and not name.startswith("_")}
    assert changed == {f"{last_day.isoformat()}_SearchKeywordPerformance.tsv"}


def test_table_writing_queries_read_back(spark, small_folder, tmp_path):
    from clicktrail.plans import hits as hit_plans

    hits = tables.hits(spark, small_folder)
    enriched = hit_plans.write_enriched_hits(hits, str(tmp_path / "enriched"))
    assert enriched.count() == hits.count()
    lines, manifest = tables.hit_lines(spark, small_folder), tables.feed_files(spark, small_folder)
    deduped = ingest.write_delivered_hits_dedup(lines, manifest, str(tmp_path / "delivered"))
    copies = {r.file_name for r in ingest.resent_file_pairs(lines, manifest).collect()}
    assert copies and deduped.where(F.col("file_name").isin(list(copies))).count() == 0
    originals_clean = ingest.clean_hits(lines.where(~F.col("file_name").isin(list(copies)))).count()
    assert deduped.count() == originals_clean


def test_report_set_is_replaced_as_a_whole(spark, tmp_path):
    table = spark.range(3)
    write_report_set(spark, {"one": table, "two": table}, str(tmp_path), "2026-03-05", "weekly")
    written = write_report_set(spark, {"one": table}, str(tmp_path), "2026-03-05", "weekly").collect()
    assert [tuple(r)[:2] for r in written] == [("one", 3)]
    assert [p.name for p in (tmp_path / "2026-03-05_weekly").iterdir() if p.is_dir()] == ["one"]


def test_a_failed_job_leaves_the_old_report(spark, tmp_path):
    columns = "search_engine_domain string, search_keyword string, revenue string"
    write_report(spark.createDataFrame([("a", "b", "1.00")], columns), str(tmp_path), "2026-03-05")
    broken = spark.range(20).repartition(4).select(
        F.lit("x").alias("search_engine_domain"), F.lit("y").alias("search_keyword"),
        F.when(F.col("id") == 13, F.raise_error(F.lit("made to fail"))).otherwise("2.00").alias("revenue"),
    )
    with pytest.raises(Exception, match="made to fail"):
        write_report(broken, str(tmp_path), "2026-03-05")
    assert [tuple(r) for r in read_report(spark, report_path(str(tmp_path), "2026-03-05")).collect()] == [("a", "b", "1.00")]
    assert len(list(tmp_path.iterdir())) == 1


def test_ingest_keeps_names_that_look_like_numbers(spark, small_folder, tmp_path):
    lines = tables.hit_lines(spark, small_folder)
    one = lines.where(F.col("file_name") == lines.agg(F.min("file_name")).first()[0]).withColumn("file_name", F.lit("0007"))
    assert {r.file_name for r in ingest.ingest_hit_files(one, str(tmp_path)).collect()} == {"0007"}


def test_many_delivered_files_are_ingested_into_few(spark, tmp_path):
    # Made-up lines of two hundred small files; the second line of each is damaged.
    lines = spark.range(600).selectExpr("concat('f', id div 3, '.tsv') AS file_name", "id % 3 + 1 AS line_no", "repeat('\t', 11 - int(id % 3 = 1)) AS line")
    assert ingest.ingest_hit_files(lines, str(tmp_path)).count() == 200
    assert len(list(tmp_path.rglob("*.parquet"))) < 100
