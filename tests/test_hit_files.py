"""Parsing delivered hit lines: hand-written lines and a brute-force parser on real lines."""

from __future__ import annotations

import csv
import os
import re

from pyspark.sql import functions as F

from clicktrail.plans import ingest
from clicktrail.sources import tables
from clicktrail.sources.hit_files import parse_hit_lines, read_hit_files

HEADER = "\t".join(
    ["hit_time_gmt", "date_time", "user_agent", "ip", "event_list", "geo_city", "geo_region", "geo_country",
     "pagename", "page_url", "product_list", "referrer"]
)


def _line(time="1772328492", dt="2026-03-01 01:28:12", ua="Agent/1.0", ev="", product="", ref=""):
    return "\t".join([time, dt, ua, "10.0.0.1", ev, "Town", "TX", "US", "Home", "https://shop.example/", product, ref])


CASES = [
    (_line() + "\r", "clean", None),
    (_line(ua='"Agent, with comma"'), "clean", None),
    (_line(ua='"Agent\twith tab"'), "clean", None),
    (_line(product='"Kitchen;Mug ""12oz"";1;;"'), "clean", None),
    ("", "blank", None),
    ("\r", "blank", None),
    (_line(dt="01:28:12"), "corrupt", "date_time"),
    (_line(dt="2026-03-01 01:28:12.5"), "corrupt", "date_time"),
    (_line(dt="2026-02-30 01:28:12"), "corrupt", "date_time"),
    (_line(ev="1,2"), "corrupt", "event_list"),
    (_line(time="1772328492.0"), "corrupt", "hit_time_gmt"),
    (_line(time="1772328492.0", dt="x"), "corrupt", "hit_time_gmt"),
    (_line().rsplit("\t", 1)[0], "corrupt", "field_count"),
    (_line() + "\textra", "corrupt", "field_count"),
    (_line(time="", dt=""), "clean", None),
]


def test_hand_written_lines(spark):
    rows = [("f.tsv", 1, HEADER)] + [("f.tsv", i + 2, text) for i, (text, _, _) in enumerate(CASES)]
    parsed = parse_hit_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    got = {r.line_no: (r.kind, r.reason) for r in parsed.collect()}
    assert got[1] == ("header", None)
    for i, (_, kind, reason) in enumerate(CASES):
        assert got[i + 2] == (kind, reason), CASES[i][0]


def test_clean_values_are_typed_and_unquoted(spark):
    rows = [("f.tsv", 2, _line(ua='"A, b"', ev="12", product='"K;M ""x"";1;;"') + "\r")]
    parsed = parse_hit_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string")).first()
    assert parsed.hit_time_gmt == 1772328492 and parsed.event_list == 12
    assert parsed.user_agent == "A, b" and parsed.product_list == 'K;M "x";1;;'
    assert str(parsed.date_time) == "2026-03-01 01:28:12" and parsed.referrer is None


def _brute_force(line_no, line):
    """Reference classification with Python's csv module."""
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1:
        return "header", None
    if text == "":
        return "blank", None
    fields = next(csv.reader([text], delimiter="\t", quotechar='"', doublequote=True, strict=False))
    if len(fields) != 12:
        return "corrupt", "field_count"
    integer = re.compile(r"[+-]?[0-9]+")

    def fits(text, bits):
        return bool(integer.fullmatch(text)) and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)

    if fields[0] and not fits(fields[0], 64):
        return "corrupt", "hit_time_gmt"
    if fields[1]:
        import datetime

        ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", fields[1])
        try:
            ok = ok and datetime.datetime.strptime(fields[1], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ok = False
        if not ok:
            return "corrupt", "date_time"
    if fields[4] and not fits(fields[4], 32):
        return "corrupt", "event_list"
    return "clean", None


def test_real_lines_match_brute_force(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        lines = tables.hit_lines(spark, folder)
        parsed = parse_hit_lines(lines).select("file_name", "line_no", "line", "kind", "reason").collect()
        bad = [(r.line, r.kind, r.reason) for r in parsed if (r.kind, r.reason) != _brute_force(r.line_no, r.line)]
        assert not bad[:3]


def test_counts_add_up(spark, small_folder):
    lines = tables.hit_lines(spark, small_folder)
    counts = ingest.ingest_counts(lines).first()
    data_lines = lines.where((F.col("line_no") != 1) & (F.regexp_replace("line", "\r$", "") != "")).count()
    assert counts.corrupt_rows + counts.clean_rows == data_lines
    per_file = ingest.ingest_counts_by_file(lines).agg(F.sum("clean_rows"), F.sum("corrupt_rows")).first()
    assert (per_file[0], per_file[1]) == (counts.clean_rows, counts.corrupt_rows)


def test_corrupt_lines_do_not_depend_on_selected_columns(spark, small_folder):
    lines = tables.hit_lines(spark, small_folder)
    narrow = ingest.corrupt_hits(lines).count()
    wide = ingest.read_hits(lines).where(F.col("_corrupt_record").isNotNull()).select("referrer").count()
    assert narrow == wide == ingest.ingest_counts(lines).first().corrupt_rows


def test_csv_reader_on_raw_files_agrees(spark, small_folder, tmp_path):
    lines = tables.hit_lines(spark, small_folder).orderBy("file_name", "line_no").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, texts in by_file.items():
        with open(os.path.join(tmp_path, name), "w", newline="") as out:
            out.write("\n".join(texts) + "\n")
    from_files = read_hit_files(spark, str(tmp_path))
    clean_files = from_files.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    clean_lines = ingest.clean_hits(tables.hit_lines(spark, small_folder))
    assert sorted(clean_files.collect()) == sorted(clean_lines.collect())
    from_files.unpersist()
