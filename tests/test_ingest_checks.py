"""Manifest check, late hits and quarantine against brute-force Python over the lines."""

from __future__ import annotations

import datetime

from test_hit_files import _brute_force

from clicktrail.plans import ingest
from clicktrail.sources.hit_files import parse_hit_lines
from clicktrail.sources import tables


def _lines_and_manifest(spark, folder):
    lines = tables.hit_lines(spark, folder)
    manifest = tables.feed_files(spark, folder)
    return lines, manifest, lines.collect(), {r.file_name: r for r in manifest.collect()}


def test_manifest_check(spark, small_folder):
    lines, manifest, rows, announced = _lines_and_manifest(spark, small_folder)
    actual, corrupt = {}, {}
    for r in rows:
        kind, _ = _brute_force(r.line_no, r.line)
        actual.setdefault(r.file_name, 0)
        corrupt.setdefault(r.file_name, 0)
        if kind in ("clean", "corrupt"):
            actual[r.file_name] += 1
        if kind == "corrupt":
            corrupt[r.file_name] += 1
    want = {}
    for name in set(actual) | set(announced):
        declared = announced[name].declared_rows if name in announced else None
        n = actual.get(name, 0)
        if name not in actual:
            status = "missing"
        elif name not in announced:
            status = "unannounced"
        elif declared is None:
            status = "no_count"
        else:
            status = "short" if n < declared else "long" if n > declared else "ok"
        want[name] = (declared, n, corrupt.get(name, 0), status)
    got = {r.file_name: (r.declared_rows, r.actual_rows, r.corrupt_rows, r.status)
           for r in ingest.manifest_check(lines, manifest).collect()}
    assert got == want


def test_late_hits_by_file(spark, small_folder):
    lines, manifest, rows, announced = _lines_and_manifest(spark, small_folder)
    clean = {(r.file_name, r.line_no): r for r in parse_hit_lines(lines).where("kind = 'clean'").collect()}
    want = {}
    for (name, _), r in clean.items():
        if name not in announced or r.hit_time_gmt is None:
            continue
        day = datetime.datetime.fromtimestamp(r.hit_time_gmt, datetime.timezone.utc).date()
        feed_day = announced[name].feed_date
        if day < feed_day:
            late, first, most = want.get(name, (0, None, 0))
            first = r.hit_time_gmt if first is None else min(first, r.hit_time_gmt)
            want[name] = (late + 1, first, max(most, (feed_day - day).days))
    got = {r.file_name: (r.late_rows, r.earliest_late, r.max_days_late)
           for r in ingest.late_hits_by_file(lines, manifest).collect()}
    assert got == want


def test_quarantine_reasons(spark, small_folder):
    lines = tables.hit_lines(spark, small_folder)
    want = {}
    for r in lines.collect():
        kind, reason = _brute_force(r.line_no, r.line)
        if kind == "corrupt":
            want[(r.file_name, r.line_no)] = (reason, r.line)
    got = {(r.file_name, r.line_no): (r.reason, r.raw) for r in ingest.hit_file_quarantine(lines).collect()}
    assert got == want
