"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from clicktrail.plans import (
    hits,
    report,
)

TABLES = ("hits", "hit_lines", "feed_files", "own_hosts")


def _norm(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: [(v is None, str(v)) for v in r])


@pytest.fixture(scope="module", params=["small", "odd"])
def folder_and_duckdb(request, small_folder, odd_folder):
    folder = small_folder if request.param == "small" else odd_folder
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


def test_report_keeps_its_order(spark, small_folder):
    """The report's rows arrive in revenue order (NULLs last), then domain and keyword."""
    rows = report.search_revenue_report_from_tables(spark, small_folder).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW hits AS SELECT * FROM read_parquet('{small_folder}/hits.parquet')")
    want = con.execute(report.SEARCH_REVENUE_REPORT_SQL).fetchall()
    assert [tuple(_norm(v) for v in r) for r in rows] == [tuple(_norm(v) for v in r) for r in want]
