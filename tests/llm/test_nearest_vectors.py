"""Top inner products against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from clicktrail.llm import nearest_vectors
from clicktrail.llm.nearest_vectors import top_inner_products


@pytest.mark.parametrize("blocks", [(16_384, 1_024, 2_048), (40, 7, 25)])
def test_results_equal_brute_force(spark, monkeypatch, blocks):
    for name, size in zip(("CANDIDATE_BLOCK", "QUERY_BLOCK", "STEP"), blocks, strict=True):
        monkeypatch.setattr(nearest_vectors, name, size)
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(300, 8)) * 6)
    vectors[200:260] = vectors[5]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [1.0, None] + [0.0] * 6), (1020, [float("nan")] * 8), (1030, [float("inf")] * 8), (None, [1.0] * 8), (1040, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>")
    found = {}
    for r in top_inner_products(table, "vec_id % 10 = 0", 20).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:20]
        assert found.pop(q) == {n: (i, int(-s)) for n, (s, i) in enumerate(best, 1)}
    assert not found


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, vector array<double>")
    assert [tuple(r) for r in top_inner_products(table, "vec_id = 0").collect()] == [(0, 1, 1, 2)]
    assert top_inner_products(table.limit(0), "vec_id = 0").count() == 0


def test_repeated_rows_are_vectors_of_their_own(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(np.floor(rng.normal(size=(60, 6)) * 9))] * 2 + [(60, [1e6] * 6)]
    found = [tuple(r) for r in top_inner_products(spark.createDataFrame(rows, "vec_id bigint, vector array<double>"), "vec_id % 5 = 0").collect()]
    want = []
    for n, (q, query) in enumerate(rows):
        if q % 5 == 0:
            best = sorted((-int(np.dot(query, v)), i) for m, (i, v) in enumerate(rows) if m != n)[:20]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(found) == sorted(want)
