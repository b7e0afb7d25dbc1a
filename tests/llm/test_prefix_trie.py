"""The prefix trie against a plain Python one, and subtree totals of trees of odd shapes."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clicktrail.llm.prefix_trie import prefix_trie
from clicktrail.llm.tree_totals import subtree_totals

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, key int"


def trie_by_brute_force(rows, ids):
    talks = {c: [] for c in ids}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            talks[c].append((role or "", text or ""))
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(c)
    found = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(m) == len(node) + 1 for m in below),
            len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


@pytest.mark.parametrize("rows_per_chunk", [3, 2_000_000])
def test_trie_equals_brute_force(spark, rows_per_chunk):
    # Made-up turns from few words, so beginnings are shared; one long conversation, ties, nulls and repeated rows.
    rng = random.Random(11)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["a", "bé", "", None]), "x", 1) for c in range(60) for t in range(rng.randint(0, 4))]
    rows += [(70, t, "user", "on" if t < 30 else "off", "x", 1) for t in range(70)] + [(71, t, "user", "on", "x", 1) for t in range(40)]
    rows += [(5000 + i, 0, "user", "hi", "x", 1) for i in range(50)] + [(80, None, "user", "z", "x", 1), (80, 0, None, "y", "x", 1), (80, 0, None, "x", "x", 1)] * 2
    rows += [(None, 0, "user", "nobody", "x", 1)]
    ids = sorted({*range(60), 70, 71, 80, 90, *range(5000, 5050)})
    rng.shuffle(rows)
    trie = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id bigint"), rows_per_chunk=rows_per_chunk)
    found = [tuple(r) for r in trie.collect()]
    assert {(r[0], r[1]): r[2:] for r in found} == trie_by_brute_force(rows, ids)
    assert len({r[:2] for r in found}) == len(found)


def test_no_conversations_have_no_root(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty, empty).count() == 0


def test_totals_of_chains_stars_and_bushes(spark):
    rng = random.Random(2)
    parents = {0: None, 1000: None}
    parents |= {i: i - 1 for i in range(1, 150)} | {1000 + i: 1000 for i in range(1, 40)}
    parents |= {2000 + i: rng.choice([0, 149, 1001, *range(2000, 2000 + i)]) for i in range(150)}
    depth, want = {}, dict.fromkeys(parents, 0)
    for node, parent in parents.items():
        depth[node] = 0 if parent is None else depth[parent] + 1
        above = node
        while above is not None:
            want[above] += node % 7
            above = parents[above]
    rows = [(n, p, depth[n], n % 7) for n, p in parents.items()]
    totals = subtree_totals(spark.createDataFrame(rows, "id long, parent long, depth long, v long"), ["v"])
    assert {r.id: r.v for r in totals.collect()} == want
    assert totals.agg(F.count("*")).first()[0] == len(parents)
