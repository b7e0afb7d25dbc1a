"""The filter audit against applying the filters one after another."""

from __future__ import annotations

import os
import random
import re
from itertools import permutations

from clicktrail.llm.filter_audit import audit_filters, document_failures, neighbour_exchanges

FAILS = {
    "A": lambda t, words: len(words) < 50,
    "B": lambda t, words: 100 * len(set(words)) < 65 * len(words),
    "C": lambda t, words: 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
    "D": lambda t, words: bool(re.search(r"[#$%&*|]", t)),
}


def audit_by_brute_force(docs, labels):
    """Rows (part, order, step, ...) from (doc_id, text, source) and (doc_id, quality, toxic)."""
    firsts = {}
    for doc_id, text, _ in docs:
        known = firsts.setdefault(text or "", doc_id)
        firsts[text or ""] = doc_id if known is None else known if doc_id is None else min(known, doc_id)
    parts = {}
    for doc_id, text, source in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = {name for name, rule in FAILS.items() if rule(text or "", words)}
        fails |= {"E"} if firsts[text or ""] != doc_id else set()
        good = any(i == doc_id and q == 1 for i, q, _ in labels if i is not None)
        toxic = any(i == doc_id and t == 1 for i, _, t in labels if i is not None)
        parts.setdefault(source or "", []).append((fails, good, toxic))
    rows = {}
    for part, members in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                shapley[name] += len(gone)
                failing = sum(name in m[0] for m in members)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(m[0] == {name} for m in members),
                    sum(m[1] for m in gone), sum(m[2] for m in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def check(spark, docs, labels):
    found = [tuple(r) for r in audit_filters(document_failures(docs, labels)).collect()]
    rows = [(r.doc_id, r.text, r.source) for r in docs.collect()]
    assert {r[:3]: r[3:] for r in found} == audit_by_brute_force(rows, [(r.doc_id, r.quality, r.toxic) for r in labels.collect()])
    assert len(found) == 600 * len({r[2] or "" for r in rows})


def test_audit_of_documents_equals_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    check(spark, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


def test_audit_of_odd_rows(spark):
    # Made-up texts: few different ones, so copies are many; rows without id, text or source, repeated rows and labels.
    rng = random.Random(4)
    texts = [None, "", " \n", "AB cd", "a " * 60, " ".join(f"w{i}" for i in range(60)), "50 % " + " ".join(f"x{i}" for i in range(55)), "é" * 30_000]
    rows = [(rng.choice([None, *range(40)]), rng.choice(texts), rng.choice(["s", "t", None, ""]), "clash") for _ in range(120)]
    docs = spark.createDataFrame(rows + [(500, texts[5], "s", "x")] * 3, "doc_id long, text string, source string, failed string")
    labels = spark.createDataFrame([(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(30)] + [(3, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    check(spark, docs, labels)
    assert audit_filters(document_failures(docs.limit(0), labels)).count() == 0


def test_every_order_comes_up_once():
    for count in range(1, 7):
        order, seen = list(range(count)), {tuple(range(count))}
        for place in neighbour_exchanges(count):
            order[place : place + 2] = reversed(order[place : place + 2])
            seen.add(tuple(order))
        steps = sum(1 for _ in neighbour_exchanges(count))
        assert len(seen) == steps + 1 == len(list(permutations(range(count))))
