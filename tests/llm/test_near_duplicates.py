"""Near-duplicate groups against brute force over word sets."""

from __future__ import annotations

import random
import re

import pytest

from clicktrail.llm.components import connected_components
from clicktrail.llm.near_duplicates import near_duplicates


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def groups_by_brute_force(rows, size, percent=80):
    sets = {i: shingle_set(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def made_up_rows():
    """Made-up texts: copies, chains of edited copies, short, blank and shared-passage texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(5))
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d", "A B\tc\nd", "\x1cx y\x1f z w"]
    shared = [word() for _ in range(60)]
    for _ in range(12):
        words = [word() for _ in range(rng.randint(20, 90))]
        for _ in range(8):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(shared + [word() for _ in range(25)]))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_brute_force(spark, size):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id bigint, text string, node bigint, bands string")
    result = near_duplicates(docs, shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result} == groups_by_brute_force(rows, size)
    assert len(result) == len(rows)


def test_repeated_rows_and_null_ids_are_returned(spark):
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f")], "doc_id bigint, text string")
    result = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in result].count((7, 7, True)) == 2
    assert (None, None, True) in [(r.doc_id, r.component_id, r.kept) for r in result]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_lose_no_link(spark):
    # Made-up texts in threes: the first is just similar enough to the others, which differ from each other.
    rng = random.Random(8)
    words = lambda n: [f"w{rng.getrandbits(40)}" for _ in range(n)]
    rows = []
    for first in range(0, 1200, 3):
        text = words(93)
        rows += [(first + i, " ".join(t)) for i, t in enumerate((text, text[:-10] + words(10), words(10) + text[10:]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    result = near_duplicates(docs.unionAll(docs), shingle_words=4).collect()
    expected = groups_by_brute_force(rows, 4)
    assert len(result) == 2 * len(rows)
    assert len({r.doc_id for r in result if (r.n_shingles, r.component_id, r.kept) != expected[r.doc_id]}) == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).selectExpr("id as u", "id + 1 as v")
    assert {r.component for r in connected_components(chain).collect()} == {1}
