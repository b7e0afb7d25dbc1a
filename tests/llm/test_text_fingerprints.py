"""Fingerprints tell equal texts, the share of a text that was kept, and where it was edited."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm.text_fingerprints import PASSAGE, changed_spans, fingerprint, fingerprint_versions, likeness


def made_up_text(rng, words):
    return "".join(f"{''.join(rng.choices('abcdefgh', k=rng.randint(2, 9)))}{rng.choice([' ', ' ', ' ', '. ', ', ', '.' + chr(10)])}" for _ in range(words))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab é\n\t.,;!😀", max_size=200), st.text(alphabet="ab é\n\t.,;!😀", max_size=200))
def test_passages_cover_the_text_and_roots_tell_equality(one, other):
    assert "".join(PASSAGE.findall(one)) == one
    assert (fingerprint(one).split("/")[0] == fingerprint(other).split("/")[0]) == (one == other)
    assert 0 <= likeness(fingerprint(one), fingerprint(other)) <= 1
    assert changed_spans(one, one) == []


def test_likeness_follows_the_share_that_was_kept():
    rng = random.Random(5)
    for words in (60, 400, 4000, 40_000):
        text, other = made_up_text(rng, words), made_up_text(rng, words)
        assert likeness(fingerprint(text), fingerprint(other)) < 0.1
        for share in (0.5, 0.9):
            kept = int(len(text) * share)
            found = likeness(fingerprint(text), fingerprint(text[:kept] + other[kept:]))
            assert abs(found - share) < 0.15, (words, share, found)
        assert len(fingerprint(text)) < 1000


def test_differing_branches_locate_an_edit():
    rng = random.Random(6)
    text = made_up_text(rng, 5000)
    edited = text[:12_000] + "INSERTED WORDS. " + text[12_000:]
    spans = changed_spans(text, edited)
    assert len(spans) == 1 and spans[0][0] <= 12_000 and spans[0][1] >= 12_016 and spans[0][1] - spans[0][0] < 200
    assert changed_spans("", "all new") == [(0, 7)]


def test_odd_rows(spark):
    long = "no marks " * 100_000
    rows = [(None, ["a", None]), ("a", ["a"]), ("a", ["a"]), ("b", None), ("", []), (long, [long + "x"])]
    texts = spark.createDataFrame([(t, v, "mine", 7) for t, v in rows], "text string, versions array<string>, fingerprint string, given_text int")
    found = fingerprint_versions(texts.drop("given_text"), locate=True).collect()
    assert [[v.likeness for v in r.versions] if r.versions is not None else None for r in found[:5]] == [[0.0, 1.0], [1.0], [1.0], None, []]
    assert found[5].versions[0].likeness > 0.9 and found[5].versions[0].changed[0].end == len(long) + 1
    assert found[0].fingerprint == found[4].fingerprint and found[1].fingerprint == found[2].fingerprint
    assert fingerprint_versions(texts.drop("given_text").limit(0)).count() == 0
