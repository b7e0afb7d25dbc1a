"""Language identification, toxicity, benchmark search and quotation linking."""

from __future__ import annotations

import os
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicktrail.llm.decontamination import contained_items, without_benchmark_items
from clicktrail.llm.language_id import languages_from_tables, predict_languages, text_vector, train_profiles, training_texts
from clicktrail.llm.quotations import link_quotations
from clicktrail.llm.toxicity import fit_toxicity, score_toxicity, toxicity_from_tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_held_out_languages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = languages_from_tables(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_languages_of_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    profiles = train_profiles(labelled)
    assert profiles.languages == ["de", "en"]
    texts = spark.createDataFrame([(None, 1), ("", 2), ("12 !?", 3), ("THE DOG", 4), ("кот", 5)], "text string, score int")
    rows = predict_languages(texts, profiles).collect()
    assert [r.lang_pred for r in rows[:4]] == ["und", "und", "und", "en"] and len(rows) == 5
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in predict_languages(texts, train_profiles(labelled.limit(0))).collect()} == {"und"}


def test_documents_in_no_learned_language_are_dropped(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Made-up texts: a script and a language that no document has, and random letters.
    rng = random.Random(3)
    letters = [" ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n)) for n in (30, 300)]
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью."
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swojej godności i swoich praw. Są oni obdarzeni rozumem."
    rows = [(-i, text, lang, None, None) for i, text in enumerate([*letters, russian, polish], 1) for lang in (None, "en")]
    kept = corpus_pipeline.in_a_known_language(spark, docs.unionAll(spark.createDataFrame(rows, docs.schema)), folder)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.995 * docs.count()


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = toxicity_from_tables(spark, folder).where("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    toxic, plain = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    better = sum((a > b) + 0.5 * (a == b) for a in toxic for b in plain) / len(toxic) / len(plain)
    assert better > 0.88
    assert sum(s >= 0.5 for s in plain) / len(plain) < 0.03


def test_toxicity_of_odd_texts(spark):
    texts = spark.createDataFrame([(None,), ("",), ("1 2",), ("a word",)], "text string")
    for model in (fit_toxicity([], []), fit_toxicity(["one two"] * 30 + [None], [0, 1] * 15 + [0])):
        assert all(0 <= r.score <= 1 for r in score_toxicity(texts, model).collect())


def shingles(text):
    words = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_contained_items_equal_brute_force(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    long = " ".join(f"w{i}" for i in range(300))
    half = " ".join(f"w{i}" for i in range(150))
    docs = docs.unionAll(spark.createDataFrame([(-1, "x " + long.upper() + " y"), (-2, half), (-3, None), (-4, "two words"), (None, long)], docs.schema))
    items = items.select("item_id", "text").unionAll(spark.createDataFrame([(900, long), (901, None), (902, "Two, words"), (903, long)], "item_id bigint, text string"))
    expected = set()
    sets = [(r.item_id, shingles(r.text)) for r in items.collect()]
    for doc_id, text in docs.collect():
        own = shingles(text)
        expected |= {(doc_id, i, len(s & own), len(s)) for i, s in sets if s and len(s & own) * 100 >= 80 * len(s)}
    found = [tuple(r) for r in contained_items(docs, items).collect()]
    assert set(found) == expected and len(found) == len(expected)
    kept = without_benchmark_items(docs, items)
    assert kept.count() == docs.count() - len({d for d, *_ in expected})
    assert kept.where("doc_id is null").count() == 0
    assert contained_items(docs, items.limit(0)).count() == 0


def test_every_item_of_one_shingle_is_found(spark):
    words = [f"w{i}" for i in range(12_000)]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")
    items = spark.createDataFrame([(i, " ".join(words[i : i + 5])) for i in range(0, 11_990, 3)], "item_id bigint, text string")
    assert contained_items(docs, items).count() == items.count()


def test_training_texts_are_different_and_bounded(spark):
    rows = [("en", f"text {i % 50}") for i in range(5000)] + [("de", "one"), ("de", "one"), (None, "x"), ("fr", None)]
    chosen = training_texts(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert len(chosen) == 5002 and len({(r.lang, r.text) for r in chosen}) == 51
    assert {(r.lang, r.copies) for r in chosen} == {("en", 100), ("de", 2)}


def test_every_labelled_text_is_learned_from(spark):
    texts = [f"{i:b}".replace("0", "dog ").replace("1", "cat") for i in range(2000)]
    vectors = np.array([text_vector(t) for t in texts])
    total = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).sum(axis=0)
    found = train_profiles(spark.createDataFrame([("en", t) for t in texts * 2], "lang string, text string"))
    assert np.allclose(found.vectors[0], total / np.linalg.norm(total), atol=1e-5)


def test_quotes_order_messages(spark):
    # Made-up mails: 5 answers 3, which answers 1; 6 quotes a text unknown here.
    first, second = "Shall we meet?", "Yes, at  noon.\n> Shall we meet?"
    third = "Fine.\r\n> yes, at noon.\r\n> > Shall we meet?"
    rows = [(1, first), (2, first), (3, second), (5, third), (6, "No.\n> Who?"), (7, "Why?\n> Fine."), (8, None), (9, "> "), (None, "Hm")]
    found = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert {k: (r.conversation_id, r.position, r.reply_to) for k, r in found.items()} == {
        1: (1, 0, None), 2: (2, 0, None), 3: (1, 1, 1), 5: (1, 2, 3), 6: (6, 0, None), 7: (1, 3, 5), 8: (8, 0, None), 9: (9, 0, None), None: (None, 0, None),
    }
    assert (found[5].text, found[8].text, found[9].text) == ("Fine.", "", "")


def test_cut_quotes_stay_in_their_conversation(spark):
    # Made-up mails of two conversations that both say "Thanks."; quotes deeper than two levels are cut.
    def talk(first: int, words: list[str]) -> list[tuple[int, str]]:
        marked = [[("> " * depth) + w for depth, w in enumerate(reversed(words[max(0, i - 2) : i + 1]))] for i in range(len(words))]
        return [(first + i, "\n".join(lines)) for i, lines in enumerate(marked)]

    rows = talk(10, ["Lunch?", "Yes.", "Where?", "Thanks.", "Bye."]) + talk(20, ["Report?", "Sent.", "Got it.", "Thanks.", "Welcome.", "Done."])
    found = link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.position) for r in found} == {i: (i // 10 * 10, i % 10) for i, _ in rows}


def test_single_passages_find_their_message(spark):
    # Made-up mails: 3 and 4 quote a paragraph and a line of 2, 5 two passages apart, 6 a paragraph with
    # other line breaks; 7 quotes a greeting and much that nobody here said.
    long = "Hello,\n\nthe report is late.\nIt needs a table.\n\nShall we meet\non Monday?\n\nBye"
    rows = [
        (1, "Hello,\n\nlunch?"), (2, long), (3, "Yes.\n> Shall we meet\n> on Monday?"), (4, "Which?\n> It needs a table."),
        (5, "> Hello,\nHi.\n> the report is late.\nI know."), (6, "No.\n> shall we  meet on\n> Monday?"),
        (7, "Why?\n> Hello,\n>\n> one\n>\n> two"), (8, "Where?\n> lunch?"),
    ]
    found = link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert {r.message_id: r.reply_to for r in found} == {1: None, 2: None, 3: 2, 4: 2, 5: 2, 6: 2, 7: None, 8: 1}


def test_rows_without_an_id_or_with_the_same_one_are_judged_by_their_text(spark, folder):
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    # Made-up texts: copies without an id, under one id and under two, and a text of its own under a used id.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(None, a), (None, a), (7, b), (7, b), (9, c), (None, c), (8, c), (7, d), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, text, "en", None, None) for i, text in rows], schema)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(None, a), (7, b), (8, c), (7, d), (None, None), (None, None)], key=str
    )


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(10**6, "123 456", "en", "made up", 7), (10**6 + 1, None, None, None, None)], docs.schema)
    kept = docs.unionAll(odd)
    # Columns that the stages' own results could be mixed up with.
    kept = kept.selectExpr("*", "'mine' as lang_pred", "'mine' as secret_spans", "1 as row", "2 as key")
    docs = kept
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
        assert 0.7 * before.count() < kept.count() <= before.count()
    assert kept.where("doc_id >= 1000000").count() == 0
    assert kept.where("lang_pred <> 'mine' or secret_spans <> 'mine' or row <> 1 or key <> 2").count() == 0
