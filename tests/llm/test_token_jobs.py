"""Token ids, word-piece counts and packing against the tokenizer and brute force."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicktrail.llm.packing import best_fit, improve, pack_documents, token_sequences
from clicktrail.llm.token_counts import WORD_END, PieceCounter, count_pieces, read_vocabulary

TEXTS = [None, "", " \n", "Hello, WORLD's  end", "été İstanbul ΟΔΟΣ ß", "a\x1cb\x85c d", "<|endoftext|> x<|startoftext|>", "don't 1234 😀😀 $$$", "schön " * 900]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_ids_are_the_tokenizers(spark, data_root, tokenizer_file):
    given = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).selectExpr("doc_id + 100 as doc_id", "text")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").unionAll(given)
    pieces = pack_documents(docs, tokenizer_file, 512).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text in docs.collect():
        own = sorted(by_doc.pop(doc_id), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == list(range(0, len(ids), 512))
        assert all(p.length == 512 for p in own[:-1])
    assert not by_doc
    for sequence in by_sequence.values():
        place = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == place
            place += p.length
        assert place <= 512
    joined = token_sequences(pack_documents(docs, tokenizer_file, 512)).collect()
    assert sum(len(r.ids) for r in joined) == 4 * sum(p.length for p in pieces)
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_local_search_empties_bins():
    # Best fit leaves three bins of 10 for these lengths; exchanges reach the least, two.
    lengths = [6, 3, 4, 4, 3]
    assert len(improve([[0, 1], [2, 3], [4]], lengths, 10)) == 2
    rng = random.Random(2)
    for _ in range(30):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(1, 200))]
        first = best_fit(lengths, 64)
        bins = improve([list(b) for b in first], lengths, 64)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 64 for b in bins) and len(bins) <= len(first)


def greedy_pieces(word, vocabulary):
    """Pieces of a word by trying the longest first."""
    rest, count = (*word, WORD_END), 0
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if "".join(rest[:n]) in vocabulary), None)
        if size is None:
            return 1
        rest, count = rest[size:], count + 1
    return count


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(4)
    for _ in range(150):
        word = lambda n: "".join(rng.choice("ab") for _ in range(rng.randint(1, n)))
        vocabulary = {word(5) + rng.choice(["", WORD_END]) for _ in range(rng.randint(1, 12))}
        counter = PieceCounter(sorted(vocabulary))
        for _ in range(40):
            text = word(12)
            assert counter.count(text) == greedy_pieces(text, vocabulary), (text, vocabulary)


def test_token_counts_of_odd_texts(spark, tokenizer_file):
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_words int")
    rows = {r.doc_id: (r.n_words, r.n_pieces) for r in count_pieces(docs, read_vocabulary(tokenizer_file)).collect()}
    assert rows[0] == rows[1] == rows[2] == (0, 0)
    assert rows[3] == (3, 5)  # hello | , | world | 's | end
    assert rows[8][0] == 900 and rows[8][1] % 900 == 0
    assert json.dumps(read_vocabulary(tokenizer_file)[:1])


def test_search_looks_beyond_many_sequences_that_allow_no_change():
    # Sequences of one 6 cannot help each other; two of them can take the place of the 5s, which fit together.
    lengths = [6] * 250 + [5, 3, 5, 3]
    bins = [[i] for i in range(250)] + [[250, 251], [252, 253]]
    better = improve(bins, lengths, 10)
    assert sorted(i for b in better for i in b) == list(range(254))
    assert max(sum(lengths[i] for i in b) for b in better) <= 10
    assert len(better) == 251
