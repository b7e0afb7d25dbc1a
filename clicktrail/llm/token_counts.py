"""Number of word pieces of whole texts, by a linear longest-match automaton.

Greedy longest match cuts a word into the longest vocabulary piece at each place.  A trie of
the vocabulary whose nodes know how many pieces are complete once the next letter does not
fit, and where matching then goes on, counts them in one pass over the word's bytes without
building any piece.
"""

from __future__ import annotations

import json
import os
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm.storage import replace_text
from clicktrail.sources.tables import read_table

WORD_END = "</w>"
# Words with their counts that one Python worker keeps, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 1_000_000, 64
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceCounter:
    """The automaton of a vocabulary whose word-final pieces end in ``WORD_END``."""

    END = 256
    ROOT = 0

    def __init__(self, vocabulary: list[str]):
        letters = byte_letters()
        self.next: dict[int, int] = {}
        whole = [False]
        order: list[tuple[int, int]] = []  # parent and symbol of every node, parents first
        for piece in vocabulary:
            final = piece.endswith(WORD_END)
            symbols = [letters[c] for c in (piece.removesuffix(WORD_END) if final else piece)] + [self.END] * final
            node = self.ROOT
            for symbol in symbols:
                key = node << 9 | symbol
                if key not in self.next:
                    self.next[key] = len(whole)
                    whole.append(False)
                    order.append((node, symbol))
                node = self.next[key]
            whole[node] = True
        self.link = [-1] * len(whole)  # where matching goes on; -1: the word can't be cut
        self.popped = [0] * len(whole)  # pieces that are complete by then
        depth = [0] * len(whole)
        for node, (parent, _) in enumerate(order, 1):
            depth[node] = depth[parent] + 1
        for node in sorted(range(1, len(whole)), key=depth.__getitem__):
            parent, symbol = order[node - 1]
            if whole[node]:
                self.link[node], self.popped[node] = self.ROOT, 1
                continue
            state, count = self.link[parent], self.popped[parent]
            while state >= 0 and state << 9 | symbol not in self.next:
                count += self.popped[state]
                state = self.link[state]
            if state >= 0:
                self.link[node], self.popped[node] = self.next[state << 9 | symbol], count

    def count(self, word: str) -> int:
        """Pieces of one word; a word that can't be cut into pieces counts as one."""
        node, total = self.ROOT, 0
        step, link, popped = self.next, self.link, self.popped
        for symbol in [*word.encode(), self.END]:
            while (following := step.get(node << 9 | symbol)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = following
        while node != self.ROOT:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return total


@cache
def _counter(vocabulary: str) -> tuple[PieceCounter, dict[str, int]]:
    return PieceCounter(json.loads(vocabulary)), {}


def _counts(texts: list[str | None], vocabulary: str) -> list[pa.Array]:
    counter, known = _counter(vocabulary)
    words_of, pieces_of = [], []
    for text in texts:
        words = (text or "").lower().split()
        total = 0
        for word in words:
            if (pieces := known.get(word)) is None:
                pieces = sum(map(counter.count, _PARTS.findall(word)))
                if len(word) <= REMEMBERED_LENGTH:
                    known[word] = pieces
            total += pieces
        if len(known) > REMEMBERED:
            known.clear()
        words_of.append(len(words))
        pieces_of.append(total)
    return [pa.array(words_of, pa.int64()), pa.array(pieces_of, pa.int64())]


def count_pieces(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace the column ``text`` by ``n_words`` and ``n_pieces``, counted over whole texts.

    Words are separated by white space and compared in lower case; letters, single digits and
    other characters within a word are cut apart first.  A null text has no words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(json.dumps(vocabulary))
    return replace_text(texts, lambda found: _counts(found, shared.value), "n_words bigint, n_pieces bigint")


def read_vocabulary(tokenizer_file: str) -> list[str]:
    """The pieces of a public tokenizer's JSON file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return list(json.load(file)["model"]["vocab"])


def token_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return count_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
