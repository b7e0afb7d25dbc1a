"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is bound into one
vector by permuting its letters' vectors by their place and multiplying them; a text is the
sum of its n-gram vectors; a language is the sum of its texts.  A document gets the language
whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.storage import judge_rows, replace_text, stored
from clicktrail.operators.joins import broadcast_if_small
from clicktrail.sources.tables import read_table

DIMENSIONS = 1024
# a-z have vectors of their own; other letters share 69 by code point, so that the letters of
# one alphabet, which lie together, differ.  Code 0 is any run of other characters.
OTHER_LETTERS = 69
CODES = 27 + OTHER_LETTERS
UNKNOWN = "und"
# A text is in a learned language if its cosine is at least two thirds of what 95 of 100
# training texts of its variety reach; fewer texts than this many set no limit.
LEAST_SHARE, LEAST_QUANTILE, LEAST_TEXTS = 2 / 3, 0.05, 20
VARIETIES = 32


class Profiles(NamedTuple):
    """Languages and their vectors (one row each), scaled to length 1.

    ``least`` has the cosine that a text in the language exceeds, by the text's variety.
    """

    languages: list[str]
    vectors: np.ndarray
    least: np.ndarray


@cache
def _letter_codes() -> np.ndarray:
    codes = np.zeros(0x110000, dtype=np.int32)
    letters = np.array([c for c in range(0x80, 0x110000) if chr(c).isalpha()])
    codes[letters] = 27 + letters % OTHER_LETTERS
    for first in ("a", "A"):
        codes[ord(first) : ord(first) + 26] = np.arange(1, 27)
    return codes


class _NgramVectors:
    """Vectors of the n-grams met so far, at most ``LIMIT`` at a time."""

    LIMIT = 60_000

    def __init__(self) -> None:
        letters = np.random.default_rng(5).integers(0, 2, (CODES, DIMENSIONS), dtype=np.int8) * 2 - 1
        self.places = [np.roll(letters, place, axis=1) for place in (2, 1, 0)]
        self.clear()

    def clear(self) -> None:
        self.rows = np.full(CODES**3, -1, dtype=np.int32)
        self.table = np.empty((4096, DIMENSIONS), dtype=np.int8)
        self.used = 0

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        new = codes[self.rows[codes] < 0]
        if self.used + len(new) > self.LIMIT:
            self.clear()
            new = codes
        while self.used + len(new) > len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        first, second, third = self.places
        self.table[self.used : self.used + len(new)] = (
            first[new // CODES**2] * second[new // CODES % CODES] * third[new % CODES]
        )
        self.rows[new] = np.arange(self.used, self.used + len(new))
        self.used += len(new)
        return self.table[self.rows[codes]]


_ngram_vectors = cache(_NgramVectors)


def _forget_ngrams() -> None:
    """Free the n-gram vectors of a Python worker whose task is through."""
    _ngram_vectors.cache_clear()


def _ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """The distinct n-grams of a whole text and their counts, or None if it has no letter."""
    if not text:
        return None
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = np.concatenate([[0], _letter_codes()[points], [0]])
    letters = letters[(letters > 0) | np.append(letters[1:] > 0, True)]
    if len(letters) < 3:
        return None
    return np.unique((letters[:-2] * CODES + letters[1:-1]) * CODES + letters[2:], return_counts=True)


def _variety(counts: np.ndarray) -> int:
    """The binary logarithm of the number of n-grams that make up a text, repetitions aside.

    A text of few n-grams, short or repetitive, is less like its language than a varied one.
    """
    return int(np.log2(counts.sum(dtype=float) ** 2 / np.square(counts, dtype=float).sum()))


def _bundled(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for i in range(0, len(codes), 8192):
        total += counts[i : i + 8192].astype(np.float32) @ _ngram_vectors()(codes[i : i + 8192]).astype(np.float32)
    return total


def text_vector(text: str | None) -> np.ndarray | None:
    """The bundled n-gram vectors of a whole text, or None if it has no letter."""
    found = _ngrams(text)
    return None if found is None else _bundled(*found)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _language_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text, copies in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "copies")), strict=True):
            if (vector := text_vector(text)) is not None:
                sums[lang] = sums.get(lang, 0) + _scaled(vector) / copies
    _forget_ngrams()
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([v.astype(float).tolist() for v in sums.values()], pa.list_(pa.float64()))],
        names=["lang", "vector"],
    )


def _training_cosines(batches: Iterator[pa.RecordBatch], sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Cosines of training texts, and of ever longer beginnings of them, with the rest of their language."""
    for batch in batches:
        rows = []
        for lang, text, key in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "hash")), strict=True):
            if (found := _ngrams(text)) is None:
                continue
            whole = _bundled(*found)
            rest = _scaled(sums[lang] - _scaled(whole))
            rows.append((lang, key, len(text), _variety(found[1]), float(rest @ _scaled(whole))))
            for length in (2**k for k in range(3, len(text).bit_length()) if 2**k < len(text)):
                if (found := _ngrams(text[:length])) is not None:
                    rows.append((lang, key, length, _variety(found[1]), float(rest @ _scaled(_bundled(*found)))))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["lang", "hash", "length", "variety", "cosine"]
        )
    _forget_ngrams()


def _least_cosines(texts: DataFrame, sums: dict[str, np.ndarray]) -> np.ndarray:
    """Limits by language and variety; where a language has too few texts, that of all languages."""
    shared = texts.sparkSession.sparkContext.broadcast(sums)
    cosines = texts.mapInArrow(
        lambda batches: _training_cosines(batches, shared.value), "lang string, hash bigint, length bigint, variety int, cosine double"
    )
    cosines = cosines.groupBy("lang", "hash", "length").agg(F.max("variety").alias("variety"), F.max("cosine").alias("cosine"))
    low = F.percentile_approx("cosine", LEAST_QUANTILE).alias("low")
    rows = cosines.rollup("variety", "lang").agg(low, F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS).collect()
    found = {(r["lang"], r["variety"]): max(0.0, r["low"] * LEAST_SHARE) for r in rows}
    together = [0.0]
    for variety in range(VARIETIES):
        together.append(found.get((None, variety), together[-1]))
    return np.array([[found.get((lang, k), together[k + 1]) for k in range(VARIETIES)] for lang in sorted(sums)])


def training_texts(labelled: DataFrame) -> DataFrame:
    """Every labelled text with its ``hash`` and the number of its ``copies`` in that language.

    Only hashes are counted, so texts need not be shuffled to find their copies.
    """
    hashed = labelled.where("lang is not null and text is not null").select("lang", F.xxhash64("text").alias("hash"), "text")
    copies = stored(hashed.groupBy("lang", "hash").agg(F.count("*").alias("copies")).where("copies > 1"), "text_copies")
    return hashed.join(broadcast_if_small(copies), ["lang", "hash"], "left").select(
        "lang", "hash", "text", F.coalesce("copies", F.lit(1)).alias("copies")
    )


def train_profiles(labelled: DataFrame, limits: bool = False) -> Profiles:
    """Learn a vector per language from every ``text`` with a non-null ``lang``.

    Copies of a text count as one.  The driver receives one vector per language and task.  With
    ``limits`` the same texts also tell how near to its language a text has to be; without, any
    cosine above 0 will do.
    """
    texts = training_texts(labelled)
    sums: dict[str, np.ndarray] = {}
    for row in texts.mapInArrow(_language_sums, "lang string, vector array<double>").toLocalIterator():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["vector"])
    languages = sorted(sums)
    vectors = _scaled(np.array([sums[x] for x in languages]).reshape(-1, DIMENSIONS)).astype(np.float32)
    least = _least_cosines(texts, sums) if limits and sums else np.zeros((len(languages), VARIETIES))
    return Profiles(languages, vectors, least)


def _predict(texts: list[str | None], profiles: Profiles) -> list[pa.Array]:
    found, scores, learned = [], [], []
    for text in texts:
        ngrams = _ngrams(text)
        if ngrams is None or not profiles.languages:
            found.append(UNKNOWN)
            scores.append(0.0)
            learned.append(False)
            continue
        cosines = profiles.vectors @ _scaled(_bundled(*ngrams))
        best = int(np.argmax(cosines))
        found.append(profiles.languages[best])
        scores.append(float(np.clip(cosines[best], 0, 1)))
        learned.append(bool(cosines[best] > profiles.least[best, _variety(ngrams[1])]))
    return [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(learned, pa.bool_())]


def predict_languages(texts: DataFrame, profiles: Profiles) -> DataFrame:
    """Replace the column ``text`` by ``lang_pred`` and ``score``, the cosine cut to 0 to 1.

    Every whole text is read.  A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double"
    return replace_text(texts, lambda found: _predict(found, shared.value)[:2], schema, _forget_ngrams)


def learned_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Whole rows of ``docs`` as ``row``, with ``lang_pred``, ``score`` and ``learned``.

    The first two are as in ``predict_languages``; ``learned`` says whether the text is near
    enough to that language.
    Texts of a few letters are like no language in particular and pass with almost any cosine.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double, learned boolean"
    return judge_rows(docs, lambda found: _predict(found, shared.value), schema, _forget_ngrams)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def languages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    profiles = train_profiles(docs.where(~held_out(4, 2)))
    texts = docs.select("doc_id", held_out(4, 2).alias("held_out"), "text")
    return predict_languages(texts, profiles)
