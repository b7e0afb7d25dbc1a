"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text.  The other has the same content behind a part
trained on what recurs in toxic texts but hardly in ordinary ones.  A window of words that
compresses better with the second holds something of that part; any other window compresses
alike with both, because the shared content lies at the same distance.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.language_id import held_out
from clicktrail.llm.storage import replace_text
from clicktrail.operators.ranking import top_k_per_group
from clicktrail.sources.tables import read_table

WINDOW_WORDS = 8
LEVEL = 6
ORDINARY_BYTES = 16_384
TOXIC_BYTES = 2_048
TRAINING_TEXTS = 3_000
# The ordinary dictionary learns from one in this many runs of 32 words, spread over whole texts.
# Learning from all runs found no better model: held-out AUC 0.88 instead of 0.91, F1 0.69
# instead of 0.67 (825 texts, 97 of them toxic).
RUN_STEP = 8
# A run of letters is characteristic if toxic training texts have it in this many different
# places, at this many times its share in ordinary ones.
RUN_LETTERS = 5
LEAST_PLACES, LEAST_RATIO = 8, 8

_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    """Contents of both dictionaries and the weights of a text's features (constant last)."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


@cache
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _windows(words: list[str]) -> list[bytes]:
    return [f" {' '.join(words[i : i + WINDOW_WORDS])} ".encode() for i in range(0, len(words), WINDOW_WORDS)]


def _features(words: list[str], ordinary: bytes, toxic: bytes) -> np.ndarray:
    """What the windows' compression distances say about a text, each number about 0 to 1."""
    plain, other = _compressor(ordinary).compress, _compressor(toxic).compress
    gains = np.array([len(plain(w)) - len(other(w)) for w in _windows(words)] or [0])
    top = np.maximum(np.sort(gains)[::-1][:3], 0)
    high = (gains >= 3).sum()
    return np.array([top[0] / 8, top.sum() / 24, np.log1p(high) / 3, high / len(gains), np.log1p(len(gains)) / 8, 1.0])


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """Train a dictionary; too few samples to train on serve as its content themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size].ljust(8)


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty on large weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (labels - chance) - 0.1 * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def _runs(word: str) -> list[str]:
    bounded = f" {word} "
    return [bounded[i : i + RUN_LETTERS] for i in range(len(bounded) - RUN_LETTERS + 1)]


def _places(texts: list[list[str]]) -> tuple[Counter, int]:
    """In how many pairs of neighbouring words each run occurs; copies of a text add none."""
    pairs = {pair for words in texts for pair in zip(["", *words], words, strict=False)}
    found: Counter = Counter()
    for word, places in Counter(word for _, word in pairs).items():
        for run in set(_runs(word)):
            found[run] += places
    return found, len(pairs)


def _marked(word: str, marks: set[str]) -> str:
    """The part of a word that characteristic runs cover, or nothing."""
    found = [i for i, run in enumerate(_runs(word)) if run in marks]
    return f" {word} "[found[0] : found[-1] + RUN_LETTERS] if found else ""


def fit_toxicity(texts: list[str | None], labels: list[int], run_step: int = RUN_STEP) -> ToxicityModel:
    """Train both dictionaries on two thirds of the texts and the weights on the others.

    The ordinary dictionary learns from every ``run_step``-th run of words; 1 takes whole texts.
    """
    words = [_words(t) for t in texts]
    ordinary_texts, toxic_texts = ([w for i, w in enumerate(words) if i % 3 and labels[i] == k] for k in (0, 1))
    (plain, all_plain), (other, all_other) = _places(ordinary_texts), _places(toxic_texts)
    ratio = LEAST_RATIO * all_other / max(1, all_plain)
    marks = {run for run, n in other.items() if n >= LEAST_PLACES and n >= ratio * (plain[run] + 1)}
    size = 4 * WINDOW_WORDS
    runs = [ws[i : i + size] for ws in ordinary_texts for i in range(0, len(ws), run_step * size)]
    ordinary = _dictionary(ORDINARY_BYTES, [f" {' '.join(run)} ".encode() for run in runs])
    kept = ["".join(_marked(w, marks) for w in ws) for ws in toxic_texts]
    toxic = _dictionary(TOXIC_BYTES, [k.encode() for k in kept if k]) + ordinary
    rest = range(0, len(words), 3)
    features = np.array([_features(words[i], ordinary, toxic) for i in rest]).reshape(-1, 6)
    return ToxicityModel(ordinary, toxic, _fit(features, np.array([labels[i] for i in rest], dtype=float)))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit the model on at most ``per_label`` documents of each value of ``labels.toxic``.

    The documents are chosen by a hash of their id, so the sample, which the driver reads,
    is the same in every run.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = top_k_per_group(known, ["toxic"], order, per_label, tie_col="doc_id").select("doc_id", "toxic")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["doc_id"], r["toxic"]))
    return fit_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows])


def _score(texts: list[str | None], model: ToxicityModel) -> list[pa.Array]:
    features = np.array([_features(_words(t), model.ordinary, model.toxic) for t in texts]).reshape(-1, 6)
    return [pa.array(1 / (1 + np.exp(-features @ model.weights)))]


def score_toxicity(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the column ``text`` by ``score``, the chance from 0 to 1 that it is toxic.

    Every whole text is read.  Null texts and texts without letters score alike, low.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    return replace_text(texts, lambda found: _score(found, shared.value), "score double")


def toxicity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = train_toxicity(docs, labels.where(~held_out(5, 0)))
    scored = score_toxicity(docs.select("doc_id", held_out(5, 0).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
