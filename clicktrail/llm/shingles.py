"""64-bit hashes of words and of word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SLICE_BYTES = 2_000_000

# Byte classes.  Words end at ASCII white space; "bare" words end at any ASCII character
# that is neither a letter nor a digit, so markup and punctuation do not hide a passage.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_odd(count: int, seed: int) -> np.ndarray:
    """Random odd 64-bit multipliers, the same for the same seed on every machine."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < length:
        size = max(length, SLICE_BYTES + SLICE_BYTES // 8)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def slices(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of about ``SLICE_BYTES``, each with the index of its first text."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        if run and size + len(text) > SLICE_BYTES:
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield first, run


def word_hashes(texts: list[bytes], separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the range of its words (len + 1 offsets)."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    power, inverse = _power_tables(len(data) + 1)
    gap = separators[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and per text the range of its shingles.

    A text of fewer words has its whole word sequence as its only shingle; one without
    words has none.  Repeated shingles are repeated here.
    """
    counts = np.diff(offsets)
    factors = random_odd(size, seed=size)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(words), dtype=np.uint64)
    for j in range(size):
        total += padded[j : j + len(words)] * factors[j]
    valid = np.ones(len(words), dtype=bool)
    for j in range(1, size):
        last = offsets[1:][counts >= j] - j
        valid[last] = False
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        start, end = offsets[i], offsets[i + 1]
        total[start] = (words[start:end] * factors[: end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
        valid[start:end] = False
        valid[start] = True
    return mix(total[valid]), np.concatenate([[0], np.cumsum(valid)])[offsets]
