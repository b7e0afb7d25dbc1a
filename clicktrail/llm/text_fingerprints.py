"""Fingerprints of texts from Merkle trees over their passages, paragraphs and sections.

Passages make up sentences, these paragraphs, these sections, and so on up to the root; the
digest of each is that of its parts' digests.  Equal roots mean equal texts; where roots differ,
the branches whose digests differ lead to the edits.  Branches end where the content says so,
not after a fixed number of parts, so an edit changes the digests above it and few others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A passage: up to 16 characters before a mark or line break, with the marks and white space that follow.
PASSAGE = re.compile(r"[^\n.,;:!?]{1,16}[\n.,;:!?]*\s*|[\n.,;:!?]+\s*")
# One part in 4 ends the branch that it belongs to, which has 2 to 12 parts.
ENDING, LEAST_PARTS, MOST_PARTS = 4, 2, 12
# A fingerprint shows the finest level of at most this many branches, and all above it.
SHOWN = 128
SHOWN_BYTES = 2


class Level(NamedTuple):
    """Digests of a level's branches, and the place of each one's first part in the level below."""

    digests: list[bytes]
    starts: list[int]


def _digest(parts: bytes) -> bytes:
    return blake2b(parts, digest_size=16).digest()


def _joined(below: list[bytes], line_ends: set[int]) -> Level:
    """The branches above ``below``; one ends at each of ``line_ends``, whatever its size."""
    starts = [0]
    for i, digest in enumerate(below[:-1], 1):
        size = i - starts[-1]
        if (size >= LEAST_PARTS and digest[0] % ENDING == 0) or size == MOST_PARTS or i in line_ends:
            starts.append(i)
    return Level([_digest(b"".join(below[a:b])) for a, b in zip(starts, [*starts[1:], len(below)], strict=True)], starts)


def merkle_tree(text: str) -> list[Level]:
    """Levels from passages (whose parts are characters) to the root; an empty text is one passage."""
    passages = PASSAGE.findall(text) or [""]
    starts = [0]
    for passage in passages[:-1]:
        starts.append(starts[-1] + len(passage))
    levels = [Level([_digest(p.encode("utf-8", "surrogatepass")) for p in passages], starts)]
    line_ends = {i for i, p in enumerate(passages, 1) if "\n" in p}
    while len(levels) < 4 or len(levels[-1].digests) > 1:
        # Line breaks end sentences and paragraphs, but not sections.
        levels.append(_joined(levels[-1].digests, line_ends if len(levels) < 3 else set()))
        line_ends = {i for i, start in enumerate([*levels[-1].starts[1:], len(passages)], 1) if start in line_ends}
    return levels


@lru_cache(maxsize=4)
def fingerprint(text: str) -> str:
    """The root in hex, then the shown levels as ``/<level>:<first digits of every branch>``."""
    levels = merkle_tree(text)
    shown = "".join(
        f"/{n}:{b''.join(d[:SHOWN_BYTES] for d in level.digests).hex()}" for n, level in enumerate(levels) if len(level.digests) <= SHOWN
    )
    return levels[-1].digests[0].hex() + shown


def _branches(shown: str) -> dict[int, Counter]:
    width = 2 * SHOWN_BYTES
    levels = (level.split(":") for level in shown.split("/")[1:])
    return {int(n): Counter(digits[i : i + width] for i in range(0, len(digits), width)) for n, digits in levels}


def likeness(one: str, other: str) -> float:
    """Share of equal branches in two fingerprints, 0 to 1, at the finest level that both show."""
    if one.split("/", 1)[0] == other.split("/", 1)[0]:
        return 1.0
    first, second = _branches(one), _branches(other)
    level = min(first.keys() & second.keys(), default=None)
    if level is None:
        return 0.0
    a, b = first[level], second[level]
    return 2 * (a & b).total() / (a.total() + b.total())


def changed_spans(before: str, after: str) -> list[tuple[int, int]]:
    """Stretches of ``after``, start and end, that lie in no branch of ``before``.

    The search goes down from the root and leaves out branches that ``before`` has too.
    """
    known = [set(level.digests) for level in merkle_tree(before)]
    levels = merkle_tree(after)
    found: list[tuple[int, int]] = []
    waiting = [(len(levels) - 1, 0)]
    while waiting:
        n, place = waiting.pop()
        level = levels[n]
        if n < len(known) and level.digests[place] in known[n]:
            continue
        last = place + 1 == len(level.starts)
        size = len(after) if n == 0 else len(levels[n - 1].digests)
        start, end = level.starts[place], size if last else level.starts[place + 1]
        if n:
            waiting += [(n - 1, part) for part in reversed(range(start, end))]
        elif found and found[-1][1] == start:
            found[-1] = found[-1][0], end
        elif end > start:
            found.append((start, end))
    return found


def fingerprint_versions(texts: DataFrame, locate: bool = False) -> DataFrame:
    """Fingerprint ``text`` and each of its ``versions`` (an array of texts), and compare them.

    Both columns are replaced by ``fingerprint`` and ``versions``, an array of structs with
    ``fingerprint``, ``likeness`` (0 to 1, 1 only for the same text) and, with ``locate``,
    ``changed``: the stretches of the version that the text doesn't have.  Null texts are
    empty; a null array stays null.  Whole texts are read, one row at a time.
    """
    rest = texts.drop("text", "versions")
    extra = ", changed: array<struct<start: int, end: int>>" if locate else ""
    added = StructType.fromDDL(f"fingerprint string, versions array<struct<fingerprint: string, likeness: double{extra}>>")
    kind = pa.struct(
        [("fingerprint", pa.string()), ("likeness", pa.float64())]
        + ([("changed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))] if locate else [])
    )

    def compared(text: str, own: str, version: str) -> dict:
        found = fingerprint(version)
        row = {"fingerprint": found, "likeness": likeness(own, found)}
        if locate:
            row["changed"] = [{"start": a, "end": b} for a, b in changed_spans(text, version)]
        return row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, others = [], []
            for text, versions in zip(batch.column("given_text"), batch.column("given_versions"), strict=True):
                text, versions = text.as_py() or "", versions.as_py()
                prints.append(fingerprint(text))
                others.append(None if versions is None else [compared(text, prints[-1], v or "") for v in versions])
            columns = [*batch.columns[:-2], pa.array(prints, pa.string()), pa.array(others, pa.list_(kind))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-2], *added.names])

    kept = [c for c in rest.columns if c not in added.names]
    given = texts.select(*kept, F.col("text").alias("given_text"), F.col("versions").alias("given_versions"))
    return given.mapInArrow(run, StructType([texts.schema[c] for c in kept] + added.fields))
