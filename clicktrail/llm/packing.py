"""Pack tokenized documents into training sequences of a fixed length.

Best fit makes a first packing.  Then a local search empties underfull sequences: it moves
a document out of the emptiest one, or exchanges one or two of its documents for a smaller
one, wherever that fills another sequence further, so the sum of squared fills grows.
"""

from __future__ import annotations

import os
from bisect import insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.tokens import word_tokenizer
from clicktrail.sources.tables import read_table

SEQUENCE_TOKENS = 2048
# A task packs this many tokens at a time and takes underfull sequences over to the next.
TOKENS_AT_ONCE = 8_000_000
# Underfull sequences between which the local search exchanges documents first.
SEARCHED = 200


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of item numbers: the longest items first, each where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = np.zeros(size + 1, dtype=bool)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        room = length + int(np.argmax(rooms[length:]))
        if rooms[room]:
            chosen = by_room[room].pop()
            rooms[room] = bool(by_room[room])
            bins[chosen].append(item)
        else:
            room, chosen = size, len(bins)
            bins.append([item])
        by_room[room - length].append(chosen)
        rooms[room - length] = room > length or rooms[0]
    return bins


def _exchange(
    bins: list[list[int]], begin: int, lengths: list[int], size: int
) -> tuple[int, int, tuple[int, ...], int | None] | None:
    """A move or exchange from the first bin that has one, at ``begin`` or later, to a later bin.

    It fills that bin if any can be filled, or else fills one most.  Returns the places of both
    bins, the items to hand over and the item to give back, if any.
    """
    places, backs, own, rooms = [], [], [], []
    for place, items in enumerate(bins[begin:], begin):
        held = [lengths[i] for i in items]
        places += [place] * (len(items) + 1)
        backs += [None, *items]
        own += [0, *held]
        rooms += [size - sum(held)] * (len(items) + 1)
    returned, room = np.array(own), np.array(rooms)
    later = 0
    for s, source in enumerate(bins[begin:-1], begin):
        later += len(source) + 1
        offers: dict[int, tuple[int, ...]] = {}
        for n, a in enumerate(source):
            offers.setdefault(lengths[a], (a,))
            for b in source[n + 1 :]:
                offers.setdefault(lengths[a] + lengths[b], (a, b))
        totals = np.array([0, *sorted(offers)])
        gains = totals[np.searchsorted(totals, returned[later:] + room[later:], "right") - 1] - returned[later:]
        best = int(np.argmax(gains + size * ((gains == room[later:]) & (gains > 0))))
        if gains[best] > 0:
            out = offers[int(gains[best] + returned[later + best])]
            return s, places[later + best], out, backs[later + best]
    return None


def improve(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges that raise the sum of squared fills.

    Tokens only go from a bin to one at least as full, so every change raises the sum.  The
    search begins with the ``SEARCHED`` emptiest bins and takes in more whenever these allow no
    change.  It ends when the bins are as few as their tokens allow, or when no change is left
    between any two bins.  Full bins come first, the others from the emptiest on.
    """

    def fill(items: list[int]) -> int:
        return sum(lengths[i] for i in items)

    done = [b for b in bins if fill(b) == size]
    under = sorted((b for b in bins if fill(b) < size), key=fill)
    tokens = sum(map(fill, under))
    reach, begin = SEARCHED, 0
    while len(under) > -(-tokens // size):
        if found := _exchange(under[:reach], begin, lengths, size):
            begin, k, out, back = found
            target, source = under.pop(k), under.pop(begin)
            for item in out:
                source.remove(item)
                target.append(item)
            if back is not None:
                target.remove(back)
                source.append(back)
            for changed in (source, target):
                if fill(changed) == size:
                    done.append(changed)
                    tokens -= size
                elif changed:
                    insort(under, changed, key=fill)
        elif begin:
            begin = 0
        elif reach < len(under):
            reach *= 4
        else:
            break
    return done + under


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, size: int) -> Iterator[tuple]:
    """(doc_id, piece, start, ids) of every document; each ends with the id 0."""
    tokenizer = word_tokenizer(definition)
    for batch in batches:
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
        for first in range(0, len(ids), 500):
            encoded = tokenizer.encode([t or "" for t in texts[first : first + 500]])
            for doc_id, tokens in zip(ids[first : first + 500], encoded, strict=True):
                tokens = np.append(tokens, np.uint32(0)).astype("<u4")
                for piece, start in enumerate(range(0, len(tokens), size)):
                    yield doc_id, piece, start, tokens[start : start + size]


def _rows(sequences: list[list[tuple]], first: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    for begin in range(0, len(sequences), 500):
        rows = []
        for n, sequence in enumerate(sequences[begin : begin + 500], first + begin):
            offset = 0
            for doc_id, piece, start, ids in sequence:
                rows.append((doc_id, piece, start, len(ids), ids.tobytes(), n, offset))
                offset += len(ids)
        columns = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _pack(batches: Iterator[pa.RecordBatch], definition: str, size: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 40
    waiting: list[tuple] = []
    tokens = 0

    def packed() -> list[list[tuple]]:
        lengths = [len(piece[3]) for piece in waiting]
        bins = improve(best_fit(lengths, size), lengths, size)
        return [[waiting[i] for i in b] for b in bins]

    for piece in _pieces(batches, definition, size):
        waiting.append(piece)
        tokens += len(piece[3])
        if tokens >= TOKENS_AT_ONCE:
            sequences = packed()
            done = [s for s in sequences if sum(len(p[3]) for p in s) == size]
            if not done:  # nothing fits exactly: keep only the emptier half, which comes first, open
                done = sequences[len(sequences) // 2 :]
            closed = {id(s) for s in done}
            yield from _rows(done, number)
            number += len(done)
            waiting = [p for s in sequences if id(s) not in closed for p in s]
            tokens = sum(len(p[3]) for p in waiting)
    word_tokenizer.cache_clear()  # Python workers live on and serve other jobs
    if waiting:
        yield from _rows(packed(), number)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign every document's tokens to sequences of at most ``size`` tokens.

    A document is its token ids followed by the id 0; a null or empty text is that id alone.
    Only documents longer than ``size`` are cut, into pieces of ``size`` tokens and a rest.
    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` (place in the sequence, without gaps).

    Every task packs what it reads, so nothing is shuffled; each leaves about one sequence
    underfull.  ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _pack(batches, definition.value, size), schema)


def token_sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``doc_ids`` and the joined ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("p")).select(
        "sequence_id",
        F.col("p.doc_id").alias("doc_ids"),
        F.aggregate("p.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids"),
    )


def packed_documents_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048, with a checksum of the ids."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
