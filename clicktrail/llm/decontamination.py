"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item and a long document have almost disjoint sets, which MinHash cannot compare.
So items are partitioned by size, and for each partition documents are cut into overlapping
windows of twice its largest item.  A contained item then shares a good part of some
window, and some of their minima agree.  Minima of larger windows are minima of smaller
ones, so all partitions together cost one signature pass.  Candidates are confirmed on the
document's full shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm.shingles import NOT_ALPHANUMERIC, random_odd, shingle_hashes, slices, word_hashes
from clicktrail.llm.storage import judge_rows
from clicktrail.sources.tables import read_table

# With 96 minima, an item of several shingles whose 0.8 lies in one window is missed once in 10^8
# times, and one scattered over two distant places once in thousands.  Items of one shingle are
# looked up directly.
HASHES = 96
# Shingles in the blocks that make up the windows of the smallest items.
BLOCK = 16
# Items searched for in one pass over the documents: about 100 MB of signatures at most.
ITEMS_PER_PASS = 50_000


def _shingles(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    lowered = [(t or "").lower().encode() for t in texts]
    return shingle_hashes(*word_hashes(lowered, NOT_ALPHANUMERIC), size)


class ItemIndex:
    """Minima of a bounded number of items, partitioned by the number of their shingles."""

    def __init__(self, items: list[tuple[int, str | None]], size: int):
        hashes, offsets = _shingles([text for _, text in items], size)
        own = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        kept = [i for i, shingles in enumerate(own) if len(shingles)]
        self.ids = [items[i][0] for i in kept]
        self.sets = [own[i] for i in kept]
        self.single: dict[int, list[int]] = {}
        for i, shingles in enumerate(self.sets):
            if len(shingles) == 1:
                self.single.setdefault(int(shingles[0]), []).append(i)
        self.single_hashes = np.array(sorted(self.single), dtype=np.uint64)
        self.multipliers = random_odd(HASHES, seed=9)
        self.partitions: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}
        self.endings: dict[int, np.ndarray] = {}
        blocks = np.array([max(0, int(np.ceil(np.log2(len(s) / BLOCK)))) for s in self.sets], dtype=int)
        several = np.array([len(s) > 1 for s in self.sets], dtype=bool)
        for level in np.unique(blocks[several]):
            members = np.flatnonzero((blocks == level) & several)
            joined = np.concatenate([self.sets[i] for i in members])
            starts = np.cumsum([0, *(len(self.sets[i]) for i in members)])[:-1]
            minima = [np.minimum.reduceat(joined * m, starts) for m in self.multipliers]
            self.partitions[int(level)] = members, minima
            # Which last 16 bits occur: most minima of documents are told apart by these.
            self.endings[int(level)] = np.zeros((HASHES, 2**16), dtype=bool)
            for k, own_minima in enumerate(minima):
                self.endings[int(level)][k, own_minima.astype(np.uint16)] = True

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (text, item) that agree in a minimum of some window, or in the item's only shingle."""
        counts = np.diff(offsets)
        blocks = -(-counts // BLOCK)
        first = np.concatenate([[0], np.cumsum(blocks)])
        text_of = np.repeat(np.arange(len(counts)), blocks)
        starts = offsets[:-1][text_of] + BLOCK * (np.arange(first[-1]) - first[:-1][text_of])
        found: set[tuple[int, int]] = set()
        if len(self.single_hashes):
            places = np.flatnonzero(np.isin(hashes, self.single_hashes))
            for text, shingle in zip(np.searchsorted(offsets, places, "right") - 1, hashes[places], strict=True):
                found.update((int(text), item) for item in self.single[int(shingle)])
        if not len(starts) or not self.partitions:
            return found
        # Blocks of twice the length join neighbours of one text, again and again.
        levels = [(np.arange(len(starts)), text_of)]
        for _ in range(max(self.partitions)):
            texts = levels[-1][1]
            heads = np.flatnonzero((np.arange(len(texts)) - np.searchsorted(texts, texts)) % 2 == 0)
            levels.append((heads, texts[heads]))
        values = np.empty_like(hashes)
        for k, multiplier in enumerate(self.multipliers):
            np.multiply(hashes, multiplier, out=values)
            minima = np.minimum.reduceat(values, starts)
            for level, (heads, texts) in enumerate(levels):
                if level:
                    minima = np.minimum.reduceat(minima, heads)
                if level in self.partitions:
                    # A window is two neighbouring blocks; its minimum is that of one of them.
                    members, own = self.partitions[level]
                    possible = np.flatnonzero(self.endings[level][k][minima.astype(np.uint16)])
                    for i in possible[np.isin(minima[possible], own[k])]:
                        found.update((int(texts[i]), int(m)) for m in members[own[k] == minima[i]])
        return found


def _matches(texts: list[str | None], index: ItemIndex, size: int, percent: int) -> Iterator[tuple[int, int, int, int]]:
    """Place of a text, id of an item that it contains, shared shingles and the item's shingles."""
    for first, run in slices((t or "").lower().encode() for t in texts):
        hashes, offsets = shingle_hashes(*word_hashes(run, NOT_ALPHANUMERIC), size)
        for text, item in sorted(index.candidates(hashes, offsets)):
            wanted = index.sets[item]
            shared = int(np.isin(wanted, hashes[offsets[text] : offsets[text + 1]]).sum())
            if shared * 100 >= len(wanted) * percent:
                yield first + text, index.ids[item], shared, len(wanted)


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex, size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        rows = [(ids[place], *found) for place, *found in _matches(batch.column("text").to_pylist(), index, size, percent)]
        names = ["doc_id", "item_id", "shared_shingles", "item_shingles"]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _item_groups(items: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """All items in groups of at most ``ITEMS_PER_PASS``; without items, one empty group."""
    group: list[tuple[int, str | None]] = []
    for item in items.select("item_id", "text").toLocalIterator():
        if len(group) == ITEMS_PER_PASS:
            yield group
            group = []
        group.append((item["item_id"], item["text"]))
    yield group


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Words are runs of letters and digits in lower case, so markup, punctuation and line
    breaks do not matter.  An item is contained if at least ``percent`` hundredths of its
    distinct shingles of ``shingle_words`` words occur in the document; an item with fewer
    words is one shingle, which only a document of the same words has.

    Returns ``doc_id``, ``item_id``, ``shared_shingles`` and ``item_shingles``, one row per
    row of ``docs`` and of ``items`` that match.  Null texts and texts without words match
    nothing.  Items go to the executors in groups of at most ``ITEMS_PER_PASS``; each group
    takes one pass over the documents.
    """
    schema = "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint"
    texts = docs.select("doc_id", "text")

    def search(group: list[tuple[int, str | None]]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(group, shingle_words))
        return texts.mapInArrow(lambda batches: _search(batches, index.value, shingle_words, percent), schema)

    found, *more = map(search, _item_groups(items))
    for one in more:
        found = found.unionAll(one)
    return found


def without_benchmark_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows whose text contains no benchmark item, judged one by one whatever their doc_id."""

    def clean(docs: DataFrame, group: list[tuple[int, str | None]]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(group, shingle_words))

        def leaks(texts: list[str | None]) -> list[pa.Array]:
            found = {place for place, *_ in _matches(texts, index.value, shingle_words, percent)}
            return [pa.array([i in found for i in range(len(texts))], pa.bool_())]

        return judge_rows(docs, leaks, "leaks boolean").where("not leaks").select("row.*")

    for group in _item_groups(items):
        docs = clean(docs, group)
    return docs


def contained_items_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, with the shingles that they share."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
