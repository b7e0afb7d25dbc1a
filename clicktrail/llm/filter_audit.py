"""What each document filter removes, and how that depends on the order of the filters.

Documents are reduced to the set of filters that they fail.  Per part of the corpus these sets
make a count-weighted decision diagram: one level for each filter, equal branches stored once.
Exchanging two neighbouring levels changes the diagram only there, so all orders follow from
each other by single exchanges.  In every order the path on which all filters pass shows step
by step what is kept; the branches that leave it hold what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.storage import stored
from clicktrail.sources.tables import read_table

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKS = r"[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

Counts = tuple[int, ...]


class FailureDiagram:
    """A decision diagram over sets of failed filters, weighted with counts of documents.

    ``levels[i]`` lists its nodes as pairs of places in the next level: the documents that pass
    the filter ``order[i]`` and those that fail it.  The last level holds counts.
    """

    def __init__(self, weights: dict[int, Counts], filters: int):
        self.order = list(range(filters))
        width = len(next(iter(weights.values())))
        below = [weights.get(sum((s >> (filters - 1 - i) & 1) << i for i in range(filters)), (0,) * width) for s in range(2**filters)]
        leaves = {counts: place for place, counts in enumerate(dict.fromkeys(below))}
        self.totals: list[list[Counts]] = [list(leaves)]
        self.levels: list[list[tuple[int, int]]] = []
        places = [leaves[counts] for counts in below]
        for _ in range(filters):
            pairs = list(zip(places[::2], places[1::2], strict=True))
            nodes = {pair: place for place, pair in enumerate(dict.fromkeys(pairs))}
            self.totals.insert(0, self._sums(list(nodes), self.totals[0]))
            self.levels.insert(0, list(nodes))
            places = [nodes[pair] for pair in pairs]

    @staticmethod
    def _sums(nodes: list[tuple[int, int]], below: list[Counts]) -> list[Counts]:
        return [tuple(map(sum, zip(below[a], below[b], strict=True))) for a, b in nodes]

    def exchange(self, level: int) -> None:
        """Exchange the filter of ``level`` with the next one; other levels stay as they are."""
        lower = self.levels[level + 1]
        nodes: dict[tuple[int, int], int] = {}

        def node(passed: int, failed: int) -> int:
            return nodes.setdefault((passed, failed), len(nodes))

        self.levels[level] = [
            (node(lower[a][0], lower[b][0]), node(lower[a][1], lower[b][1])) for a, b in self.levels[level]
        ]
        self.levels[level + 1] = list(nodes)
        self.totals[level + 1] = self._sums(self.levels[level + 1], self.totals[level + 2])
        self.order[level : level + 2] = reversed(self.order[level : level + 2])

    def steps(self) -> list[tuple[int, Counts, Counts]]:
        """Along the path where all filters pass: the filter, what it keeps and what it removes."""
        found, place = [], 0
        for level, name in enumerate(self.order):
            passed, failed = self.levels[level][place]
            found.append((name, self.totals[level + 1][passed], self.totals[level + 1][failed]))
            place = passed
        return found


def neighbour_exchanges(count: int) -> Iterator[int]:
    """Places to exchange with the next one so that every order of ``count`` things comes up once.

    The last thing moves through all places, then the others take one such step, and so on.
    """
    if count < 2:
        return
    down = True
    others = neighbour_exchanges(count - 1)
    while True:
        yield from range(count - 2, -1, -1) if down else range(count - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + 1 if down else step
        down = not down


def audit_part(weights: dict[int, Counts], filters: int) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique fails, lost counts..., removed in all orders).

    ``weights`` has, by bit set of failed filters, the number of documents and further counts.
    """
    diagram = FailureDiagram(weights, filters)
    orders = [(tuple(diagram.order), diagram.steps())]
    for level in neighbour_exchanges(filters):
        diagram.exchange(level)
        orders.append((tuple(diagram.order), diagram.steps()))
    # A filter removes all that fail it when it comes first, and only what no other removes when last.
    fails = {steps[0][0]: steps[0][2][0] for _, steps in orders}
    alone = {steps[-1][0]: steps[-1][2][0] for _, steps in orders}
    everywhere = dict.fromkeys(fails, 0)
    for _, steps in orders:
        for name, _, removed in steps:
            everywhere[name] += removed[0]
    return [
        (order, n, kept[0], removed[0], fails[name] - removed[0], alone[name], *removed[1:], everywhere[name])
        for order, steps in orders
        for n, (name, kept, removed) in enumerate(steps, 1)
    ]


def _audit(batches: Iterator[pa.RecordBatch], filters: int) -> Iterator[pa.RecordBatch]:
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    types = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 7
    for batch in batches:
        for part, sets in zip(batch.column("part").to_pylist(), batch.column("sets").to_pylist(), strict=True):
            weights = {s["failed"]: (s["n"], s["good"], s["toxic"]) for s in sets}
            rows = [(part, "".join(ascii_uppercase[f] for f in order), *rest) for order, *rest in audit_part(weights, filters)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def audit_filters(outcomes: DataFrame, filters: int = 5) -> DataFrame:
    """Audit every order of ``filters`` filters (at most 6 or so: all their orders are listed).

    ``outcomes`` has one row for each document: ``part``, ``failed`` (a bit set: 1 for the first
    filter, 2 for the second, ...), and the booleans ``good`` and ``toxic``.  Returns for every
    part, order (letters from A) and step what is ``kept`` and ``removed``; the documents that
    fail its filter and were removed earlier (``redundant``) or fail no other (``unique_fails``);
    the good and the toxic ones among the removed; and ``shapley``, what the filter removes in
    all orders together.  Only counts by part and bit set leave the first aggregation.
    """
    counted = outcomes.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    schema = (
        "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
        "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
    )
    return parts.mapInArrow(lambda batches: _audit(batches, filters), schema)


def _text_failures(text: Column) -> Column:
    """Bits of the filters that look at one text: few words, few distinct ones, capitals, marks."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    sizes = F.array(F.struct(F.size(words).alias("all"), F.size(F.array_distinct(words)).alias("distinct")))
    failed = F.transform(
        sizes,
        lambda s: (s["all"] < LEAST_WORDS).cast("int")
        + (s["distinct"] * 100 < s["all"] * LEAST_DISTINCT_PERCENT).cast("int") * 2,
    )
    return F.get(failed, 0) + (capitals * 100 > F.length(text) * MOST_CAPITALS_PERCENT).cast("int") * 4 + F.rlike(text, F.lit(MARKS)).cast("int") * 8


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed``, ``good`` and ``toxic`` of every document, for ``audit_filters``.

    Filters fail documents with A: fewer than 50 words; B: under 65 % distinct words; C: over
    5 % capitals; D: one of the marks ``#$%&*|``; E: the whole text of a smaller ``doc_id``.  A
    null text is empty, and a null ``source`` is the part ``''``.  Of rows that repeat a
    ``doc_id`` with its text none is smaller, so they fail E together or not at all; rows
    without an id come after all others.  A document is good or toxic if any label says so.
    """
    text = F.coalesce("text", F.lit(""))
    seen = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _text_failures(text).alias("failed"), F.sha2(text, 256).alias("print"))
    seen = stored(seen, "text_failures")
    first = seen.groupBy("print").agg(F.min("doc_id").alias("first"))
    labelled = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    # Joined on the id as well as the text, so one text with many copies does not fill one task.
    held = first.select(F.col("print").alias("held"), "first")
    joined = seen.join(held, (seen["print"] == held["held"]) & seen["doc_id"].eqNullSafe(held["first"]), "left")
    joined = joined.join(labelled, F.col("doc_id") == F.col("labelled"), "left")
    return joined.select(
        "part",
        (F.col("failed") + F.col("held").isNull().cast("int") * 16).alias("failed"),
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def filter_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The five document filters in all 120 orders, for every source."""
    return audit_filters(document_failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
