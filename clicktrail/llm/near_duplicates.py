"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, its minimum and its
maximum, so half as many hash evaluations are needed as with minima alone.  Runs of values
form bands; documents that agree in a band are candidates, and a candidate pair is linked
only if the full shingle sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.components import connected_components
from clicktrail.llm.shingles import mix, random_odd, shingle_hashes, slices, word_hashes
from clicktrail.llm.storage import stored
from clicktrail.sources.tables import read_table

# Five values a band and 36 bands: a pair at similarity 0.8 shares no band once in 1.6
# million times, and one at 0.3 shares any in one of 12.
BAND_VALUES = 5
BAND_GROUPS = 18
# Members of a bucket are compared with each other in cells of about this many documents.
CELL_SIZE = 1024


def _documents(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingle hashes of a batch of (doc_id, text), in slices: first row, hashes, offsets."""
    texts = ((t or "").encode().lower() for t in batch.column("text").to_pylist())
    for first, run in slices(texts):
        yield first, *shingle_hashes(*word_hashes(run), size)


def _bands(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bands and sketches (one row each) of the non-empty shingle runs that begin at ``starts``.

    A sketch has the last byte of every signature value, then the last four of every band.
    """
    factors = random_odd(BAND_GROUPS * BAND_VALUES * 2, seed=10)
    weights = random_odd(BAND_VALUES, seed=11)
    out = np.zeros((2 * BAND_GROUPS, len(starts)), dtype=np.uint64)
    sketch = np.empty((2 * BAND_GROUPS * BAND_VALUES, len(starts)), dtype=np.uint8)
    values = np.empty_like(hashes)
    for group in range(BAND_GROUPS):
        for j in range(BAND_VALUES):
            k = 2 * (group * BAND_VALUES + j)
            np.bitwise_xor(hashes, factors[k], out=values)
            np.multiply(values, factors[k + 1], out=values)
            for end, extreme in enumerate((np.minimum, np.maximum)):
                found = extreme.reduceat(values, starts)
                sketch[k + end] = found.astype(np.uint8)
                out[2 * group + end] += found * weights[j]
    bands = np.ascontiguousarray(mix(out + np.arange(2 * BAND_GROUPS, dtype=np.uint64)[:, None]).T)
    return bands, np.hstack([sketch.T, bands.astype("<u4").view(np.uint8)])


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, offsets in _documents(batch, size):
            count = len(offsets) - 1
            full = np.flatnonzero(np.diff(offsets))
            sizes = np.zeros(count, dtype=np.int64)
            keys = np.zeros((2, count), dtype=np.uint64)
            for i in full:
                own = np.unique(hashes[offsets[i] : offsets[i + 1]])
                sizes[i] = len(own)
                keys[0, i], keys[1, i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
            bands, sketches = _bands(hashes, offsets[full]) if len(full) else (np.empty((0, 0), np.uint64), ())
            own_sketch = dict(zip(full.tolist(), map(bytes, sketches), strict=True))
            lengths = np.zeros(count + 1, dtype=np.int32)
            lengths[full + 1] = 2 * BAND_GROUPS
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, count),
                    pa.array(sizes),
                    pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32), bands.ravel().view(np.int64)),
                    pa.array([own_sketch.get(i) for i in range(count)], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "key_a", "key_b", "bands", "sketch"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, offsets in _documents(batch, size):
            sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(sets)),
                    pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
                ],
                names=["node", "shingles"],
            )


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets reach the similarity."""
    left = sets.select(F.col("node").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("node").alias("v"), F.col("shingles").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(left, "u")
        .join(right, "v")
        .select("u", "v", shared.alias("shared"), (F.size("a") + F.size("b") - shared).alias("together"))
        .where(F.col("shared") * 100 >= F.col("together") * percent)
        .select("u", "v")
    )


def _plausible_in_cell(cell: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Members of a cell that may have a link to another component, judged by their sketches.

    A linked pair falls six standard deviations below its expected agreement once in 10^9.
    A pair that shares several bands counts only in the bucket of the first one.
    """
    share, values = percent / 100, 2 * BAND_GROUPS * BAND_VALUES
    both = np.frombuffer(b"".join(cell["sketch"]), dtype=np.uint8).reshape(len(cell), -1)
    sketches, bands = both[:, :values], np.ascontiguousarray(both[:, values:]).view("<u4")
    band = cell["band"].iloc[0]
    least = values * share - 6 * (values * share * (1 - share)) ** 0.5
    labels = np.unique(cell["component"], return_inverse=True)[1]
    kept = np.zeros(len(cell), dtype=bool)
    for i in range(len(cell)):
        near = ((sketches == sketches[i]).sum(axis=1) >= least) & (labels != labels[i])
        kept[i] = (np.argmax(bands[near] == bands[i], axis=1) == band).any()
    return cell.loc[kept, ["bucket", "i", "j", "node", "component"]]


def _links_in_cell(cell: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between different components within one cell, as few as connect them.

    Intersection sizes are exact: every document's shingles are marked in turn and counted
    in all the others.
    """
    cell = cell.drop_duplicates("node")
    nodes = cell["node"].to_numpy()
    sizes = cell["shingles"].map(len).to_numpy()
    _, ids = np.unique(np.concatenate(cell["shingles"].to_numpy()), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    labels = np.unique(cell["component"], return_inverse=True)[1]
    marks = np.zeros(len(ids), dtype=np.int64)
    found = []
    for i in range(len(nodes) - 1):
        own = ids[starts[i] : starts[i] + sizes[i]]
        marks[own] = 1
        shared = np.add.reduceat(marks[ids], starts)
        marks[own] = 0
        similar = shared * 100 >= (sizes + sizes[i] - shared) * percent
        for j in np.flatnonzero(similar & (labels != labels[i])):
            if labels[j] != labels[i]:
                labels[labels == labels[j]] = labels[i]
                found.append((nodes[i], nodes[j]))
    return pd.DataFrame(found, columns=["u", "v"], dtype="int64")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    Words are runs without ASCII white space, A-Z in lower case; a document's set holds its
    distinct shingles of ``shingle_words`` words.  Two documents are linked if the
    intersection of their sets has at least ``percent`` hundredths of the union's size.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable doc_id)
    and ``kept`` (whether the document is that one) for every row.  Null, empty and blank
    texts have no shingles and no links.  Rows with a null doc_id are linked with nothing,
    have a null component and are kept.  Other columns are not read.

    Documents with equal sets are represented by the one with the smallest id, so copies
    are never compared.  Each document is first compared with the bucket leader with which it
    shares most bands; only buckets that still hold several components are compared member by member,
    in cells of bounded size, first by short sketches and then by full sets; a cell returns no
    more links than connect its members.
    """
    texts = docs.select("doc_id", "text")
    schema = "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, bands array<bigint>, sketch binary"
    signatures = stored(texts.mapInArrow(partial(_signatures, size=shingle_words), schema), "signatures")
    alike = signatures.where("n_shingles > 0 and doc_id is not null").groupBy("key_a", "key_b", "n_shingles")
    classes = stored(alike.agg(F.min("doc_id").alias("node")), "classes")

    # A document enters a bucket once, however often its row is repeated: equal members would cancel in the print.
    placed = F.transform("bands", lambda bucket, band: F.struct(band.alias("band"), bucket.alias("bucket")))
    members = (
        signatures.join(classes.select(F.col("node").alias("doc_id"), "key_a", "key_b"), ["doc_id", "key_a", "key_b"])
        .groupBy(F.col("doc_id").alias("node"))
        .agg(F.collect_set(placed).alias("bands"))
        .select("node", F.inline(F.array_distinct(F.flatten("bands"))))
    )
    buckets = members.groupBy("band", "bucket").agg(
        F.count("*").alias("n"), F.min("node").alias("leader"), F.bit_xor(F.xxhash64("node")).alias("print")
    )
    different = buckets.where("n > 1").groupBy("print", "n", "leader").agg(
        F.min(F.struct("band", "bucket")).alias("first"), F.count("*").alias("alike")
    )
    groups = stored(members.join(different.select("n", "leader", "alike", "first.*"), ["band", "bucket"]), "buckets")

    # Candidates grow with the documents, so they are never broadcast.
    candidates = groups.select(F.col("node").alias("doc_id")).distinct().hint("merge")
    sets = stored(
        texts.join(candidates, "doc_id", "left_semi").mapInArrow(
            partial(_shingle_sets, size=shingle_words), "node bigint, shingles array<bigint>"
        ),
        "shingle_sets",
    )
    shared = groups.where("node <> leader").groupBy("node", "leader").agg(F.sum("alike").alias("bands"))
    closest = shared.groupBy("node").agg(F.max_by("leader", F.struct("bands", -F.col("leader"))).alias("v"))
    pairs = closest.withColumnRenamed("node", "u")
    first = stored(connected_components(_similar_pairs(pairs, sets, percent)), "components")

    labelled = groups.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = labelled.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    cells = F.ceil(F.col("n") / CELL_SIZE).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")
    rest = (
        labelled.join(open_buckets.where("a <> b").select("bucket"), "bucket")
        .withColumn("cells", cells)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .select("band", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "component")
        .join(signatures.select(F.col("doc_id").alias("node"), "sketch"), "node")
    )

    def plausible(cell: pd.DataFrame) -> pd.DataFrame:
        return _plausible_in_cell(cell, percent)

    def links(cell: pd.DataFrame) -> pd.DataFrame:
        return _links_in_cell(cell, percent)

    near = rest.groupBy("bucket", "i", "j").applyInPandas(
        plausible, "bucket bigint, i int, j int, node bigint, component bigint"
    )
    more = stored(near, "open_cells").join(sets, "node").groupBy("bucket", "i", "j").applyInPandas(links, "u bigint, v bigint")
    hung = first.select(F.col("node").alias("u"), F.col("component").alias("v"))
    final = connected_components(hung.unionAll(more))

    known = classes.join(final, "node", "left").select(
        "key_a", "key_b", "n_shingles", F.coalesce("component", "node").alias("found")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return (
        signatures.drop("bands", "sketch")
        .join(known, ["key_a", "key_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
