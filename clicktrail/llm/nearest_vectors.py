"""Exact top-k inner products by pivot-table elimination.

Every vector's distances to a few pivots are computed once.  By the triangle inequality the
largest difference between two vectors' distances to the same pivot bounds their own
distance from below, and with their norms that bounds their inner product from above.
Candidates are scored in the order of this bound until it cannot reach a query's k-th
highest score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.storage import stored
from clicktrail.sources.tables import read_table

PIVOTS = 32
# Rows of a candidate block and of a query block; a task holds one of each.
CANDIDATE_BLOCK, QUERY_BLOCK = 16_384, 1_024
# Candidates scored at a time, in the order of their bounds.
STEP = 2_048


def pivot_vectors(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Pick ``count`` vectors far from each other out of a sample of 40 times as many."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(40 * count).collect()
    sizes = [len(r["vector"]) for r in rows]
    usual = max(sizes, key=sizes.count, default=0)
    sample = np.array([r["vector"] for r in rows if len(r["vector"]) == usual], dtype=float)
    if not len(sample):
        return np.empty((0, 0))
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        chosen.append(int(np.argmax(nearest)))
    return sample[chosen]


def _with_distances(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = np.array(batch.column("vector").to_pylist(), dtype=float).reshape(-1, pivots.shape[1])
        squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
        table = np.sqrt(np.maximum(squares, 0))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(table.tolist(), pa.list_(pa.float64()))], names=[*batch.schema.names, "distances"]
        )


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, the smaller id first among equals."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _search(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one block for every query of another."""
    ids, keys = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
    vectors, table = np.stack(rows["vector"]), np.ascontiguousarray(np.stack(rows["distances"]).T)
    norms = (vectors**2).sum(axis=1)
    apart, difference = np.empty((2, len(ids)))
    found = []
    for row, query_id, query, distances in queries[["row", "vec_id", "vector", "distances"]].itertuples(index=False):
        apart[:] = 0
        for own, other in zip(table, distances, strict=True):
            np.abs(np.subtract(own, other, out=difference), out=difference)
            np.maximum(apart, difference, out=apart)
        # The bound is loosened by more than rounding can do to the distances.
        sums = norms + query @ query
        bounds = (sums - apart**2) / 2 + 1e-5 * (sums + 1)
        bounds[keys == row] = -np.inf
        best_scores, best_ids = np.empty(0), np.empty(0, dtype=ids.dtype)
        left = np.arange(len(ids))
        while len(left):
            if len(left) > STEP:
                split = np.argpartition(-bounds[left], STEP)
                part, left = left[split[:STEP]], left[split[STEP:]]
            else:
                part, left = left, left[:0]
            part = part[bounds[part] > -np.inf]
            scores, own = np.append(best_scores, vectors[part] @ query), np.append(best_ids, ids[part])
            top = _best(scores, own, k)
            best_scores, best_ids = scores[top], own[top]
            if len(best_scores) == k:
                left = left[bounds[left] >= best_scores[-1]]
        found.append(pd.DataFrame({"row": row, "query_id": query_id, "vec_id": best_ids, "score": best_scores.astype("int64")}))
    return pd.concat(found)


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers as doubles; ``is_query`` is an SQL
    condition on ``vec_id``.  Null vectors and ones with null or non-finite components take no
    part, nor do rows without a vec_id and vectors of another length than most.  A query's own row is never its candidate; rows that
    repeat a vec_id are vectors of their own, as candidates and as queries.  Equal scores go to
    the smaller vec_id.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; fewer than ``k`` rows if there are fewer candidates.

    Vectors are dealt into blocks of bounded size by a hash of their id; every block of
    queries meets every block of candidates, and the k best of each are merged.
    """
    finite = "vec_id is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('inf'))"
    usable = vectors.select("vec_id", "vector").where(finite)
    pivots = pivot_vectors(usable)
    if not len(pivots):
        return usable.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0L as score").limit(0)
    usable = usable.where(F.size("vector") == pivots.shape[1])
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    schema = "row bigint, vec_id bigint, vector array<double>, distances array<double>"
    usable = usable.select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector")
    table = stored(usable.mapInArrow(lambda batches: _with_distances(batches, shared.value), schema), "pivot_table")

    def blocks(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        count = -(-df.count() // size) or 1
        return df.withColumn(name, F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")), count

    rows, row_blocks = blocks(table, CANDIDATE_BLOCK, "i")
    queries, query_blocks = blocks(table.where(is_query), QUERY_BLOCK, "j")
    rows = rows.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = queries.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _search(left, right, k)

    found = queries.groupBy("i", "j").cogroup(rows.groupBy("i", "j")).applyInPandas(
        search, "row bigint, query_id bigint, vec_id bigint, score bigint"
    )
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return (
        found.groupBy("row", "query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "one"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", (-F.col("one.s")).alias("score"))
    )


def top_vectors_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth embedding, in steps of 1/64."""
    def whole(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64).cast("double"))

    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", whole).alias("vector"))
    return top_inner_products(vectors, "vec_id % 20 = 0")
