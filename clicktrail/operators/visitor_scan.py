"""Running per-visitor values over an ordered hit sequence, safe for very hot visitors.

Attribution needs, for every hit, values such as "the visitor's first non-NULL keyword up
to and including this hit" or "the latest non-NULL revenue so far".  The textbook form is
one window partitioned by visitor, but that sends all hits of a visitor to one task, and
a proxy address can hold a large share of all traffic.

``running_values`` computes the same values as a two-level prefix scan:

1. Rows sampled by a hash of their place in the order tell where each visitor's hits have to
   be cut so that about ``rows_per_chunk`` lie between two cuts.  A cut is a place in the
   full order, not only a time, so a burst within one second is spread like any other hits.
   There are no more cuts than rows divided by ``rows_per_chunk``, so their table is small;
   most visitors have none and are one chunk.
2. A window partitioned by (visitor, chunk) gives each row the value within its chunk.
3. A partial aggregate summarises each chunk of a split visitor, a window over those
   small summaries carries values from earlier chunks, and a join on (visitor, chunk)
   merges them back.  The join reuses the window's hash partitioning, so the hit rows
   are shuffled once.

Results are exact whatever the chunking; chunking only decides how work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST = "first"
LAST = "last"
PRIOR = "prior"
SUM = "sum"

DEFAULT_ROWS_PER_CHUNK = 2_000_000
# Sampled rows between two cuts: chunk sizes differ by about a sixteenth.
SAMPLES_PER_CHUNK = 256
# A visitor can have fewer than two to this power cuts.
CUT_BITS = 24


@dataclass(frozen=True)
class Running:
    """One running value: ``kind`` is "first" or "last" (non-NULL values up to and including
    the row), "prior" (the last non-NULL value strictly before the row) or "sum"."""

    name: str
    kind: str
    value: Column


def running_values(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column],
    values: Sequence[Running],
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Add one column per ``Running`` spec, computed over rows of the same key up to this row.

    ``order_cols`` are ascending (NULLs first) and give the order within a key.  Rows that
    are equal in all of them stay in one chunk, so an order that ends in an id splits best.
    Keys are compared NULL-safely: NULL is one key.
    """
    for spec in values:
        if spec.kind not in (FIRST, LAST, PRIOR, SUM):
            raise ValueError(f"unknown running kind {spec.kind!r}")
    names = [spec.name for spec in values]
    base = df.select(
        "*",
        F.struct(*[F.col(c) for c in key_cols]).alias("_vkey"),
        F.struct(*order_cols).alias("_ord"),
    )

    cuts = _cuts(base.select("_vkey", "_ord"), rows_per_chunk)
    # Values are computed after the split join, so the summary branch evaluates them only
    # for rows of split visitors.
    tagged = base.join(F.broadcast(cuts), base["_vkey"] == cuts["_split_key"], "left").select(
        *base.columns,
        F.when(F.col("_split_key").isNull(), F.lit(0)).otherwise(_cuts_up_to("_ord")).alias("_chunk"),
        F.col("_split_key").isNotNull().alias("_is_split"),
        *[spec.value.alias(f"_val_{i}") for i, spec in enumerate(values)],
    )

    within = Window.partitionBy("_vkey", "_chunk").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = Window.partitionBy("_vkey", "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select(
        *[c for c in tagged.columns if not c.startswith("_val_")],
        *[
            _running_expr(spec.kind, F.col(f"_val_{i}"), earlier if spec.kind == PRIOR else within).alias(f"_loc_{i}")
            for i, spec in enumerate(values)
        ],
    )

    summary = (
        tagged.where(F.col("_is_split"))
        .groupBy("_vkey", "_chunk")
        .agg(*[_chunk_summary(spec.kind, F.col(f"_val_{i}")).alias(f"_sum_{i}") for i, spec in enumerate(values)])
    )
    before = Window.partitionBy("_vkey").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_vkey",
        "_chunk",
        *[_carry_expr(spec.kind, F.col(f"_sum_{i}"), before).alias(f"_car_{i}") for i, spec in enumerate(values)],
    )

    joined = local.join(carry, ["_vkey", "_chunk"], "left")
    out = joined.select(
        *[c for c in df.columns],
        *[_combine(spec.kind, F.col(f"_loc_{i}"), F.col(f"_car_{i}")).alias(name) for i, (spec, name) in enumerate(zip(values, names))],
    )
    return out


def _cuts(places: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Keys to split, with the sorted places in their order at which a new chunk begins."""
    samples = min(SAMPLES_PER_CHUNK, rows_per_chunk)
    every = rows_per_chunk // samples
    sampled = places if every == 1 else places.where(F.pmod(F.xxhash64("_ord"), F.lit(every)) == 0)
    number = F.row_number().over(Window.partitionBy("_vkey").orderBy("_ord"))
    return (
        sampled.withColumn("_number", number)
        .where(F.col("_number") % samples == 0)
        .groupBy(F.col("_vkey").alias("_split_key"))
        .agg(F.sort_array(F.collect_list("_ord")).alias("_cut_places"))
    )


def _cuts_up_to(place: str) -> Column:
    """How many of the sorted ``_cut_places`` are not after ``place``, by binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(CUT_BITS))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda found, step: F.when(
            F.get("_cut_places", found + step - 1) <= F.col(place), found + step
        ).otherwise(found),
    )


def _running_expr(kind: str, value: Column, window) -> Column:
    if kind == FIRST:
        return F.first(value, ignorenulls=True).over(window)
    if kind in (LAST, PRIOR):
        return F.last(value, ignorenulls=True).over(window)
    return F.sum(value).over(window)


def _chunk_summary(kind: str, value: Column) -> Column:
    ordered = F.when(value.isNotNull(), F.col("_ord"))
    if kind == FIRST:
        return F.min_by(value, ordered)
    if kind in (LAST, PRIOR):
        return F.max_by(value, ordered)
    return F.sum(value)


def _carry_expr(kind: str, value: Column, window) -> Column:
    if kind == FIRST:
        return F.first(value, ignorenulls=True).over(window)
    if kind in (LAST, PRIOR):
        return F.last(value, ignorenulls=True).over(window)
    return F.sum(value).over(window)


def _combine(kind: str, local: Column, carried: Column) -> Column:
    if kind == FIRST:
        return F.coalesce(carried, local)
    if kind in (LAST, PRIOR):
        return F.coalesce(local, carried)
    return F.when(carried.isNull(), local).when(local.isNull(), carried).otherwise(local + carried)
