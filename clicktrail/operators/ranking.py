"""Ranking without gathering a whole table or a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.visitor_scan import SUM, Running, running_values

DEFAULT_SALT_BUCKETS = 64


def rank_descending(df: DataFrame, value: str, name: str = "rank", **scan) -> DataFrame:
    """SQL ``rank()`` over ``value`` descending with NULLs last, across the whole table.

    Rank is 1 plus the number of rows with a strictly larger value.  Rows are first counted
    per distinct value (a partial aggregate), a chunked running sum over the distinct
    values gives the rows ahead of each, and a join attaches the rank back.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    order = [F.col(value).isNull(), -F.col(value)]
    ahead = running_values(
        counts.withColumn("_all", F.lit(0)),
        ["_all"],
        order,
        [Running("_through", SUM, F.col("_rows"))],
        **scan,
    ).select(F.struct(F.col(value)).alias("_rank_key"), (F.col("_through") - F.col("_rows") + 1).cast("int").alias(name))
    return df.join(ahead, F.struct(F.col(value)) == F.col("_rank_key"), "left").drop("_rank_key")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "position",
    tie_col: str | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k.

    A hot group is first split by a hash of ``tie_col`` (or of all columns) into
    ``salt_buckets`` parts; each part keeps its own top ``k`` and the final ranking runs
    over at most ``k * salt_buckets`` rows per group.  The result is exact because a
    group's top ``k`` lies within the union of its parts' top ``k``.
    """
    salt_source = [F.col(tie_col)] if tie_col else [F.col(c) for c in df.columns]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_source), F.lit(salt_buckets)))
    group_key = [F.col(c) for c in group_cols]
    within_part = Window.partitionBy(*group_key, F.col("_salt")).orderBy(*order)
    survivors = salted.withColumn("_pos", F.row_number().over(within_part)).where(F.col("_pos") <= k).drop("_pos", "_salt")
    overall = Window.partitionBy(*group_key).orderBy(*order)
    return survivors.withColumn(position, F.row_number().over(overall)).where(F.col(position) <= k)
