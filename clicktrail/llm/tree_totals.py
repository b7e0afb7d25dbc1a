"""Totals over every subtree of a forest, by parallel tree contraction.

Each round rakes: leaves hand their values to their parents and leave.  It then compresses:
in chains of nodes with one child, every node at an odd place is taken out and its child
hangs on its parent instead.  So a tree of any shape, also one that is a single long chain,
is gone after a number of rounds in the order of the logarithm of its size.  Nodes taken out
of chains then learn their totals from the child that stayed, twice as far in every round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.storage import stored


def _round(alive: DataFrame, values: list[str], bit: int) -> DataFrame:
    """Rake the leaves, then compress chains: nodes whose depth has ``bit`` set, under ones without.

    Of two neighbours in a chain at most one is taken out.  ``<value>_up`` is what the nodes
    taken out above a node add to what it hands to its parent.
    """
    leaf = F.col("kids") == 0
    ups = [f"{v}_up" for v in values]
    from_kids = (
        alive.where("parent is not null")
        .groupBy(F.col("parent").alias("id"))
        .agg(
            F.count_if(leaf).alias("raked"),
            *[F.sum(F.when(leaf, F.col(v) + F.col(up)).otherwise(0)).alias(f"{v}_raked") for v, up in zip(values, ups, strict=True)],
            F.max(F.when(~leaf, F.struct("id", *ups))).alias("heir"),
        )
    )
    inner = alive.where(~leaf).join(from_kids, "id")
    inner = inner.select(
        "id", "parent", "depth", "parent_depth", (F.col("kids") - F.col("raked")).alias("kids"),
        *[(F.col(v) + F.col(f"{v}_raked")).alias(v) for v in values], *ups, "heir",
    )

    def marked(depth: str) -> Column:
        return F.shiftright(depth, bit).bitwiseAND(F.lit(1)) == 1

    out = (F.col("kids") == 1) & F.col("parent").isNotNull() & marked("depth") & ~marked("parent_depth")
    inner = inner.withColumn("out", F.coalesce(out, F.lit(False)))
    passed_on = inner.where("out").select(
        F.col("heir.id").alias("id"), F.col("parent").alias("new_parent"), F.col("parent_depth").alias("new_depth"),
        *[(F.col(v) + F.col(up)).alias(f"{v}_more") for v, up in zip(values, ups, strict=True)],
    )
    linked = inner.join(passed_on, "id", "left").select(
        "id",
        F.coalesce("new_parent", "parent").alias("parent"),
        "depth",
        F.coalesce("new_depth", "parent_depth").alias("parent_depth"),
        "kids",
        *[F.when(F.col("out"), F.col(v) + F.col(f"heir.{up}")).otherwise(F.col(v)).alias(v) for v, up in zip(values, ups, strict=True)],
        *[(F.col(up) + F.coalesce(f"{v}_more", F.lit(0))).alias(up) for v, up in zip(values, ups, strict=True)],
        F.when(F.col("out"), F.col("heir.id")).alias("next"),
        F.col("out").alias("gone"),
    )
    raked = alive.where(leaf).select("*", F.lit(None).cast(alive.schema["id"].dataType).alias("next"), F.lit(True).alias("gone"))
    return linked.unionByName(raked)


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over every node and all below it.

    ``nodes`` has ``id``, ``parent`` (null at a root), ``depth`` (its parent's and 1) and the
    whole-number columns ``values``, without nulls.  Ids are unique and every parent is there.
    Returns ``id`` and the totals under the names of the values.  Every round is written to
    the shared folder; only whether anything is left, and the largest depth, reach the driver.
    """
    kids = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("kids"))
    alive = nodes.join(kids, "id", "left").select(
        "id", "parent", F.col("depth").cast("long"), (F.col("depth") - 1).cast("long").alias("parent_depth"),
        F.coalesce("kids", F.lit(0)).alias("kids"), *[F.col(v).cast("long") for v in values],
        *[F.lit(0).cast("long").alias(f"{v}_up") for v in values],
    )
    alive = stored(alive, "tree_nodes")
    bits = max(1, (alive.agg(F.max("depth")).first()[0] or 0).bit_length())
    gone = [alive.limit(0).select("id", F.col("id").alias("next"), *values)]
    while not alive.isEmpty():
        after = stored(_round(alive, values, (len(gone) - 1) % bits), "tree_round")
        gone.append(after.where("gone").select("id", "next", *values))
        alive = after.where("not gone").drop("next", "gone")
    totals = reduce(DataFrame.unionAll, gone)
    while not totals.where("next is not null").isEmpty():
        further = totals.select(F.col("id").alias("next"), F.col("next").alias("further"), *[F.col(v).alias(f"{v}_below") for v in values])
        longer = totals.where("next is not null").join(further, "next")
        longer = longer.select("id", F.col("further").alias("next"), *[(F.col(v) + F.col(f"{v}_below")).alias(v) for v in values])
        totals = stored(totals.where("next is null").unionAll(longer), "tree_totals")
    return totals.drop("next")
