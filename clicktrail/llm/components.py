"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.storage import stored


def _with_smallest(links: DataFrame) -> DataFrame:
    """Both directions of every link, with the smallest node next to (or equal to) each ``u``."""
    both = links.select("u", "v").unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``u``, ``v``) with the smallest node it can reach.

    Returns ``node`` and ``component`` for nodes that have a link to another node.  Each
    round hangs larger neighbours, then smaller ones, on the smallest neighbour, so paths
    halve until every component is a star; each round's links are written to the shared
    folder, and only their number and a checksum reach the driver.
    """
    links = stored(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        large = _with_smallest(links).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = stored(small.where("u <> v").distinct(), "links")
