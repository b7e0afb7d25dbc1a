"""Re-sent copies of landed hits.

A re-sent hit repeats the whole row, id included, so one copy per ``hit_id`` is the hit.
De-duplication is an aggregate on ``hit_id``: partial aggregation removes most copies
before the shuffle, and no id is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_hits(hits: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per hit_id, keeping ``columns`` (all columns by default).

    Copies of a hit are identical rows, so a DISTINCT over the needed columns (hit_id
    included) keeps exactly one row per hit.  Projecting first keeps the shuffle narrow,
    and DISTINCT runs as a code-generated hash aggregate, where a first-value aggregate
    per id would need sort-based aggregation on both sides of the shuffle.
    """
    keep = list(dict.fromkeys(["hit_id", *(columns if columns is not None else hits.columns)]))
    return hits.select(*keep).distinct()


def duplicate_hits(hits: DataFrame) -> DataFrame:
    """Hits landed more than once, with their number of copies."""
    return (
        hits.groupBy("hit_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("ip").alias("ip"), F.first("hit_time_gmt").alias("hit_time_gmt"))
        .where(F.col("copies") > 1)
    )
