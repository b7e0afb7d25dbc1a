"""Purchases whose published report values changed once later files brought earlier hits.

Two times matter here: when a hit happened, and when its file landed.  The restated values of a
purchase use all hits up to it; the published ones only those that had landed with it.  Most
purchases need one scan: if their credited hits had landed in time, both versions are the same.
For the others, hits are entered into a binary tree over landing times, once for each level, and
a purchase looks up the few branches that cover all landings up to its own.  So each branch is
an ordinary scan by hit time, and no purchase is compared with all hits of its visitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.functions.product import lenient_amount
from clicktrail.operators.attribution import file_hit_order
from clicktrail.operators.enrich import attribution_inputs
from clicktrail.operators.joins import broadcast_if_small
from clicktrail.operators.visitor_scan import FIRST, LAST, Running, running_values
from clicktrail.plans.ingest import delivered_hits_dedup
from clicktrail.schema import PURCHASE
from clicktrail.session import work_table
from clicktrail.sources import tables

LINE = ("file_name", "line_no")
# Report values: the column they come from, and whether the first or the last one counts.
VALUES = {"domain": FIRST, "keyword": FIRST, "revenue_text": LAST}


def with_landing(hits: DataFrame, feed_files: DataFrame) -> tuple[DataFrame, int]:
    """Add ``landing``, the place (from 0) of a hit's file among all landing times, and their number.

    Files without a manifest row land together, after all others.
    """
    times = feed_files.where("landed_at is not null").select("landed_at").distinct()
    # One row for each landing time: small next to the files, let alone the hits.
    places = times.select("landed_at", (F.row_number().over(Window.orderBy("landed_at")) - 1).alias("landing"))
    files = work_table(feed_files.select("file_name", "landed_at").join(places, "landed_at"), "file_landings")
    last = (files.agg(F.max("landing")).first()[0] or 0) + 1
    known = broadcast_if_small(files.select("file_name", "landing"))
    return hits.join(known, "file_name", "left").withColumn("landing", F.coalesce("landing", F.lit(last))), last + 1


def _covering(landing: Column, levels: int) -> Column:
    """Branches (level, number) that together hold all landings up to this one: one per set bit."""
    count = landing + 1
    branches = [
        F.when(F.shiftright(count, n).bitwiseAND(F.lit(1)) == 1, F.struct(F.lit(n).alias("level"), (F.shiftright(count, n) - 1).alias("branch")))
        for n in range(levels)
    ]
    return F.array_compact(F.array(*branches))


def report_restatements(hits: DataFrame, feed_files: DataFrame, **scan) -> DataFrame:
    """Purchase lines whose domain, keyword or revenue differs between the two versions.

    ``hits`` are clean hits with their ``file_name`` and ``line_no``, each file once.
    """
    landed, landings = with_landing(hits, feed_files)
    inputs = work_table(attribution_inputs(landed, keep=(*LINE, "landing")), "landed_hits")
    order = [*file_hit_order(), *map(F.col, LINE)]

    def sourced(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("landing", F.col(name).alias("value")))

    scanned = running_values(inputs, ["ip"], order, [Running(f"all_{n}", kind, sourced(n)) for n, kind in VALUES.items()], **scan)
    late = [F.coalesce(F.col(f"all_{name}.landing") > F.col("landing"), F.lit(False)) for name in VALUES]
    purchases = scanned.where((F.col("event_list") == PURCHASE) & (late[0] | late[1] | late[2]))
    purchases = work_table(purchases.select(*inputs.columns, *[F.col(f"all_{n}.value").alias(f"restated_{n}") for n in VALUES]), "late_credits")

    # Hits of these purchases' visitors, in one branch of every level, and the purchases themselves.
    levels = landings.bit_length()
    visitors = purchases.select(F.struct("ip").alias("visitor")).distinct()
    entered = F.array(*[F.struct(F.lit(n).alias("level"), F.shiftright("landing", n).alias("branch")) for n in range(levels)])
    place = [c.alias(f"place_{n}") for n, c in enumerate(order)]
    columns = ["ip", F.struct(*place).alias("place"), *LINE]
    valued = inputs.join(visitors, F.struct("ip") == F.col("visitor"), "left_semi").where(
        F.coalesce(*[F.col(n).cast("string") for n in VALUES]).isNotNull()
    )
    offered = valued.select(*columns, F.lit(False).alias("asks"), *VALUES, F.inline(entered))
    asking = purchases.select(
        *columns, F.lit(True).alias("asks"), *[F.lit(None).cast("string").alias(n) for n in VALUES], F.inline(_covering(F.col("landing"), levels))
    )

    def placed(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("place", F.col(name).alias("value")))

    answered = running_values(
        offered.unionAll(asking), ["ip", "level", "branch"], [F.col("place"), F.col("asks")],
        [Running(f"found_{n}", kind, placed(n)) for n, kind in VALUES.items()], **scan,
    )
    best = [(F.min if kind == FIRST else F.max)(f"found_{n}").alias(n) for n, kind in VALUES.items()]
    published = answered.where("asks").groupBy(*LINE).agg(*best)
    published = published.select(*LINE, *[F.col(f"{n}.value").alias(f"published_{n}") for n in VALUES])
    rows = purchases.join(published, list(LINE)).select(
        *LINE,
        *[
            column
            for version in ("published", "restated")
            for column in (
                F.col(f"{version}_domain"),
                F.col(f"{version}_keyword"),
                lenient_amount(F.col(f"{version}_revenue_text")).alias(f"{version}_revenue"),
            )
        ],
    )
    same = [F.col(f"published_{n}").eqNullSafe(F.col(f"restated_{n}")) for n in ("domain", "keyword", "revenue")]
    return rows.where(~(same[0] & same[1] & same[2]))


def report_restatements_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    lines, files = tables.hit_lines(spark, folder), tables.feed_files(spark, folder)
    return report_restatements(delivered_hits_dedup(lines, files), files)
