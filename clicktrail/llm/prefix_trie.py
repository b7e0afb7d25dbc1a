"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns; the root is the empty one.  Computing a shared
beginning once instead of once for each conversation saves its tokens, which the trie sums
up over every subtree by parallel tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.storage import stored
from clicktrail.llm.tree_totals import subtree_totals
from clicktrail.operators.visitor_scan import SUM, Running, running_values

# Ids of conversations that are written as one piece of text before they are hashed.
IDS_A_PIECE = 4096


def numbered_turns(turns: DataFrame, **scan) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of every turn.

    Turns are in the order of ``turn``, null first, then of role and text, so ties are the same
    in every run.  Null roles and texts become empty; repeated rows are turns of their own; rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    blank = F.lit("")
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    )
    order = [F.col("turn"), F.col("role"), F.col("text")]
    placed = running_values(rows, ["conv_id"], order, [Running("place", SUM, F.lit(1).cast("long"))], **scan)
    return placed.select("conv_id", "place", "role", "text")


def _key(place: Column, sums: list[Column]) -> Column:
    return F.concat_ws(":", place.cast("string"), *[F.hex(s) for s in sums])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame, **scan) -> DataFrame:
    """Every prefix of every conversation: ``conv_id``, ``depth``, ``chars`` of its last text, ``key``, ``parent``.

    Equal prefixes have equal keys: running sums of 128 hash bits of each turn and its place.
    """
    first, second = F.xxhash64("place", "role", "text"), F.xxhash64("text", "place", "role", F.lit(1))
    low = F.lit(0xFFFFFFFF).cast("long")
    parts = [F.shiftrightunsigned(first, 32), first.bitwiseAND(low), F.shiftrightunsigned(second, 32), second.bitwiseAND(low)]
    hashed = numbered_turns(turns, **scan).select(
        "conv_id", "place", F.length("text").cast("long").alias("chars"), *[p.alias(f"part_{i}") for i, p in enumerate(parts)]
    )
    sums = [Running(f"sum_{i}", SUM, F.col(f"part_{i}")) for i in range(4)]
    summed = running_values(hashed, ["conv_id"], [F.col("place")], sums, **scan)
    zero = F.lit(0).cast("long")
    own = summed.select(
        "conv_id",
        F.col("place").alias("depth"),
        "chars",
        _key(F.col("place"), [F.col(f"sum_{i}") for i in range(4)]).alias("key"),
        _key(F.col("place") - 1, [F.col(f"sum_{i}") - F.col(f"part_{i}") for i in range(4)]).alias("parent"),
    )
    every = conversations.where("conv_id is not null").select("conv_id").distinct()
    root = every.select("conv_id", zero.alias("depth"), zero.alias("chars"), _key(zero, [zero] * 4).alias("key"), F.lit(None).cast("string").alias("parent"))
    return own.unionAll(root)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, joined by commas; pieces of a key follow each other in order."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        found = []
        for one, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist(), strict=True):
            if one == key:
                digest.update(b",")
            else:
                found.append((key, digest.hexdigest()))
                key, digest = one, hashlib.sha256()
            digest.update(piece.encode())
        yield _digest_rows([f for f in found if f[0] is not None])
    yield _digest_rows([] if key is None else [(key, digest.hexdigest())])


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    keys, digests = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string())], names=["key", "ends_sha256"])


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256`` of the nodes at which conversations end.

    Ids are sorted and written out in pieces of bounded size, in parallel; the hash of a node
    then reads its pieces one after another and never holds more than one batch.
    """
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("last")).select("conv_id", "last.key")
    number = F.floor(F.col("conv_id") / IDS_A_PIECE).alias("number")
    piece = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = last.groupBy("key", number).agg(piece.alias("piece"))
    return pieces.repartition("key").sortWithinPartitions("key", "number").select("key", "piece").mapInArrow(
        _joined_digests, "key string, ends_sha256 string"
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame, **scan) -> DataFrame:
    """One row for every node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` lists every ``conv_id``, also those without a turn, which end at the root;
    without any conversation there is no root either.  ``numbered_turns`` says how turns are
    ordered and what becomes of nulls and repeated rows.

    Returns ``conv_id`` (the node's smallest conversation; with ``depth`` it names the node),
    ``depth``, ``parent_conv_id``, ``n_convs`` that begin so, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` of its subtree (code points of a shared turn, once for every conversation
    but one), and ``ends_sha256``, a digest of the ids of those that end here.
    """
    prefixes = stored(conversation_prefixes(turns, conversations, **scan), "conversation_prefixes")
    shared = prefixes.groupBy("key", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    children = shared.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = shared.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stored(nodes, "trie_nodes")
    own = nodes.select(
        F.col("key").alias("id"), "parent", "depth",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    totals = subtree_totals(own, ["n_leaves", "saved_tokens"]).withColumnRenamed("id", "key")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "key")
        .join(_end_digests(prefixes), "key", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
