"""Conversations rebuilt from messages that quote each other.

Quoted lines begin with ``>``, once for each level.  What a reply quotes is hashed and
joined to the message that says it, which gives the reply's place in a conversation; the
quotes themselves are dropped.  All of it runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.storage import stored

_QUOTED = r"^\s*>"


def _print(lines: Column) -> Column:
    """A hash of lines without regard to case and white space; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(F.array_join(lines, " ")), r"\s+", " "))
    return F.when(plain != "", F.sha2(plain, 256))


def _passages(lines: Column) -> Column:
    """Runs of lines between blank ones: a hash of the ``whole`` run and one of each line."""
    text = F.regexp_replace(F.regexp_replace(F.lower(F.array_join(lines, "\n")), r"[^\S\n]+", " "), r" ?\n ?", "\n")
    runs = F.filter(F.split(F.trim(text, F.lit(" \n")), r"\n\n+"), lambda run: run != "")
    return F.transform(
        runs,
        lambda run: F.struct(
            F.xxhash64(F.translate(run, "\n", " ")).alias("whole"),
            F.transform(F.split(run, "\n"), lambda line: F.xxhash64(line)).alias("lines"),
        ),
    )


def _hashes(passages: str) -> Column:
    """The distinct hashes of passages and of their lines."""
    return F.array_distinct(F.flatten(F.transform(passages, lambda p: F.array_append(p["lines"], p["whole"]))))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Split ``text`` into the message's own words and what it quotes.

    Returns ``message_id``; ``own_text`` without quoted lines; ``levels``, the deepest quote
    level; and hashes: ``whole_print`` of the full text, ``own_print`` of the own words,
    ``quote_print`` of all quoted lines with one level removed, which is the full text of the
    message answered, and ``passage_print`` and ``inner_print`` of the lines quoted at exactly
    the first and the second level.  ``said`` and ``cited`` are the passages of the own words
    and of the first level, each a run of lines that nothing interrupts.
    """
    lines = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    marks = F.transform("lines", lambda x: F.length(F.regexp_replace(F.regexp_extract(x, r"^[\s>]*", 0), r"\s", "")))
    own = F.filter("lines", lambda x: ~F.rlike(x, F.lit(_QUOTED)))
    quoted = F.transform(F.filter("lines", lambda x: F.rlike(x, F.lit(_QUOTED))), lambda x: F.regexp_replace(x, _QUOTED, ""))
    passage = F.filter("quoted", lambda x: ~F.rlike(x, F.lit(_QUOTED)))
    inner = F.filter("quoted", lambda x: F.rlike(x, F.lit(_QUOTED)) & ~F.rlike(x, F.lit(_QUOTED + r"\s*>")))
    # Lines of other levels become blank, so that they part the passages around them.
    said = F.transform("lines", lambda x: F.when(F.rlike(x, F.lit(_QUOTED)), "").otherwise(x))
    first = F.transform(
        "lines", lambda x: F.when(F.rlike(x, F.lit(_QUOTED + r"(?!\s*>)")), F.regexp_replace(x, _QUOTED, "")).otherwise("")
    )
    return (
        messages.select("message_id", lines.alias("lines"))
        .select("message_id", "lines", own.alias("own"), quoted.alias("quoted"), F.array_max(marks).alias("levels"))
        .select(
            "message_id",
            F.trim(F.array_join("own", "\n"), F.lit(" \n\t")).alias("own_text"),
            "levels",
            _print(F.col("lines")).alias("whole_print"),
            _print(F.col("own")).alias("own_print"),
            _print(F.col("quoted")).alias("quote_print"),
            _print(passage).alias("passage_print"),
            _print(F.transform(inner, lambda x: F.regexp_replace(x, _QUOTED, ""))).alias("inner_print"),
            _passages(said).alias("said"),
            F.when(F.col("levels") > 0, _passages(first)).alias("cited"),
        )
    )


def _first_with(parsed: DataFrame, key: Column, name: str, found: str) -> DataFrame:
    """One message for each hash: the smallest id, however many messages say the same."""
    keyed = parsed.where("message_id is not null").select(key.alias(name), "message_id")
    return keyed.where(F.col(name).isNotNull()).groupBy(name).agg(F.min("message_id").alias(found))


def _most_cited(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """The earlier message that says most of the passages a reply cites, as ``message_id``, ``cited_from``.

    A passage is said by a message that has the whole of it or each of its lines.  Compared
    are the first messages to say any cited passage or line, so common ones cost no more than
    others.  If most of what is cited is unknown, as where the original is missing, a common
    greeting alone links nothing.
    """
    said = parsed.where("message_id is not null").select("message_id", _hashes("said").alias("hashes"))
    first = said.select(F.explode("hashes").alias("hash"), "message_id").groupBy("hash").agg(F.min("message_id").alias("original"))
    wanted = replies.select("message_id", F.explode(_hashes("cited")).alias("hash"))
    pairs = wanted.join(first, "hash").where("original < message_id").select("message_id", "original").distinct()
    has = F.filter(
        "cited", lambda p: F.array_contains("hashes", p["whole"]) | (F.size(F.array_except(p["lines"], F.col("hashes"))) == 0)
    )
    compared = (
        pairs.join(said.withColumnRenamed("message_id", "original"), "original")
        .join(replies.select("message_id", "cited"), "message_id")
        .select("message_id", "original", F.size(has).alias("n"), F.size("cited").alias("all"))
        .where("n > 0")
    )
    best = F.max_by("original", F.struct("n", -F.col("original"))).alias("cited_from")
    found = compared.groupBy("message_id").agg(best, F.sum("n").alias("known"), F.max("all").alias("all"))
    return found.where("known * 2 >= all").select("message_id", "cited_from")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order messages (``message_id``, ``text``) into conversations by what they quote.

    A message answers the one whose full text it quotes; else, as deep quotes are often cut,
    the one whose own words and first-level passage are its first two levels; else the one
    whose own words are its first level; else, as often only a paragraph or a line is quoted,
    the one that says most of the passages at its first level.  Of several that say the same
    it is the one with the smallest id.  A message whose quote is unknown begins a conversation, as does one without a quote, and
    one that would answer itself.  An answer's id must be larger than its original's.

    Returns for every row ``conversation_id`` (its first message), ``position`` (answers
    between the two), ``message_id``, ``reply_to`` and ``text`` without quotes.  A null text
    becomes an empty one; a message without an id is a conversation of its own.
    """
    # A pair of levels is null, and so matches nothing, unless both are there.
    parsed = parse_quotes(messages).withColumn("pair_print", F.sha2(F.concat("passage_print", "inner_print"), 256))
    parsed = stored(parsed, "parsed_messages")
    exact = _first_with(parsed, F.col("whole_print"), "quote_print", "exact")
    paired = _first_with(parsed, F.sha2(F.concat("own_print", "passage_print"), 256), "pair_print", "paired")
    partial = _first_with(parsed, F.col("own_print"), "passage_print", "partial")
    earlier = (F.when(F.col(name) < F.col("message_id"), F.col(name)) for name in ("exact", "paired", "partial"))
    linked = (
        parsed.join(exact, "quote_print", "left")
        .join(paired, "pair_print", "left")
        .join(partial, "passage_print", "left")
        .select("message_id", F.coalesce(*earlier).alias("reply_to"), F.col("own_text").alias("text"), "cited")
    )
    linked = stored(linked, "linked_messages")
    open_replies = linked.where("reply_to is null and message_id is not null and size(cited) > 0")
    cited = _most_cited(parsed, open_replies.select("message_id", "cited"))
    reply_to = F.coalesce("reply_to", F.when(F.size("cited") > 0, F.col("cited_from")))
    linked = linked.join(cited, "message_id", "left").select("message_id", reply_to.alias("reply_to"), "text")
    linked = stored(linked, "linked_passages")

    # Follow the links to each conversation's first message, twice as far in every round;
    # paths that have reached it are set aside.
    unfinished = linked.where("reply_to is not null").groupBy("message_id").agg(F.min("reply_to").alias("first"))
    unfinished = stored(unfinished.withColumn("position", F.lit(1).cast("long")), "reply_paths")
    paths = unfinished.limit(0)
    while not unfinished.isEmpty():
        further = paths.unionAll(unfinished).toDF("first", "next", "more")
        longer = stored(unfinished.join(further, "first", "left"), "reply_paths")
        paths = paths.unionAll(longer.where("next is null").select("message_id", "first", "position"))
        unfinished = longer.where("next is not null").selectExpr("message_id", "next as first", "position + more as position")
    return linked.join(paths, "message_id", "left").select(
        F.coalesce("first", "message_id").alias("conversation_id"),
        F.coalesce("position", F.lit(0)).alias("position"),
        "message_id",
        "reply_to",
        "text",
    )
