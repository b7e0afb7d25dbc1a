"""Secrets in texts, found through a trigram index.

Every rule's regular expression gives a Boolean query over trigrams that any match must
contain.  An index of those trigrams tells which texts can match; only these are searched
with the expression.  Rules without such trigrams search every text.  All of it runs as
Spark SQL functions.
"""

from __future__ import annotations

from itertools import product
from re import _constants as code
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.storage import stored
from clicktrail.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: its expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int
    least: int


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Widely published formats of further credentials.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 27),
)
RULES = BASE_RULES + MORE_RULES
MASK = "[secret]"

# Character classes of up to this many characters are spelled out in the trigram query.
SPELLED_OUT = 8


def _fragments(tree: list) -> list[set[str] | None]:
    """What an expression's parts match: a set of exact strings, or None for anything else."""
    out: list[set[str] | None] = []
    for kind, value in tree:
        if kind is code.LITERAL:
            out.append({chr(value)})
        elif kind is code.IN and len(value) <= SPELLED_OUT and all(k is code.LITERAL for k, _ in value):
            out.append({chr(v) for _, v in value})
        elif kind is code.SUBPATTERN:
            out += _fragments(value[3])
        elif kind is code.BRANCH:
            exact = [_joined(_fragments(branch)) for branch in value[1]]
            out.append(set().union(*(e[0] for e in exact)) if all(len(e) == 1 and e[0] for e in exact) else None)
        elif kind is code.MAX_REPEAT and value[:2] == (0, 1):
            inner = _joined(_fragments(value[2]))
            out.append({""} | inner[0] if len(inner) == 1 and inner[0] else None)
        else:
            out.append(None)
    return out


def _joined(fragments: list[set[str] | None]) -> list[set[str]]:
    """Join neighbouring exact parts; the empty set stands for parts that match anything."""
    runs: list[set[str]] = [{""}]
    for part in fragments:
        if part is None:
            runs += [set(), {""}]
        else:
            runs[-1] = {a + b for a, b in product(runs[-1], part)}
    return [r for r in runs if r != {""}]


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of an expression: every match contains all trigrams of one of them.

    Trigrams are in lower case.  An empty list means that no trigram is mandatory.
    """
    alternatives: list[set[str]] = [set()]
    for run in _joined(_fragments(list(parser.parse(pattern)))):
        own = [{s.lower()[i : i + 3] for i in range(len(s) - 2)} for s in run]
        if own and all(own):
            alternatives = [a | b for a, b in product(alternatives, own)]
    return alternatives if all(alternatives) else []


def _text_key(text: str) -> Column:
    """Equal texts share their postings; a clash only adds a candidate."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram`` and the ``text_key`` of every text that contains it."""
    lowered = docs.select(_text_key("text").alias("text_key"), F.lower("text").alias("lowered"))
    wanted = F.array(*map(F.lit, trigrams))
    present = F.filter(wanted, lambda t: F.contains(F.col("lowered"), t))
    return lowered.select("text_key", F.explode(present).alias("trigram")).distinct()


def candidate_texts(postings: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """Intersect postings: ``text_key`` and the ``kinds`` of rules whose query it satisfies."""
    rows = [
        (kind, number, trigram, len(alternative))
        for kind, alternatives in queries.items()
        for number, alternative in enumerate(alternatives)
        for trigram in sorted(alternative)
    ]
    needs = postings.sparkSession.createDataFrame(rows, "kind string, number int, trigram string, needed int")
    return (
        postings.join(F.broadcast(needs), "trigram")
        .groupBy("text_key", "kind", "number", "needed")
        .agg(F.count("*").alias("found"))
        .where("found = needed")
        .groupBy("text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(rule: Rule, order: int) -> Column:
    """Start and end of the rule's matches, from the lengths of what lies between them."""
    between = F.split("text", rule.pattern, -1)
    lengths = F.arrays_zip(
        F.transform(F.slice(between, 1, F.size(rule.kind)), F.length).alias("before"),
        F.transform(rule.kind, F.length).alias("own"),
        F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("checked"),
    )
    span = "struct<start:int,rank:int,end:int,kind:string>"
    start = F.struct(F.lit(0).alias("place"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(found: Column, one: Column) -> Column:
        begin = found["place"] + one["before"]
        end = begin + one["own"]
        new = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(one["checked"] >= rule.least, F.concat(found["spans"], F.array(new))).otherwise(found["spans"])
        return F.struct(end.alias("place"), kept.alias("spans"))

    spans = F.aggregate(lengths, start, add, lambda found: found["spans"])
    return F.when(F.size(rule.kind) > 0, spans).otherwise(F.array().cast(f"array<{span}>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secret_spans`` to every row of ``docs``, which has a column ``text``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``rank`` (the
    rule's place); spans are sorted by start, then rank.  A rule's matches are its leftmost
    ones that do not overlap; those whose checked group is too short are then dropped.
    Matches of different rules may overlap.  A null or empty text has no spans.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for alternatives in queries.values() for a in alternatives for t in a})
    postings = stored(trigram_postings(docs, trigrams), "trigram_postings")
    rows = docs.drop("secret_spans").select(F.struct("*").alias("row"))
    joined = rows.withColumn("text_key", _text_key("row.text")).join(candidate_texts(postings, queries), "text_key", "left")
    joined = joined.select("row", "row.text", "kinds")
    nothing = F.array().cast("array<string>")

    def matches(rule: Rule) -> Column:
        everywhere = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        possible = F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.col("text").isNotNull()
        return F.when(possible, everywhere).otherwise(nothing)

    matched = joined.select("row", "text", *(matches(r).alias(r.kind) for r in rules))
    spans = matched.select("row", F.array_sort(F.concat(*(_spans(r, i) for i, r in enumerate(rules)))).alias("secret_spans"))
    return spans.select("row.*", "secret_spans")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by ``MASK``; overlapping spans become one.

    All rows and columns stay; ``n_chars``, where there is one, follows the new text.
    """
    given = "secret_spans_before"
    found = find_secrets(docs.withColumnRenamed("secret_spans", given))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["place"] + 1, span["start"] - done["place"])
        fresh = F.struct(span["end"].alias("place"), F.concat(done["out"], between, F.lit(MASK)).alias("out"))
        longer = F.struct(F.greatest(done["place"], span["end"]).alias("place"), done["out"].alias("out"))
        return F.when(span["start"] >= done["place"], fresh).otherwise(longer)

    start = F.struct(F.lit(0).alias("place"), F.lit("").alias("out"))
    masked = F.aggregate("secret_spans", start, cut, lambda done: F.concat(done["out"], F.substring(F.col("text"), done["place"] + 1, F.length("text"))))
    changed = found.withColumn("text", F.when(F.size("secret_spans") > 0, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return changed.select(*(F.col(given).alias(c) if c == "secret_spans" else F.col(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a checksum of those, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secret_spans", lambda s: s["rank"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans"))
