"""Finding secrets in texts through a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over the trigrams
that any match must contain.  The index holds, for these trigrams, the documents
in whose lower-cased text they occur; intersecting the postings leaves candidate
documents, whose texts the expression then verifies.  Rules without a mandatory
trigram scan every text.  Built-in expressions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from re import _parser as regex_tree
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: matches count when group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False


#: In the order in which spans that start together are listed.
RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6, any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
)

#: A Boolean query: any of these sets of trigrams, each wholly.  An empty set asks for nothing.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset({frozenset()})
MOST_STRINGS = 64


def _any_of(*queries: Query) -> Query:
    sets = frozenset().union(*queries)
    return frozenset(s for s in sets if not any(other < s for other in sets))


def _both(a: Query, b: Query) -> Query:
    return _any_of(frozenset(x | y for x in a for y in b))


def _trigrams(strings: frozenset[str]) -> Query:
    return _any_of(frozenset(
        frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings
    ))


def _analyse(tree: Sequence) -> tuple[frozenset[str] | None, Query]:
    """All strings that ``tree`` matches, if they are few, and the query for its matches."""
    strings, needed, whole = frozenset({""}), ANYTHING, True
    for op, value in tree:
        name, own, query = str(op), None, ANYTHING
        if name == "LITERAL":
            own = frozenset({chr(value).lower()})
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            own = frozenset(chr(v).lower() for _, v in value)
        elif name == "SUBPATTERN":
            own, query = _analyse(value[-1])
        elif name == "BRANCH":
            parts = [_analyse(branch) for branch in value[1]]
            query = _any_of(*(q for _, q in parts))
            if all(s is not None for s, _ in parts):
                own = frozenset().union(*(s for s, _ in parts))
        elif name == "MAX_REPEAT":
            low, high, inner = value
            own, query = _analyse(inner)
            if (low, high) == (0, 1) and own is not None:
                own |= {""}
            elif low != high or low != 1:
                own = None
            query = query if low else ANYTHING
        if own is not None and len(own) * len(strings) <= MOST_STRINGS:
            strings = frozenset(a + b for a in strings for b in own)
        else:
            needed = _both(_both(needed, _trigrams(strings)), query)
            strings, whole = frozenset({""}), False
    return (strings if whole else None), _both(needed, _trigrams(strings))


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` must contain."""
    return _analyse(regex_tree.parse(pattern))[1]


def postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """``trigram, doc_id`` for each of ``trigrams`` that a text of ``docs`` contains."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    present = F.filter(
        F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("text"), t)
    )
    return lowered.select(F.explode(present).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram queries a document meets."""
    clauses = [
        (rule.kind, n, trigram, len(clause))
        for rule in rules
        for n, clause in enumerate(sorted(map(sorted, trigram_query(rule.pattern))))
        for trigram in clause
    ]
    spark = docs.sparkSession
    table = spark.createDataFrame(clauses, "kind string, clause int, trigram string, needed int")
    index = postings(docs, sorted({c[2] for c in clauses}))
    return (
        index.join(F.broadcast(table), "trigram")  # a row for each trigram of a rule
        .groupBy("doc_id", "kind", "clause", "needed").agg(F.collect_set("trigram").alias("found"))
        .filter(F.size("found") == F.col("needed"))
        .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as ``start, rule, stop, kind`` in code points."""
    pattern = F.lit(("(?i)" if rule.any_case else "") + rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    none = F.array().cast("array<struct<start:int,rule:int,stop:int,kind:string>>")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["between"])
        stop = start + F.length(match["hit"])
        span = F.struct(
            start.alias("start"), F.lit(number).alias("rule"), stop.alias("stop"), F.lit(rule.kind).alias("kind")
        )
        return F.struct(
            stop.alias("at"),
            F.when(F.length(match["value"]) >= rule.least, F.array_append(state["spans"], span))
            .otherwise(state["spans"]).alias("spans"),
        )

    found = F.aggregate(
        F.arrays_zip(between.alias("between"), hits.alias("hit"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"],
    )
    return F.when(F.rlike(text, pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (``doc_id, text``).

    ``spans`` is sorted by start and then by the order of ``rules``; positions count
    code points, the end is exclusive.  A null text counts as empty.  Rows that
    repeat an id are searched each on their own.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = [r for r in rules if frozenset() not in trigram_query(r.pattern)]
    found = candidates(docs, indexed).withColumnRenamed("doc_id", "_id")
    texts = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    none = F.array().cast("array<struct<start:int,rule:int,stop:int,kind:string>>")
    by_rule = []
    for number, rule in enumerate(rules):
        spans = _spans(F.col("text"), number, rule)
        if rule in indexed:
            spans = F.when(F.array_contains("kinds", rule.kind), spans).otherwise(none)
        by_rule.append(spans)
    return texts.select("doc_id", F.array_sort(F.concat(*by_rule)).alias("spans"))
