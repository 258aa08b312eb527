"""Finding credentials in documents through a trigram index.

A rule's regular expression is turned into a Boolean query over trigrams that every match must contain. The
inverted index maps each trigram that some rule asks for to the documents holding it; intersecting its
postings leaves the documents worth scanning, and only they are verified with the expression itself. A rule
whose matches share no trigram (a run of hexadecimal digits) is verified on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.words import as_row, bind, running


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of the group that has to be long enough."""

    kind: str
    pattern: str
    min_chars: int = 0
    group: int = 0


# Kinds in the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

_SPELLINGS = 256


def _spellings(node) -> set[str] | None:
    """All strings that a part of an expression can match, or None when they are too many to list."""
    op, arg = str(node[0]), node[1]
    if op == "LITERAL":
        return {chr(arg).lower()}
    if op == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
        return {chr(c).lower() for _, c in arg}
    if op == "SUBPATTERN":
        return _sequence(arg[-1])
    if op == "BRANCH":
        options = [_sequence(x) for x in arg[1]]
        return None if None in options else set().union(*options)
    if op == "MAX_REPEAT" and arg[1] <= 4:
        inner = _sequence(arg[2])
        if inner is not None:
            return {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(inner, repeat=n)}
    return None


def _sequence(parts) -> set[str] | None:
    found = {""}
    for node in parts:
        options = _spellings(node)
        if options is None or len(found) * len(options) > _SPELLINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """The trigrams that a match must contain: every clause holds, by all trigrams of one of its options.

    Trigrams are in lower case. An empty list means that no trigram is mandatory.
    """
    clauses, run = [], {""}

    def close():
        options = [sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in sorted(run)]
        if all(options):
            clauses.append(options)

    for node in re._parser.parse(pattern):
        options = _spellings(node)
        if options is None or len(run) * len(options) > _SPELLINGS:
            close()
            run = {""} if options is None else options
        else:
            run = {a + b for a in run for b in options}
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str], text_col: str = "text") -> DataFrame:
    """The inverted index (trigram, doc_id) over whole texts, for the given trigrams."""
    lowered = F.lower(F.col(text_col))
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("_lowered"), t))
    return docs.select("doc_id", lowered.alias("_lowered")).select("doc_id", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list]) -> DataFrame:
    """Documents (``doc_id``) whose postings satisfy some rule's query, with those rules in ``kinds``."""
    def satisfied(query) -> Column:
        has = lambda t: F.array_contains("_held", t)
        both, either = lambda a, b: a & b, lambda a, b: a | b
        return reduce(both, [reduce(either, [reduce(both, map(has, option)) for option in clause]) for clause in query])

    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return (postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("_held"))
            .select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0))


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Spans (start, place, kind, end) of a rule's matches, in code points, end exclusive.

    Splitting by the expression gives the text before each match; with the matches' lengths that places them.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    lengths = lambda xs: F.transform(xs, lambda x: F.length(x))
    steps = F.arrays_zip(lengths(F.split(text, rule.pattern)).alias("gap"), lengths(found).alias("own"),
                         lengths(measured).alias("measured"))

    def placed(steps: Column) -> Column:
        size = F.transform(steps, lambda x: x["gap"] + F.coalesce(x["own"], F.lit(0)))
        spans = bind(running(size), lambda ends: F.transform(steps, lambda x, i: F.struct(
            (F.get(ends, i) + x["gap"]).cast("int").alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"),
            F.get(ends, i + 1).cast("int").alias("end"), x["measured"].alias("measured"))))
        return F.transform(F.filter(spans, lambda s: s["measured"] >= rule.min_chars),
                           lambda s: F.struct(s["start"].alias("start"), s["place"].alias("place"), s["kind"].alias("kind"), s["end"].alias("end")))

    return bind(steps, placed)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the input ``row`` and ``secrets``, its spans in order.

    A span has ``start`` and ``end`` in code points (end exclusive), ``kind`` and the kind's ``place`` in the
    rules. Null and empty texts have none. Rows that share an id, or have none, are each scanned by the rules
    that any of them is a candidate for.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    asked = sorted({t for q in queries.values() for clause in q for option in clause for t in option})
    hits = candidates(trigram_postings(docs, asked), queries).withColumnRenamed("doc_id", "of")
    rows = as_row(docs, doc_id=F.col("doc_id"), text=F.coalesce(F.col("text"), F.lit("")))
    joined = rows.join(hits, rows["doc_id"].eqNullSafe(hits["of"]), "left")
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    found = []
    for place, rule in enumerate(rules):
        worth = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.rlike("text", F.lit(rule.pattern))
        found.append(F.when(worth, _spans(F.col("text"), rule, place)).otherwise(none))
    return joined.select("row", F.array_sort(F.concat(*found)).alias("secrets"))


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every span masked; spans that overlap become one mask."""
    def masked(reach: Column) -> Column:
        # Before each span stands what no earlier span reaches; the rest follows the last one.
        def piece(s: Column, i: Column) -> Column:
            gap = F.substring(text, (F.get(reach, i) + 1).cast("int"), (s["start"] - F.get(reach, i)).cast("int"))
            return F.when(s["start"] >= F.get(reach, i), F.concat(gap, F.lit(mask))).otherwise(F.lit(""))

        rest = F.substring(text, (F.element_at(reach, -1) + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(F.transform(secrets, piece), ""), rest)

    ends = F.transform(secrets, lambda s: s["end"])
    return F.when(F.size(secrets) > 0, bind(running(ends, F.greatest), masked)).otherwise(text)
