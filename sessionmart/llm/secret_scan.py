"""Finds secrets in texts by regular expressions, with a trigram index in front.

Most rules have letters that any match must contain.  From a rule's expression
follows which trigrams (three characters in a row) these are: alternatives of
trigrams that occur together.  An inverted index lists the documents of each
such trigram; the postings of one alternative are intersected, and only the
documents left are searched for the rule.  A rule without any certain trigram
is searched in all documents.  The index never decides what is a secret, so the
spans are those of the plain expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import bound, stored


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assigned passwords and keys, cloud access keys, and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats that well-known services use for keys and tokens, and logins inside addresses.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,2}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("code_host_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login", r"://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = BASE_RULES + SERVICE_RULES

#: Stands for characters that are not known.
_GAP = "\0"
#: Spellings of one expression that are told apart; beyond it, its part counts as unknown.
_MOST_SPELLINGS = 256
#: Matches whose places are added up in one go.
_CHUNK = 500


def _spellings(parsed: Iterable) -> set[str]:
    """Texts that an expression can match, with gaps for unknown characters."""
    found = {""}
    for kind, what in parsed:
        if kind is op.LITERAL:
            here = {chr(what).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in what):
            here = {chr(c).lower() for _, c in what}
        elif kind is op.BRANCH:
            here = set().union(*map(_spellings, what[1]))
        elif kind is op.SUBPATTERN:
            here = _spellings(what[3])
        elif kind is op.MAX_REPEAT and what[:2] == (0, 1):
            here = {""} | _spellings(what[2])
        elif kind is op.MAX_REPEAT and what[0]:
            here = {text + _GAP + text for text in _spellings(what[2])}
        elif kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
            here = {""}
        else:
            here = {_GAP}
        found = {a + b for a, b in product(found, here if len(found) * len(here) <= _MOST_SPELLINGS else {_GAP})}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match contains whole; none if nothing is certain."""
    sets = {frozenset(part[i:i + 3] for part in text.split(_GAP) for i in range(len(part) - 2))
            for text in _spellings(_parser.parse(pattern))}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted) if all(sets) else []


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """``trigram, doc_id``: the documents that hold each of the given trigrams, in any case."""
    wanted = F.array(*map(F.lit, trigrams))
    held = bound(F.lower("text"), lambda text: F.filter(wanted, lambda trigram: F.contains(text, trigram)))
    return stored(docs.select(F.explode(held).alias("trigram"), "doc_id").sortWithinPartitions("trigram"), "trigram-index")


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``doc_id, kinds``: the rules with certain trigrams that may match in a document."""
    queries = {rule.kind: alternatives for rule in rules if (alternatives := trigram_query(rule.pattern))}
    index = trigram_index(docs, sorted({t for sets in queries.values() for s in sets for t in s}) or [""])
    postings = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))  # one for each trigram at most
    met = [F.when(reduce(or_, (reduce(and_, (F.array_contains("held", t) for t in sorted(s))) for s in sets)), F.lit(kind))
           for kind, sets in queries.items()]
    return stored(postings.select("doc_id", F.array_compact(F.array(*met, F.lit(None).cast("string"))).alias("kinds"))
                  .where(F.size("kinds") > 0), "secret-candidates")


def _matches(rule: Rule, number: int) -> Column:
    """``start, number, end`` of a rule's matches in ``text``, in characters."""
    spans = F.array().cast("array<struct<start:int,number:int,end:int>>")
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("before"),
                         F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["before"])
        end = start + F.char_length(part["match"])
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"))
        counts = F.char_length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.concat(done["spans"], F.when(counts, F.array(span)).otherwise(spans)).alias("spans"))

    def places(parts: Column) -> Column:
        # In chunks, since each step copies the spans of its chunk.
        def chunk(done: Column, first: Column) -> Column:
            start = F.struct(done["at"].alias("at"), spans.alias("spans"))
            return bound(F.aggregate(F.slice(parts, first, F.lit(_CHUNK)), start, add), lambda more: F.struct(
                more["at"].alias("at"), F.concat(done["spans"], more["spans"]).alias("spans")))
        return F.aggregate(F.sequence(F.lit(1), F.size(parts), F.lit(_CHUNK)),
                           F.struct(F.lit(0).alias("at"), spans.alias("spans")), chunk, lambda done: done["spans"])

    found = bound(F.filter(parts, lambda part: part["match"].isNotNull()), places)
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(spans)


def secret_spans(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs(doc_id, text)``.

    ``spans`` has ``kind, start, end`` (characters, end exclusive) of every match
    of ``rules``: those of one kind from left to right without overlap, all
    sorted by start, then by the rules' order.  A null text is an empty one.
    Rows with a repeated or null ``doc_id`` are searched each on its own.  Texts
    may be of any length; they only move between tasks if the list of
    candidates is too large to be broadcast.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    likely = candidates(texts, rules).withColumnRenamed("doc_id", "of")
    anywhere = {rule.kind for rule in rules if not trigram_query(rule.pattern)}
    found = [_matches(rule, n) if rule.kind in anywhere else
             F.when(F.array_contains("kinds", rule.kind), _matches(rule, n)) for n, rule in enumerate(rules)]
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    ordered = F.array_sort(F.flatten(F.array_compact(F.array(*found))))
    return texts.join(likely, F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", F.transform(
        ordered, lambda s: F.struct(kinds[s["number"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    ).alias("spans"))
