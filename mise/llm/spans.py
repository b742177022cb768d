"""Positions of pattern matches, with built-in column functions only.

Spark returns the matches of a pattern and the pieces between them, but no positions.
Adding up the lengths of both gives each match's start and end in code points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "array<struct<start:int,end:int,score:double>>"
BLOCK = 500  # matches


class Rule(NamedTuple):
    """A kind of span: its pattern (Java syntax), the test that a match must pass, and
    words that make a match likelier when they stand shortly before it."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str = ""


def find_spans(docs: DataFrame, rules: Sequence[Rule], near: int = 40) -> DataFrame:
    """``docs`` (with a ``text`` that is never null) plus one array column per rule's kind:
    start, end and score of each valid match.  Matches are leftmost and do not overlap; an
    invalid one is dropped without a second try.  The score is 0.9 with a context word
    among the ``near`` code points before the match, else 0.6."""
    keys = docs.columns
    hits = docs.select("*", *[F.regexp_extract_all("text", F.lit(r.pattern), 0).alias(f"_{r.kind}") for r in rules])
    return hits.select(*keys, *[_positions(r, near).alias(r.kind) for r in rules])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out only once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _positions(rule: Rule, near: int) -> Column:
    matches, none = F.col(f"_{rule.kind}"), F.array().cast(FOUND)

    def step(done: Column, piece: Column) -> Column:
        match = piece["match"]
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(match), F.lit(0))
        score, tail = F.lit(0.6), done["tail"]
        if rule.context:
            before = F.substring(F.concat(tail, piece["gap"]), -near, near)
            score = F.when(before.rlike(rf"(?i)\b(?:{rule.context})\b"), 0.9).otherwise(0.6)
            tail = F.substring(F.concat(tail, piece["gap"], F.coalesce(match, F.lit(""))), -near, near)
        found = F.array(F.struct(start.alias("start"), end.alias("end"), score.alias("score"))).cast(FOUND)
        return F.struct(end.alias("at"), tail.alias("tail"),
                        F.when(match.isNotNull() & rule.valid(match), F.concat(done["found"], found))
                        .otherwise(done["found"]).alias("found"))

    def block(done: Column, pieces: Column) -> Column:
        start = F.struct(done["at"].alias("at"), done["tail"].alias("tail"), none.alias("found"))
        return _once(F.aggregate(pieces, start, step), lambda part: F.struct(
            part["at"].alias("at"), part["tail"].alias("tail"),
            F.concat(done["found"], F.array(part["found"])).alias("found")))

    # Adding to a list copies it, so spans are listed by block and the blocks joined at the end.
    pieces = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), matches.alias("match"))
    blocks = _once(pieces, lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / BLOCK).cast("int")), lambda k: F.slice(p, k * BLOCK + 1, BLOCK)))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(f"array<{FOUND}>").alias("found"))
    whole = F.aggregate(blocks, start, block, lambda done: F.flatten(done["found"]))
    return F.when(F.size(matches) == 0, none).otherwise(whole)


def listed(kinds: Sequence[str], by_start: bool) -> Column:
    """All spans of ``kinds`` as kind:start:end, joined by commas: ordered by start and then
    kind, or by kind and then start."""
    def rows(n: int, kind: str) -> Column:
        def row(s: Column) -> Column:
            order = (s["start"], F.lit(n)) if by_start else (F.lit(n), s["start"])
            return F.struct(order[0].alias("first"), order[1].alias("second"),
                            F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("span"))
        return F.transform(kind, row)

    spans = F.array_sort(F.concat(*[rows(n, kind) for n, kind in enumerate(kinds)]))
    return F.array_join(F.transform(spans, lambda s: s["span"]), ",")
