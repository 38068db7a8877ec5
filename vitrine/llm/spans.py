"""Positions of regular-expression matches, as column expressions.

Spark returns the matched texts but not where they are.  The texts between
the matches come from splitting on the same pattern, so adding up lengths
gives every position, in code points and without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<rank:int,kind:string,start:int,end:int,value:string,part:string,before:string>"
#: Sums run over blocks of this many matches, then over the blocks.
BLOCK = 128
#: Characters before a match that its span keeps.
BEFORE = 60


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, not at every mention."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_short(numbers: Column) -> Column:
    """Running sums of a short array; each step copies what came before."""
    none = F.array().cast("array<int>")
    return F.aggregate(numbers, none, lambda s, x: F.array_append(s, F.coalesce(F.get(s, F.size(s) - 1), F.lit(0)) + x))


def running_sums(numbers: Column) -> Column:
    """Running sums of an array of any length, in about linear time."""
    def add(n: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(n), F.lit(BLOCK)), lambda k: k < F.size(n))
        blocks = F.transform(starts, lambda k: _running_short(F.slice(n, k + 1, F.lit(BLOCK))))
        return bound(blocks, lambda b: bound(
            _running_short(F.transform(b, lambda sums: F.element_at(sums, -1))),
            lambda ends: F.flatten(F.transform(b, lambda sums, k: F.transform(
                sums, lambda x: x + F.coalesce(F.get(ends, k - 1), F.lit(0)))))))

    return bound(numbers, add)


def matches(text: Column, pattern: str, rank: int, kind: str, keep: Callable[[Column], Column],
            group: int = 0) -> Column:
    """Array of SPAN for the leftmost non-overlapping matches that pass ``keep``.

    ``keep`` gets one span: ``value`` is the whole match, ``part`` its
    ``group``, ``before`` what stands before it, as far back as the two matches
    before.  Matches that fail are dropped, not retried."""
    regex = F.lit(pattern)
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, regex, 0).alias("value"),
                         F.regexp_extract_all(text, regex, group).alias("part"))
    width = lambda m: F.length(m["gap"]) + F.coalesce(F.length(m["value"]), F.lit(0))

    def placed(m: Column) -> Column:
        def span(x: Column, k: Column, ends: Column) -> Column:
            end = F.get(ends, k)
            back = lambda n: [F.coalesce(F.get(m, k - n)[c], F.lit("")) for c in ("gap", "value")]
            before = F.right(F.concat(*back(2), *back(1), x["gap"]), F.lit(BEFORE))
            return F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (end - F.length(x["value"])).alias("start"),
                            end.alias("end"), x["value"].alias("value"), x["part"].alias("part"), before.alias("before"))

        return bound(running_sums(F.transform(m, width)), lambda ends: F.transform(m, lambda x, k: span(x, k, ends)))

    # The text after the last match comes without one.
    return F.filter(bound(found, placed), lambda s: s["value"].isNotNull() & keep(s))


def digest_text(spans: Column, *order: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the order of the given fields."""
    keyed = F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in order), F.concat_ws(
        ":", s["kind"], s["start"], s["end"]).alias("shown")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["shown"]), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
