"""Spans of regular expressions in texts, as Spark column expressions.

A span is ``(start, rank, end, kind, text)`` with positions in code points and
the end exclusive; ``rank`` is the kind's place in the order of kinds.  Matches
are the leftmost ones that don't overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# sorts by start, then by kind
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,text:string>>"
# numbers summed up in one go
CHUNK = 256


def no_spans() -> Column:
    return F.array().cast(SPAN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_sums(numbers: Column) -> Column:
    """The sum of each number of an array and all before it.

    Long arrays are summed in chunks, so that the work grows with their length
    and not with its square.
    """
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<int>"), lambda done, n: F.concat(
            done, F.array(n + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)))))

    def joined(chunks: Column) -> Column:
        ends = sums(F.transform(chunks, lambda c: F.element_at(c, -1)))
        return let(ends, lambda e: F.flatten(F.transform(chunks, lambda c, k: let(
            F.coalesce(F.get(e, k - 1), F.lit(0)), lambda before: F.transform(c, lambda n: n + before)))))

    return let(numbers, lambda all_numbers: let(F.transform(
        F.sequence(F.lit(1), F.size(all_numbers), F.lit(CHUNK)),
        lambda first: sums(F.slice(all_numbers, first, F.lit(CHUNK)))), joined))


def with_matches(docs: DataFrame, patterns: dict[str, tuple[str, Column]], text: str = "text") -> DataFrame:
    """``docs`` with one array column of spans for each ``kind: (pattern, guard)``.

    Texts that don't meet the guard, a cheap test of what every match needs,
    are not searched.
    """
    docs = docs.withColumns({
        f"_{kind}_{part}": F.when(guard, found) for kind, (pattern, guard) in patterns.items()
        for part, found in (("in", F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
                            ("out", F.transform(F.split(text, pattern, -1), F.char_length)))})

    def spans(rank: int, kind: str) -> Column:
        inside, outside = F.col(f"_{kind}_in"), F.col(f"_{kind}_out")
        # the text before a match since the last one, and the match
        steps = F.zip_with(F.slice(outside, F.lit(1), F.size(inside)), inside, lambda gap, match: gap + F.char_length(match))

        def span(match: Column, end: Column) -> Column:
            return F.struct((end - F.char_length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                            F.lit(kind).alias("kind"), match.alias("text"))

        return F.when(F.size(inside) > 0, F.zip_with(inside, running_sums(steps), span)).otherwise(no_spans())

    return docs.withColumns({kind: spans(i, kind) for i, kind in enumerate(patterns)}).drop(
        *[f"_{kind}_{part}" for kind in patterns for part in ("in", "out")])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then by kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")


def overlaps(span: Column, others: Column) -> Column:
    """Whether a span shares a character with one of the others."""
    return F.exists(others, lambda o: (o.start < span.end) & (span.start < o.end))
