"""Character spans of pattern matches, found inside Spark's own expressions.

Spark's pattern functions return matched text but no positions. Splitting a
text at a pattern and extracting the same pattern walk it in the same way, so
the pieces between matches and the matches themselves interleave exactly and
their lengths add up to positions. All offsets count code points; ends are
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,match:string>>"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
PIECE = 512


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where loops over arrays refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array joined with all before it, such as running sums.

    Every pass doubles the number of elements that each one stands for, so n
    elements take n log n steps; appending to a list would copy it n times.
    """
    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    distances = F.transform(F.sequence(F.lit(0), passes), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return F.aggregate(distances, values, lambda state, back: F.transform(state, lambda x, i: F.when(
        i >= back, join(F.get(state, i - back), x)).otherwise(x)))


def find_spans(text: Column, pattern: str, needs: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as (start, end, match); null text: none.

    The pattern must not match the empty string. ``needs`` is a cheap condition
    that holds for every text with a match; it saves the search in the others.
    """
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    length = lambda piece: F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    def positions(found: Column, ends: Column) -> Column:
        spans = F.transform(found, lambda piece, i: F.struct(
            (F.get(ends, i) - F.length(piece["match"])).alias("start"), F.get(ends, i).alias("end"),
            piece["match"].alias("match")))
        # The last gap has no match behind it.
        return F.slice(spans, F.lit(1), F.size(found) - 1)

    spans = let(pieces, lambda found: let(
        running(F.transform(found, length), lambda a, b: a + b), lambda ends: positions(found, ends)))
    matches = text.rlike(pattern) if needs is None else needs & text.rlike(pattern)
    return F.when(matches, spans.cast(MATCHES)).otherwise(F.array().cast(MATCHES))


def tagged(matches: Column, kind: str, rank: int) -> Column:
    """Matches as spans of one kind; ``rank`` orders kinds that start together."""
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def merged(*span_lists: Column) -> Column:
    """All spans in one list, by start and then by the rank of their kind."""
    return F.array_sort(F.concat(*span_lists))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def any_of(*conditions: Column) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def clear_of(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``, in their order.

    All are sorted together: others by their starts, spans by their ends. A
    span is clear if none of the others that start before its end reaches
    beyond its start.
    """
    event = lambda at, side, place, reach: F.struct(
        at.alias("at"), F.lit(side).alias("side"), place.alias("place"), reach.alias("reach"))

    def clear(own: Column) -> Column:
        events = F.array_sort(F.concat(
            F.transform(own, lambda s, i: event(s["end"], 0, i, F.lit(0))),
            F.transform(others, lambda o: event(o["start"], 1, F.lit(-1), o["end"]))))
        return let(events, lambda all_of: let(
            running(F.transform(all_of, lambda e: e["reach"]), lambda a, b: F.greatest(a, b)),
            lambda reach: F.transform(F.array_sort(F.transform(
                F.filter(all_of, lambda e, i: (e["side"] == 0) & (F.get(reach, i) <= F.get(own, e["place"])["start"])),
                lambda e: e["place"])), lambda place: F.get(own, place))))

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), let(spans, clear)).otherwise(spans)


def _leading(values: Column, holds: Callable[[Column], Column]) -> Column:
    """How many elements at the front satisfy ``holds``, which none behind them does; found by halving."""
    bits = F.ceil(F.log2(F.size(values) + 1)).cast("int")
    steps = F.transform(F.sequence(bits, F.lit(0)), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        holds(F.get(values, n + step - 1)), n + step).otherwise(n))


def greatest_spans(spans: Column) -> Column:
    """The ``spans``, sorted by start, that overlap no greater one (as structs compare)."""
    def chosen(own: Column, reach: Column) -> Column:
        def beaten(span: Column) -> Column:
            # Up to the first index nothing reaches the span, from the last on everything starts behind it.
            first = _leading(reach, lambda end: end <= span["start"])
            last = _leading(own, lambda other: other["start"] < span["end"])
            return F.exists(F.slice(own, first + 1, last - first), lambda other: overlaps(span, other) & (other > span))
        return F.filter(own, lambda span: ~beaten(span))

    return F.when(F.size(spans) > 1, let(spans, lambda own: let(
        running(F.transform(own, lambda s: s["end"]), lambda a, b: F.greatest(a, b)),
        lambda reach: chosen(own, reach)))).otherwise(spans)


def cut(text: Column) -> Column:
    """``text`` as a list of pieces of equal length, for many calls of ``part``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def part(pieces: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` of a text that was ``cut``; only the pieces around them are read."""
    first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
    return F.array_join(F.slice(pieces, first + 1, last - first + 1), "").substr(start - first * PIECE + 1, end - start)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every run of overlapping spans replaced by its first kind in brackets.

    ``spans`` must be sorted by start.
    """
    def cleaned(pieces: Column, reach: Column) -> Column:
        # Every span gives the text since the farthest end before it and, unless it overlaps that, its kind.
        before = lambda i: F.when(i > 0, F.get(reach, i - 1)).otherwise(F.lit(0))
        kept = F.transform(spans, lambda s, i: F.when(s["start"] >= before(i), F.concat(
            part(pieces, before(i), s["start"]), F.lit("["), s["kind"], F.lit("]"))).otherwise(F.lit("")))
        return F.concat(F.array_join(kept, ""), part(pieces, F.element_at(reach, -1), F.length(text)))

    reach = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) > 0, let(cut(text), lambda pieces: let(
        reach, lambda ends: cleaned(pieces, ends)))).otherwise(text)
