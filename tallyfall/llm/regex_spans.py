"""Find regex match spans and replace spans of text using only built-in Spark SQL functions."""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    transform,
    when,
)

_CONTEXT_CHARS = 40


class Match(NamedTuple):
    """A regex match with its code point offsets and surrounding context, which stops at adjacent matches."""

    value: Column
    start: Column
    end: Column
    before: Column
    after: Column


def matches(text: Column, pattern: str, map_fn: Callable[[Match], Column]) -> Column:
    """Return an array with ``map_fn`` applied to each leftmost, non-overlapping match.

    The pattern must not produce zero-length matches.
    """

    def map_matches(values: Column, gaps: Column) -> Column:
        def map_match(value: Column, i: Column, ends: Column) -> Column:
            before = right(gaps[i], lit(_CONTEXT_CHARS))
            after = left(gaps[i + 1], lit(_CONTEXT_CHARS))
            start = ends[i] - length(value)
            return bind(
                array(before, after),
                lambda ctx: map_fn(Match(value, start, ends[i], ctx[0], ctx[1])),
            )

        end_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return bind(
            _prefix_scan(add, end_deltas),
            lambda ends: transform(values, lambda value, i: map_match(value, i, ends)),
        )

    def map_if_nonempty(values: Column) -> Column:
        results = bind(split(text, pattern), lambda gaps: map_matches(values, gaps))
        return when(size(values) > 0, results).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), map_if_nonempty)


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with a placeholder.

    Spans must be sorted by ``start``. Overlapping spans are merged and use the first span's placeholder.
    """

    def rebuild_text(sorted_spans: Column, max_ends: Column, chars: Column) -> Column:
        # Index into a character array because substring would rescan code points from the start for every span.
        def slice_text(start: Column, end: Column) -> Column:
            slice_chars = transform(sequence(start, end - 1), lambda i: chars[i])
            return when(start < end, array_join(slice_chars, "")).otherwise("")

        def render_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder(span)),
            )

        tail = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, render_span), ""), tail)

    def replace_if_nonempty(sorted_spans: Column) -> Column:
        replaced_text = bind(
            _prefix_scan(greatest, sorted_spans["end"]),
            lambda max_ends: bind(
                split(text, ""),
                lambda chars: rebuild_text(sorted_spans, max_ends, chars),
            ),
        )
        return when(size(sorted_spans) > 0, replaced_text).otherwise(text)

    return bind(spans, replace_if_nonempty)


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``fn``.

    Spark would otherwise re-evaluate it for every array element whose expression references it.
    """
    return transform(array(value), lambda x: fn(x))[0]


def deduplicate_sorted_array(sorted_array: Column) -> Column:
    """Return the distinct elements of a sorted array. Avoids ``array_distinct``, which is quadratic on structs."""
    return bind(
        sorted_array,
        lambda arr: F.filter(
            arr, lambda element, i: ~element.eqNullSafe(get(arr, i - 1))
        ),
    )


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute prefix sums or maxima by stride doubling, in O(n log n). Appending to an array would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return bind(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr)).cast("int")), arr, scan_step
        ),
    )
