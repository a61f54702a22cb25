"""Column expressions for words and spans. Spans have a 0-based `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from shopwarden.functions.numbers import zero_if_null

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind(struct(starts.alias("starts"), ends.alias("ends")), merge)


def map_span_gaps(
    spans: Column, total_length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(start, length)` to the gaps before, between and after already merged spans."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], total_length)
    return zip_with(starts, ends, lambda start, end: func(start, end - start))


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array with a Hillis-Steele scan."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(totals, lambda x, i: x + zero_if_null(get(totals, i - stride)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return bind(numbers, scan)
