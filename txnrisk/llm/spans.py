"""Spark expressions for finding and replacing text spans, designed to scale well with the number of spans.

A span is a struct with `start` (inclusive) and `end` (exclusive), both zero-based code point offsets.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from txnrisk.llm.frames import let, powers_of_two


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as spans with a `value`. The pattern must not match an empty string."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(
            values,
            _prefix_scan(strides, lambda a, b: a + b),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)


def with_substring_extractor(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `body` with a `(start, end)` substring function that, unlike `substr`, does not scan the text."""

    def make_extractor(encoded: Column) -> Callable[[Column, Column], Column]:
        # Decoding strips one leading BOM, so prepend one to avoid losing a character of the text.
        return lambda start, end: decode(
            concat(
                lit(BOM_UTF32_BE), substr(encoded, 4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    return let(encode(text, "UTF-32"), lambda encoded: body(make_extractor(encoded)))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its `replacement`. Spans must be sorted by start and may overlap."""

    def rewrite(
        extract: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span.end > prev_end,
                concat(extract(prev_end, span.start), span.replacement),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    ends = _prefix_scan(spans["end"], greatest)
    rewritten = let(
        ends,
        lambda max_ends: with_substring_extractor(
            text, lambda extract: rewrite(extract, max_ends)
        ),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of `values`, doubling the offset on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    return let(
        values,
        lambda initial: aggregate(powers_of_two(size(initial)), initial, scan_step),
    )
