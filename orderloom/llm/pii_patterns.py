"""Detect and replace PII spans using only built-in column functions.

A span has a `kind`, `start` and exclusive `end` offsets in code points, and the matched `value`.
Every step runs in roughly linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable
from itertools import starmap
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_Binary = Callable[[Column, Column], Column]

_UTF32_BYTES = 4
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def extract_digits(value: Column) -> Column:
    """Strip all non-digit characters."""
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(F.split(F.reverse(number), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return F.when(
        F.length(extract_digits(value)).between(16, 19),
        _passes_luhn(extract_digits(value)),
    )


class IdentifierPattern(NamedTuple):
    """A regex `pattern`, a match validator, and a `marker` substring that every match contains."""

    pattern: str
    is_valid: Callable[[Column], Column]
    marker: str = ""


# Quantifiers are possessive and matches begin only at the start of a character run. This finds the
# same matches as the naive patterns, without quadratic backtracking or deep recursion on long runs.
IDENTIFIER_PATTERNS = {
    "email": IdentifierPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        "@",
    ),
    "ip": IdentifierPattern(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    "card": IdentifierPattern(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": IdentifierPattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(8, 15),
        "+",
    ),
}

# Fallback for card or phone numbers whose adjacent digits make them fail the usual length check.
UNDELIMITED_NUMBER = "number"
_UNDELIMITED_NUMBER_PATTERN = IdentifierPattern(
    r"(?<![0-9])(?:[0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
    r"|\+[0-9](?:[ ().-]*+[0-9]){7,14}(?= [0-9])",
    lambda value: value.startswith("+") | _is_card_number(value),
)


def _prefix_scan(values: Column, combine: _Binary) -> Column:
    """Compute prefix sums or maxima of an array of counts, doubling the stride at each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1))), items, scan_step
        )

    return let(values, scan)


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """Return leftmost non-overlapping matches of `pattern`, which must not match an empty string."""

    def build_span(value: Column, end: Column) -> Column:
        start = (end - F.length(value)).alias("start")
        return F.struct(
            F.lit(kind).alias("kind"), start, end.alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, _prefix_scan(offset_deltas, add), build_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def find_identifiers(text: Column) -> Column:
    """Return the valid spans for all `IDENTIFIER_PATTERNS` and `UNDELIMITED_NUMBER`.

    Spans are ordered by kind, then start offset. Null text yields an empty array.
    """

    def find_valid_spans(kind: str, spec: IdentifierPattern) -> Column:
        spans = find_spans(F.when(text.contains(spec.marker), text), kind, spec.pattern)
        return F.filter(spans, lambda span: spec.is_valid(span["value"]))

    spans = F.concat(
        *starmap(find_valid_spans, IDENTIFIER_PATTERNS.items()),
        find_valid_spans(UNDELIMITED_NUMBER, _UNDELIMITED_NUMBER_PATTERN)
    )
    # Prefilter with one possessive regex, which rejects most texts faster than running each pattern.
    return F.when(text.rlike(r"\A[^0-9@]*+."), spans).otherwise(F.array())


def sort_spans(spans: Column) -> Column:
    """Sort spans by start, longest first, and add `covered`, the maximum `end` of earlier spans."""

    def add_sort_key(span: Column, index: Column) -> Column:
        sort_key = span["start"].alias("from"), (-span["end"]).alias("to")
        return F.struct(*sort_key, index.alias("place"), span.alias("span"))

    def add_covered_offset(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(_prefix_scan(sorted_spans["end"], F.greatest), 0)
        prev_max_ends = F.slice(max_ends, 1, F.size(sorted_spans))
        return F.zip_with(
            sorted_spans,
            prev_max_ends,
            lambda span, end: span.withField("covered", end),
        )

    return let(
        F.sort_array(F.transform(spans, add_sort_key))["span"], add_covered_offset
    )


def _with_text_slicer(text: Column, body: Callable[[_Binary], Column]) -> Column:
    """Pass `body` a `slice_text(start, end)` function that slices without scanning to `start`."""

    def apply_body(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                utf32_text, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            return F.decode(
                F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32"
            )

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), apply_body)


def replace_spans(text: Column, sorted_spans: Column) -> Column:
    """Replace each span in the text with its `replacement`. Spans must come from `sort_spans`.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(slice_text: _Binary) -> Column:
        def build_segment(span: Column) -> Column:
            return F.concat(
                slice_text(span["covered"], span["start"]), span["replacement"]
            )

        leading_spans = F.filter(
            sorted_spans, lambda span: span["start"] >= span["covered"]
        )
        suffix = slice_text(F.array_max(sorted_spans["end"]), F.length(text))
        return F.concat(
            F.array_join(F.transform(leading_spans, build_segment), ""), suffix
        )

    return F.when(
        F.size(sorted_spans) > 0, _with_text_slicer(text, rebuild_text)
    ).otherwise(text)
