"""Find, format and replace text spans using only column expressions.

A span is a struct of ``start`` and ``end`` (zero-based code points, end exclusive), ``kind`` and ``value``. Every
expression here runs in roughly linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column, kind: Column, value: Column) -> Column:
    """Build a span struct. Spans sort by start, then by end."""
    return F.struct(
        start.alias("start"), end.alias("end"), kind.alias("kind"), value.alias("value")
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers by stride doubling, since appending is quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        numbers,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Return the leftmost, non-overlapping matches as spans. ``pattern`` must not match the empty string."""

    def build_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: span(end - F.length(value), end, F.lit(kind), value),
        )
        return F.when(F.size(values) > 0, spans).otherwise(empty_spans())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


@dataclass(frozen=True)
class Detector:
    """Detects matches of ``pattern`` that pass ``check``. A rejected match is not retried at a shorter length.

    ``literal`` is a prefilter: every match must contain it, so texts without it are skipped.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] = F.isnotnull
    literal: str = ""

    def spans(self, text: Column) -> Column:
        """Return this detector's spans in text order."""
        valid_spans = F.filter(
            matches(text, self.pattern, self.kind), lambda s: self.check(s["value"])
        )
        return F.when(text.contains(self.literal), valid_spans).otherwise(empty_spans())


def detect(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors. Spans of different kinds may overlap."""
    return F.concat(*(detector.spans(text) for detector in detectors))


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Keep only spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the order of ``kinds``."""

    def add_sort_key(s: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), s["kind"])
        return F.struct(s["start"].alias("start"), rank.alias("rank"), s.alias("span"))

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def drop_nested_spans(spans: Column, *kinds: str) -> Column:
    """Drop spans of the given kinds that are fully contained in an earlier span. Input must be sorted by start."""

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(s: Column, i: Column) -> Column:
            return ~s["kind"].isin(*kinds) | (
                s["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            )

        return F.filter(sorted_spans, should_keep)

    return let(
        spans,
        lambda arr: let(
            _prefix_scan(arr["end"], F.greatest),
            lambda max_ends: drop_nested(arr, max_ends),
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def with_placeholders(spans: Column) -> Column:
    """Set each span's value to a placeholder for its kind, e.g. ``[EMAIL]``."""

    def mask_value(s: Column) -> Column:
        return span(
            s["start"], s["end"], s["kind"], F.format_string("[%s]", F.upper(s["kind"]))
        )

    return F.transform(spans, mask_value)


def replaced(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its value. Spans must be sorted by start.

    Overlapping spans are merged and replaced with the value of the first.
    """

    def rebuild(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.transform(F.sequence(start, end - 1), lambda i: characters[i])
            return F.when(start < end, F.array_join(segment, "")).otherwise("")

        def render_segment(s: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                s["start"] >= prev_end,
                F.concat(slice_text(prev_end, s["start"]), s["value"]),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    max_ends_expr = _prefix_scan(spans["end"], F.greatest)
    rebuilt = let(
        F.split(text, ""),
        lambda characters: let(
            max_ends_expr, lambda max_ends: rebuild(characters, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
