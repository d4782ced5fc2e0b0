"""Text spans as arrays of ``(kind, start, end)``, with end-exclusive code point offsets. Uses only Spark built-ins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"

_BYTE_ORDER_MARK = bytes([0x00, 0x00, 0xFE, 0xFF])


def span(kind: Column | str, start: Column, end: Column) -> Column:
    """Build a ``(kind, start, end)`` span struct."""
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``(value, start, end, before)``.

    ``before`` is the text since the previous match. Spark does not expose match offsets, so they are computed from the
    cumulative lengths of the matches and the gaps between them.
    """

    def add_gaps(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        return F.zip_with(
            values,
            gaps,
            lambda value, gap: F.struct(value.alias("value"), gap.alias("before")),
        )

    def add_offsets(parts: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            value = parts[index]["value"]
            before = parts[index]["before"]
            start = end - F.length(value)
            return F.struct(
                value.alias("value"),
                start.alias("start"),
                end.alias("end"),
                before.alias("before"),
            )

        lengths = F.transform(
            parts, lambda part: F.length(part["before"]) + F.length(part["value"])
        )
        return F.transform(_prefix_scan(lengths, lambda a, b: a + b), build_match)

    return _evaluate_once(
        _evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_gaps),
        add_offsets,
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by position in ``kinds``, then by end."""

    def add_sort_key(item: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), item["kind"])
        return F.struct(
            item["start"], rank.alias("rank"), item["end"], item.alias("item")
        )

    return F.sort_array(F.transform(spans, add_sort_key))["item"]


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda item: item["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda item: F.concat_ws(":", item["kind"], item["start"], item["end"]),
        ),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. The spans must be sorted by start.

    Overlapping spans are merged and use the first span's placeholder. Null text or text without spans is unchanged.
    """

    def build_redacted_text(precomputed: Column) -> Column:
        # UTF-32 is fixed-width, so it can be sliced by offset. Each slice of the string would rescan from the start.
        utf32_bytes = precomputed["wide"]
        max_ends = precomputed["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            content = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), content), "UTF-32")

        def build_segment(item: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(item["kind"]), F.lit("]"))
            return F.when(
                item["start"] >= prev_end,
                F.concat(slice_text(prev_end, item["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    precomputed = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        _prefix_scan(spans["end"], F.greatest).alias("reach"),
    )
    return F.when(
        F.size(spans) > 0, _evaluate_once(precomputed, build_redacted_text)
    ).otherwise(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it per array element."""
    return F.transform(F.array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers in ``log n`` passes (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int")),
            items,
            scan_step,
        )

    return _evaluate_once(values, scan)
