"""SQL expression builders for text and span arrays, using only Spark built-in functions.

A span has a `start` and an exclusive `end`. The cost per row is close to linear in the text length,
regardless of the number of spans.
"""

from __future__ import annotations

import string

from termwise.functions.columns import literal


def let(body: str, **bindings: str) -> str:
    """Wrap `body` in let bindings that are each evaluated once. A binding may reference earlier ones.

    Without this, Spark would re-evaluate an expression used inside a lambda for every array element.
    """
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def lower_ascii(text: str) -> str:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def prefix_scan(numbers: str, combine_expr: str) -> str:
    """Compute the inclusive prefix scan of an array of non-negative numbers in O(log n) passes.

    `combine_expr` merges the partial results of two adjacent ranges, bound as `own` and `earlier`.
    """
    strides = "transform(sequence(0, length(bin(size(numbers))) - 1), level -> shiftleft(1, level))"
    shifted = "transform(totals, (total, at) -> coalesce(get(totals, at - stride), 0))"
    scan_step = f"zip_with(totals, {shifted}, (own, earlier) -> {combine_expr})"
    return let(
        f"aggregate({strides}, numbers, (totals, stride) -> {scan_step})",
        numbers=numbers,
    )


def running_max_end(spans: str) -> str:
    """Return the maximum `end` preceding each of the sorted spans, followed by the overall maximum."""
    return prefix_scan(f"array_prepend({spans}.end, 0)", "greatest(own, earlier)")


def regex_match_spans(text: str, pattern: str) -> str:
    """Return the leftmost non-overlapping regex matches as spans with code point offsets.

    Each span also has the matched `value` and the text `before` and `after` it, up to the adjacent matches.
    """
    match_struct = """named_struct(
        'start', stop - length(found[i]), 'end', stop, 'value', found[i], 'before', gaps[i], 'after', gaps[i + 1])"""
    end_offsets = prefix_scan(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))",
        "own + earlier",
    )
    spans = let(
        f"transform({end_offsets}, (stop, i) -> {match_struct})",
        gaps=f"split({text}, {literal(pattern)})",
    )
    return let(
        f"IF(size(found) = 0, array(), {spans})",
        found=f"regexp_extract_all({text}, {literal(pattern)}, 0)",
    )


def mask_spans(text: str, spans: str) -> str:
    """Replace each of the sorted spans in the text with a placeholder for its `kind`, such as `[EMAIL]`.

    Overlapping spans are merged and use the `kind` of the first.
    """

    def slice_text(start: str, end: str) -> str:
        # UTF-32 is fixed-width, so slicing needs no scan. Decoding strips one BOM, so prepend one to preserve the text's own.
        return f"decode(concat(X'0000FEFF', substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    masked_segment = (
        f"concat({slice_text('done[i]', 'span.start')}, '[', upper(span.kind), ']')"
    )
    segments = f"transform({spans}, (span, i) -> IF(span.start < done[i], '', {masked_segment}))"
    tail = slice_text("element_at(done, -1)", "length(wide) DIV 4")
    return let(
        f"concat(array_join({segments}, ''), {tail})",
        wide=f"encode({text}, 'UTF-32')",
        done=running_max_end(spans),
    )
