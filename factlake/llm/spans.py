"""Find and replace text spans by offset using built-in Spark functions.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factlake.llm.columns import let, exclusive_prefix_sums

# The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for a pattern's leftmost non-overlapping matches.

    Spark returns the matches and the gaps between them, so offsets are computed as cumulative sums
    of their lengths.
    """

    def build_spans(matches: Column) -> Column:
        segment_lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0)),
        )
        return F.zip_with(
            matches,
            F.slice(exclusive_prefix_sums(segment_lengths), 2, F.size(matches)),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(F.size(matches) > 0, build_spans(matches)).otherwise(
            F.array()
        ),
    )


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so ``slice_fixed_width`` can seek to an offset without scanning."""
    return F.encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Decode a slice of ``encode_fixed_width`` output. The result is empty if ``end <= start``."""
    slice_bytes = F.substring(
        encoded, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
    )
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span (``start``, ``end``, ``replacement``) in the text.

    Overlapping spans are merged and use the replacement of the span that starts first. Ties go to
    the longest span.
    """

    def span_to_boundaries(span: Column) -> Column:
        def make_boundary(offset: Column, depth_delta: int) -> Column:
            return F.struct(
                offset.alias("at"),
                F.lit(depth_delta).alias("step"),
                (span["start"] - span["end"]).alias("rank"),
                span["replacement"].alias("replacement"),
            )

        return F.array(make_boundary(span["start"], 1), make_boundary(span["end"], -1))

    def filter_outer_boundaries(boundaries: Column) -> Column:
        """Keep the boundaries where the nesting depth changes from 0 to 1 or from 1 to 0."""
        return let(
            exclusive_prefix_sums(boundaries["step"]),
            lambda depth: F.filter(
                boundaries, lambda boundary, i: 2 * depth[i] + boundary["step"] == 1
            ),
        )

    def rebuild_text(encoded: Column, boundaries: Column) -> Column:
        def build_segment(open_index: Column) -> Column:
            start = F.coalesce(F.get(boundaries, open_index - 1)["at"], F.lit(0))
            end = F.coalesce(F.get(boundaries, open_index)["at"], F.length(text))
            return F.concat_ws(
                "",
                slice_fixed_width(encoded, start, end),
                F.get(boundaries, open_index)["replacement"],
            )

        return F.concat_ws(
            "",
            F.transform(
                F.sequence(F.lit(0), F.size(boundaries), F.lit(2)), build_segment
            ),
        )

    outer_boundaries = let(
        F.sort_array(F.flatten(F.transform(spans, span_to_boundaries))),
        filter_outer_boundaries,
    )
    replaced = let(
        encode_fixed_width(text),
        lambda encoded: let(
            outer_boundaries, lambda boundaries: rebuild_text(encoded, boundaries)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
