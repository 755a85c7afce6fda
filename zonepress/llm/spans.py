"""Column expressions for possibly overlapping spans, given as arrays of start and exclusive end offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _uncovered_ranges(starts: Column, ends: Column, total_length: Column) -> Column:
    """Return the gaps before the first span, between spans, and after the last. Only the outer two may be empty.

    With starts and ends sorted independently, a gap exists exactly where a start exceeds the previous end.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(ends), 0),
        F.array_append(F.sort_array(starts), total_length.cast("int")),
        lambda end, start: F.struct(end.alias("start"), (start - end).alias("length")),
    )
    return F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(starts))
    )


def covered_length(starts: Column, ends: Column, total_length: Column) -> Column:
    """Count the positions, out of ``total_length``, that are covered by at least one span."""
    return F.aggregate(
        _uncovered_ranges(starts, ends, total_length),
        total_length.cast("long"),
        lambda acc, gap: acc - gap["length"],
    )


def replace_spans(
    text: Column, starts: Column, ends: Column, replacement: str
) -> Column:
    """Replace each run of overlapping or adjacent spans with a single ``replacement``.

    Offsets are in code points. Runs in time linear in the text length.
    """

    def join_uncovered(characters: Column) -> Column:
        segments = F.transform(
            _uncovered_ranges(starts, ends, F.size(characters)),
            lambda gap: F.array_join(
                F.slice(characters, gap["start"] + 1, gap["length"]), ""
            ),
        )
        return F.array_join(segments, replacement)

    # The single-element array binds the characters to a lambda variable, so the text is split once, not once per span.
    return F.when(
        F.size(starts) > 0, F.transform(F.array(F.split(text, "")), join_uncovered)[0]
    ).otherwise(text)
