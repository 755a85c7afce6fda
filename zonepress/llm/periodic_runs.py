"""Detect periodic runs (tandem repeats) of words in a text and collapse each to a single period.

In a text's self-comparison matrix, equal words at the same distance, or *lag*, form a diagonal. The text is scanned
once, from left to right. A word that matches the word one lag earlier extends that active diagonal; a mismatch ends
it, and its run is emitted immediately if it is long enough.

Tracking every pair of equal words would be quadratic on exactly the repetitive texts this module targets. Three
pruning rules keep the diagonals sparse without missing any run:

* A diagonal is activated only after matching a full period, and is then initialized with its full match length.
* A run continues for at least two more periods after that, so word ``i`` only searches for new diagonals at lags up to
  the largest power of two that divides ``i``.
* Lags within the match length of an active diagonal cannot be minimal periods (Fine and Wilf, 1965) and are skipped.

A text of ``n`` words therefore visits about ``n log n`` earlier occurrences at worst, with ``log n`` active diagonals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepress.llm.arrays import counts_to_offsets, to_list_array
from zonepress.llm.batches import add_text_columns
from zonepress.llm.words import split_words

_RUN_FIELDS = ("start", "length", "period")
_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_END_OF_TEXT = -1


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least ``min_words`` words and at least ``min_repeats`` periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 4:
            raise ValueError(
                "runs of fewer than four periods could end before they are looked for"
            )

    def accepts(self, length: int, period: int) -> bool:
        return length >= max(self.min_words, self.min_repeats * period)


def find_periodic_runs(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add ``n_words``, ``runs`` and the ``collapsed`` text to every row, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is maximal and has a ``start``, a
    ``length`` and a minimal ``period``. Runs may overlap or nest, and are sorted by start, then period. ``collapsed``
    drops the words after the first period of each run and joins the rest with single spaces.

    A null or blank text has no words, no runs and an empty collapsed text. There is no limit on text or period length.
    Duplicate rows are processed independently, empty input gives empty output, and other columns pass through unless
    an output column has the same name.
    """
    return add_text_columns(
        documents, lambda texts: _compute_runs(texts, thresholds), _RUNS_SCHEMA
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length-to-period ratio, or null if there is none. Ties go to the first."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] <= best["length"] * run["period"], best
        ).otherwise(run)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def _compute_runs(texts: pa.Array, thresholds: RunThresholds) -> dict:
    words = split_words(texts)
    gaps = _previous_occurrence_gaps(words.ids)
    keep_mask = np.ones(len(words.ids), bool)
    runs = []
    for text_index, (offset, end) in enumerate(
        pairwise(counts_to_offsets(words.counts).tolist())
    ):
        for start, length, period in sorted(
            _scan(words.ids[offset:end], gaps[offset:end], thresholds),
            key=lambda r: r[::2],
        ):
            keep_mask[offset + start + period : offset + start + length] = False
            runs.append((text_index, start, length, period))
    text_indices, *fields = np.array(runs, np.int64).reshape(-1, 4).T
    kept_words = to_list_array(
        words.owners[keep_mask],
        words.vocabulary.cast(pa.string()).take(words.ids[keep_mask]),
        len(texts),
    )
    return {
        "n_words": words.counts,
        "runs": to_list_array(
            text_indices, pa.StructArray.from_arrays(fields, _RUN_FIELDS), len(texts)
        ),
        "collapsed": pc.binary_join(kept_words, " "),
    }


def _previous_occurrence_gaps(ids: np.ndarray) -> np.ndarray:
    """Return the distance from each word to its previous occurrence, or ``len(ids)`` if there is none."""
    order = np.argsort(ids, kind="stable")
    gaps = np.full(len(ids), len(ids))
    is_repeat = ids[order[1:]] == ids[order[:-1]]
    gaps[order[1:][is_repeat]] = np.diff(order)[is_repeat]
    return gaps


def _scan(
    ids: np.ndarray, gaps: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield each run of one text as soon as it ends. ``active`` maps each active lag to its match length."""
    words = memoryview(ids)
    gaps = memoryview(gaps)
    id_bytes = ids.tobytes()
    max_period = len(words) // thresholds.min_repeats
    active = {}
    for pos, (word, lag) in enumerate(
        chain(zip(words, gaps), [(_END_OF_TEXT, len(words) + 1)])
    ):
        if active:
            for period, matches in list(active.items()):
                if words[pos - period] == word:
                    active[period] += 1
                    continue
                del active[period]
                if thresholds.accepts(matches + period, period):
                    yield pos - matches - period, matches + period, period
        while lag <= pos & -pos and lag <= max_period and 2 * lag <= pos + 1:
            prev_period_offset = (pos + 1 - 2 * lag) * words.itemsize
            if lag not in active and id_bytes.startswith(
                words[pos + 1 - lag : pos + 1], prev_period_offset
            ):
                active[lag] = _backward_match_length(words, pos, lag)
            if lag in active:
                lag *= active[lag] // lag
            lag += gaps[pos - lag]


def _backward_match_length(words: memoryview, pos: int, lag: int) -> int:
    """Return the match length of the diagonal ending at ``pos``, which must already match for a full period."""
    matches = lag
    while matches + lag <= pos and words[pos - matches] == words[pos - matches - lag]:
        matches += 1
    return matches
