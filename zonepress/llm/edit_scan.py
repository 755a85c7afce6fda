"""Find words at edit distance 1 in sorted word lists, using banded dynamic programming.

Each query scans its list from the start. It keeps one row of the edit distance matrix per character of the current
candidate word, storing only the three cells around the diagonal. The next candidate reuses the rows of the prefix it
shares with the previous one. Once every cell in a row exceeds one edit, all words with that prefix are pruned in one
step. The scan is vectorized across all queries in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from zonepress.llm.arrays import counts_to_offsets, counts_to_group_ids, concat_ranges
from zonepress.llm.words import to_code_points

# Edit distances are clamped to this value.
_DISTANCE_CAP = 2
# Cell k of row d is the distance between the first d characters of the word and the first d - 1 + k of the query.
_INITIAL_DP_ROW = (_DISTANCE_CAP, 0, 1)


class SortedWordLists:
    """Concatenated ascending lists of distinct, non-empty words. ``is_list_start`` marks the first word of each list.

    Attributes:
        shared: for each word, the length of its longest common prefix with the previous word in its list.
    """

    def __init__(self, words: pa.Array, is_list_start: np.ndarray):
        words = words.to_pylist()
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = counts_to_offsets(self.lengths)
        self._letters = to_code_points("".join(words))
        list_offsets = np.append(np.flatnonzero(is_list_start), len(words))
        list_ids = np.cumsum(is_list_start) - 1
        self._tops = list_offsets[list_ids]
        self._bottoms = list_offsets[list_ids + 1]

        word_ids = counts_to_group_ids(self.lengths)
        depths = concat_ranges(0, self.lengths)
        prev_chars = self._letters.take(
            self._starts[word_ids - 1] + depths, mode="clip"
        )
        differs = (
            is_list_start[word_ids]
            | (depths >= self.lengths[word_ids - 1])
            | (self._letters != prev_chars)
        )
        self.shared = np.minimum.reduceat(
            np.where(differs, depths, self.lengths[word_ids]), self._starts[:-1]
        )

        # Skip pointers: for each character, the next word that does not have the prefix ending at that character.
        by_depth = np.argsort(depths, kind="stable")
        is_last = np.append(self.shared, 0)[word_ids[by_depth] + 1] <= depths[by_depth]
        self._skips = np.empty(len(depths), np.int64)
        self._skips[by_depth] = (
            word_ids[by_depth][is_last][np.cumsum(is_last) - is_last] + 1
        )

    def begins_with(self, word_ids: np.ndarray, prefix_ids: np.ndarray) -> np.ndarray:
        """Return whether each word starts with its paired prefix. Both are indices of words in the same list."""
        return (prefix_ids <= word_ids) & (
            word_ids < self._skips[self._starts[prefix_ids + 1] - 1]
        )

    def one_edit_from(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, match) word indices that are in the same list and exactly one edit apart."""
        # Rows beyond the query length plus two are never reached, since all their cells would exceed one edit.
        dp_offsets = counts_to_offsets(self.lengths[queries] + 3)
        dp_rows = np.empty((3, dp_offsets[-1]), np.int8)
        dp_offsets = dp_offsets[:-1]
        dp_rows[:, dp_offsets] = np.array(_INITIAL_DP_ROW)[:, None]
        cursors = self._tops[queries]
        depths = np.zeros(len(queries), np.int64)
        while len(queries):
            char_idx = self._starts[cursors] + depths
            row = self._next_row(
                dp_rows[:, dp_offsets + depths],
                self._letters[char_idx],
                queries,
                depths,
            )
            depths += 1
            dp_rows[:, dp_offsets + depths] = row

            is_pruned = row.min(axis=0) == _DISTANCE_CAP
            completed = np.flatnonzero(~is_pruned & (depths == self.lengths[cursors]))
            last_cells = self.lengths[queries[completed]] - depths[completed] + 1
            matches = completed[
                (last_cells <= 2) & (row[last_cells.clip(max=2), completed] == 1)
            ]
            if len(matches):
                yield queries[matches], cursors[matches]

            next_ids = np.where(is_pruned, self._skips[char_idx], cursors)
            next_ids[completed] += 1
            cursors, depths = next_ids, np.where(
                next_ids != cursors, self.shared.take(next_ids, mode="clip"), depths
            )
            if not (active := cursors < self._bottoms[queries]).all():
                queries = queries[active]
                dp_offsets = dp_offsets[active]
                cursors = cursors[active]
                depths = depths[active]

    def _next_row(
        self,
        row: np.ndarray,
        chars: np.ndarray,
        queries: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Compute each query's next banded DP row from its current ``row`` at ``depths`` and one more character."""
        next_row, left = np.empty_like(row), _DISTANCE_CAP
        diagonal = self._starts[queries] + depths
        n_remaining = self.lengths[queries] - depths
        for cell, above in enumerate((row[1], row[2], _DISTANCE_CAP)):
            substitution_cost = row[cell] + (
                self._letters.take(diagonal + cell - 1, mode="clip") != chars
            )
            distance = np.minimum(
                np.minimum(substitution_cost, np.minimum(above, left) + 1),
                _DISTANCE_CAP,
            )
            next_row[cell] = left = np.where(
                cell <= n_remaining, distance, _DISTANCE_CAP
            )
        return next_row
