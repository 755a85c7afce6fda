"""Tokenize a chunk of texts into words, and assign collision-free IDs to words and n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash

from zonepress.llm.arrays import (
    counts_to_offsets,
    from_byte_buffer,
    mix,
    number_pairs,
    counts_to_group_ids,
    concat_ranges,
    to_byte_buffer,
)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match the pattern."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """All words of a chunk, in order. ``ids`` index into ``vocabulary``; ``owners`` holds each word's text index."""

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def windows(self, width: int, keep_short: bool = False) -> np.ndarray:
        """Return the start index of each ``width``-word window. With ``keep_short``, a shorter text is one window."""
        n_windows = np.maximum(self.counts - width + 1, (self.counts > 0) & keep_short)
        return concat_ranges(counts_to_offsets(self.counts)[:-1], n_windows)

    def window_ids(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return chunk-local IDs that are equal if and only if the windows are equal."""
        return reduce(number_pairs, self._window_words(window_starts, width))

    def window_hashes(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return 64-bit window hashes that are stable across chunks."""
        hashes = np.append(hash_strings(self.vocabulary), np.uint64(0))
        columns = (hashes[ids] for ids in self._window_words(window_starts, width))
        return reduce(lambda acc, word_hash: mix(acc) ^ word_hash, columns)

    def _window_words(
        self, window_starts: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        n_remaining = (
            counts_to_offsets(self.counts)[1:][self.owners[window_starts]]
            - window_starts
        )
        for shift in range(width):
            yield np.where(
                shift < n_remaining,
                self.ids.take(window_starts + shift, mode="clip"),
                len(self.vocabulary),
            )


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE) -> Words:
    """Split each text into maximal runs of ``word_bytes``. Positions are byte offsets from the start of the chunk."""
    data, offsets = to_byte_buffer(texts)
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = from_byte_buffer(
        data[in_word], counts_to_offsets(ends - starts)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        counts,
        counts_to_group_ids(counts),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
