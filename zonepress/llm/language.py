"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton of its training text. A document is parsed greedily, from left to right,
into the longest phrases that occur in that text. The phrase count times the logarithm of the training text's length
estimates the cross-entropy, and the language with the lowest estimate is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepress.llm.arrays import (
    counts_to_offsets,
    from_byte_buffer,
    counts_to_group_ids,
    concat_ranges,
    to_byte_buffer,
)
from zonepress.llm.automaton import ROOT_STATE, SuffixAutomaton
from zonepress.llm.batches import add_text_columns, share
from zonepress.llm.words import byte_class

UNDETERMINED = "und"
LETTER_BYTES = byte_class(rb"[a-z\x80-\xFF]")
PASSAGE_CHARS = 200
# Block size for vectorized parsing. Phrases that cross block boundaries are corrected afterwards.
BLOCK_BYTES = 256


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level automaton compressed by row displacement, so that a transition is one lookup in a small table.

    A state is identified by its row offset. ``cells[state + byte]`` is ``target << 8 | byte`` if that transition
    exists. The root's row starts at 0.
    """

    name: str
    cells: np.ndarray
    n_bytes: int

    def count_phrases(self, blocks: _TextBlocks) -> np.ndarray:
        """Count the phrases that start in each block when its full text is parsed from left to right."""
        states, counts = np.zeros((2, len(blocks.sizes)), np.int32)
        for column in blocks.columns:
            states[: len(column)], starts_phrase = self._step(
                states[: len(column)], column
            )
            counts[: len(column)] += starts_phrase
        end_states = states[blocks.ranks]
        counts = counts[blocks.ranks]
        start_states = np.where(blocks.continues, np.roll(end_states, 1), ROOT_STATE)
        self._enter_from(start_states, blocks, end_states, counts)
        # If the correction changed a block's end state, reparse the following blocks sequentially.
        for block in np.flatnonzero(
            blocks.continues & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                block < len(start_states)
                and blocks.continues[block]
                and start_states[block] != end_states[block - 1]
            ):
                start_states[block] = end_states[block - 1]
                end_states[block], counts[block] = self._read(
                    start_states.item(block), blocks.content(block)
                )
                block += 1
        return counts

    def _enter_from(
        self,
        start_states: np.ndarray,
        blocks: _TextBlocks,
        end_states: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Correct ``end_states`` and ``counts`` in place for blocks that do not start in the root state.

        The parses from the start state and from the root soon reach a common phrase boundary, and agree from there on.
        """
        diverged = np.flatnonzero(start_states != ROOT_STATE)
        position = 0
        state_pairs = np.stack(
            [start_states[diverged], np.full(len(diverged), ROOT_STATE)]
        )
        while len(diverged):
            state_pairs, starts_phrase = self._step(
                state_pairs, blocks.data[blocks.starts[diverged] + position]
            )
            counts[diverged] += starts_phrase[0].astype(np.int32) - starts_phrase[1]
            position += 1
            at_end = blocks.sizes[diverged] == position
            end_states[diverged[at_end]] = state_pairs[0, at_end]
            active = (state_pairs[0] != state_pairs[1]) & ~at_end
            diverged = diverged[active]
            state_pairs = state_pairs[:, active]

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte. Return the next states and whether each byte starts a new phrase."""
        cells = self.cells.take(states + symbols)
        starts_phrase = (cells.astype(np.uint8) != symbols) | (states == ROOT_STATE)
        targets = cells >> 8
        return (
            targets + starts_phrase * (self._from_root.take(symbols) - targets),
            starts_phrase,
        )

    def _read(self, state: int, symbols: bytes) -> tuple[int, int]:
        n_phrases = 0
        for symbol in symbols:
            cell = self.cells.item(state + symbol)
            starts_phrase = cell & 0xFF != symbol or state == ROOT_STATE
            state = self._from_root.item(symbol) if starts_phrase else cell >> 8
            n_phrases = n_phrases + starts_phrase
        return state, n_phrases

    @cached_property
    def _from_root(self) -> np.ndarray:
        return np.where(
            self.cells[:256] & 0xFF == np.arange(256), self.cells[:256] >> 8, ROOT_STATE
        )


class _TextBlocks:
    """Texts split into blocks. ``columns[i]`` holds byte ``i`` of every block long enough, ordered by ``ranks``."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = to_byte_buffer(texts)
        n_blocks = -(-np.diff(offsets) // BLOCK_BYTES)
        self.owners = counts_to_group_ids(n_blocks)
        self.continues = concat_ranges(0, n_blocks) > 0
        self.starts = offsets[self.owners] + concat_ranges(0, n_blocks) * BLOCK_BYTES
        self.sizes = np.minimum(offsets[self.owners + 1] - self.starts, BLOCK_BYTES)
        longest_first = np.argsort(-self.sizes)
        self.ranks, starts = np.argsort(longest_first), self.starts[longest_first]
        column_lengths = (
            len(self.sizes) - counts_to_offsets(np.bincount(self.sizes))[1:-1]
        )
        self.columns = [
            self.data.take(starts[:n] + position)
            for position, n in enumerate(column_lengths)
        ]

    def content(self, block: int) -> bytes:
        return self.data[self.starts[block] :][: self.sizes[block]].tobytes()


def fit_language_models(
    documents: DataFrame,
    max_documents: int = 1000,
    max_bytes: int = 2**17,
    max_languages: int = 256,
) -> list[LanguageModel]:
    """Fit an automaton per ``lang`` on up to ``max_bytes`` of passages sampled from up to ``max_documents`` documents.

    Rows with a null language or no letters are ignored, and texts and passages are deduplicated. An automaton uses
    about 16 bytes per byte of text. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled = documents.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).filter("lang IS NOT NULL")
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not counts:
        return []
    # Only the texts with the smallest hashes are needed. Prefilter to about twice that many to limit the shuffle,
    # with a fixed margin for small samples.
    sample_size = 2 * max_documents + 100
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, n_texts in counts
            for value in (lang, sample_size / n_texts)
        )
    )
    prefiltered = labelled.filter(
        F.xxhash64("text") / 2.0**64 + 0.5 <= fractions[F.col("lang")]
    )
    passages_col = F.regexp_extract_all(
        "text", F.lit(rf"(?s)\p{{L}}.{{0,{PASSAGE_CHARS - 1}}}"), 0
    )
    passages = _sample_texts(prefiltered, max_documents).select(
        "lang", F.explode(passages_col).alias("text")
    )

    def build_model(key: tuple, table: pa.Table) -> pa.Table:
        data, offsets = to_byte_buffer(
            normalise(table.sort_by("rank")["text"].combine_chunks())
        )
        automaton = SuffixAutomaton.of(
            data[start:end].tobytes()
            for start, end in pairwise(offsets.clip(max=max_bytes))
        )
        cells = _pack_transition_table(automaton).tobytes()
        return pa.table(
            {
                "name": [key[0].as_py()],
                "cells": [cells],
                "n_bytes": [min(len(data), max_bytes)],
            }
        )

    sampled = _sample_texts(passages, 2 * max_bytes // PASSAGE_CHARS + 1)
    model_rows = (
        sampled.groupBy("lang")
        .applyInArrow(build_model, "name string, cells binary, n_bytes long")
        .collect()
    )
    return [
        LanguageModel(name, np.frombuffer(cells, np.int32), n_bytes)
        for name, cells, n_bytes in sorted(model_rows)
    ]


def identify_languages(documents: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` that approaches 1 as the best language's margin grows.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``models`` is empty. Ties go to
    the first model. Texts are never truncated, duplicate rows are scored independently, and empty input gives empty
    output. Other columns pass through unless an output column overwrites them.
    """
    shared_models = share(documents.sparkSession, models)

    def predict_batch(texts: pa.Array) -> dict:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
        if len(valid_idx) and shared_models.value:
            bits = cross_parse(normalise(texts.take(valid_idx)), shared_models.value)
            predictions[valid_idx] = [
                shared_models.value[best_idx].name for best_idx in bits.argmin(axis=0)
            ]
            scores[valid_idx] = 1 / np.exp(
                (bits.min(axis=0) - bits) / np.sqrt(bits.min(axis=0))
            ).sum(axis=0)
        return {"lang_pred": predictions, "score": scores}

    return add_text_columns(documents, predict_batch, "lang_pred string, score double")


def normalise(texts: pa.Array) -> pa.Array:
    """Lowercase texts and collapse each run of ASCII non-letters into one space, dropping any leading run."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    is_letter = LETTER_BYTES.take(data)
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    byte_map = np.where(LETTER_BYTES, np.arange(256), ord(" ")).astype(np.uint8)
    return from_byte_buffer(
        byte_map.take(data[keep_mask]),
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
    )


def cross_parse(texts: pa.Array, models: list[LanguageModel]) -> np.ndarray:
    """Return the estimated code length in bits of each normalised text under each model, with one row per model."""
    blocks = _TextBlocks(texts)
    n_phrases = [
        np.bincount(blocks.owners, model.count_phrases(blocks), len(texts))
        for model in models
    ]
    return np.array(n_phrases) * np.log2(
        [[max(model.n_bytes, 256)] for model in models]
    )


def _sample_texts(df: DataFrame, n: int) -> DataFrame:
    """Sample up to ``n`` distinct texts per language in hash order, adding their ``rank``."""
    window = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    return (
        df.distinct()
        .withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= n)
    )


def _pack_transition_table(automaton: SuffixAutomaton) -> np.ndarray:
    """Pack transitions by row displacement, placing each row at the first collision-free offset after the previous."""
    states = automaton.moves >> 32
    symbols = automaton.moves & 0xFF
    row_masks = [0] * len(automaton.links)
    for state, symbol in zip(states.tolist(), symbols.tolist(), strict=True):
        row_masks[state] |= 1 << symbol
    row_offsets = np.zeros(len(row_masks), np.int64)
    offset = 0
    occupied = row_masks[ROOT_STATE]
    for state in sorted(range(1, len(row_masks)), key=row_masks.__getitem__):
        offset, occupied = offset + 1, occupied >> 1
        while occupied & row_masks[state]:
            offset, occupied = offset + 1, occupied >> 1
        row_offsets[state], occupied = offset, occupied | row_masks[state]
    if offset >= 2**23:
        raise ValueError("too much text for one language")
    cells = np.zeros(offset + 256, np.int32)
    cells[row_offsets[states] + symbols] = row_offsets[automaton.targets] << 8 | symbols
    return cells
