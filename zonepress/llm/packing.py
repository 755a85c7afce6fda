"""Sequence packing as vector bin packing, using the dot-product heuristic of Panigrahy et al. (2011).

An example consumes three resources in a sequence: tokens, one segment, and loss tokens. Each sequence is filled
greedily with the example whose demand has the largest dot product with the remaining capacity, until none fits.
If splitting is allowed, the leftover capacity is then filled with a prefix of one more example.

Each task tokenizes and packs its own partition in bounded buffers, so token ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.llm.arrays import (
    counts_to_offsets,
    from_byte_buffer,
    counts_to_group_ids,
    concat_ranges,
    to_byte_buffer,
)
from zonepress.llm.batches import (
    make_batch_builder,
    iter_chunk_slices,
    limit_arrow_batch_size,
    share,
)
from zonepress.llm.lookup import WorkerCache
from zonepress.llm.tokenizing import TOKEN_DTYPE, Tokenizer

# A buffer is packed when it reaches either limit. Larger buffers waste less capacity but take longer per piece.
BUFFER_PIECES = 4096
BUFFER_BYTES = 8 * 2**20
# Don't split an example to fill this fraction of a sequence or less.
NEGLIGIBLE_FREE_FRACTION = 1 / 128

PIECE_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, token_ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"limits must be positive: {self}")


def pack_examples(
    examples: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    cut_to_fill: bool = False,
) -> DataFrame:
    """Tokenize examples (``doc_id``, ``text``), pack them into sequences, and return one row per piece.

    An example consists of the tokens of the optional ``prompt_col``, which are masked from the loss, followed by its
    text tokens and ``eos_id``, which are loss tokens. It is split only if it does not fit in an empty sequence. A piece
    holds ``length`` tokens beginning at ``start`` as ``token_ids`` (little-endian uint32), of which the last
    ``loss_tokens`` count towards the loss, and is located at ``offset`` in ``sequence_id``. Sequence ids are unique but
    not consecutive. ``cut_to_fill``, intended for plain documents, also splits examples to fill up a sequence.

    A null text or prompt is treated as empty, so every row yields at least ``eos_id``, including duplicate rows and
    rows with null ids. Ties go to the smaller ``doc_id``, empty input gives empty output, and other columns are
    ignored. Rows are sorted within each partition, so packing is deterministic across task retries.
    """
    broadcast_encoder = share(examples.sparkSession, _CachingEncoder(tokenizer))
    to_batch = make_batch_builder(PIECE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], batch["prompt"])
        )
        next_id, carryover = TaskContext.get().partitionId() << 32, []
        for buffer in _buffer_batches(
            to_batch(
                _tokenize_and_split(chunk, broadcast_encoder.value, eos_id, limits)
            )
            for chunk in chunks
        ):
            # A buffer's last sequence is rarely full, so its pieces carry over to the next buffer.
            buffer = pa.concat_batches(
                [
                    *(carried.select(buffer.schema.names) for carried in carryover),
                    buffer,
                ]
            )
            demands = np.stack(
                [
                    buffer["length"].to_numpy(),
                    np.ones(len(buffer), int),
                    buffer["loss_tokens"].to_numpy(),
                ]
            )
            placement = pack_bins(demands, np.array(astuple(limits)), cut_to_fill)
            pieces = to_batch(_apply_placement(buffer, placement)).append_column(
                "sequence_id", next_id + placement.bins
            )
            pieces = pieces.append_column("offset", placement.offsets)
            is_last = placement.bins == placement.bins.max()
            yield pieces.filter(~is_last)
            next_id, carryover = next_id + placement.bins.max(), [
                pieces.filter(is_last)
            ]
        yield from carryover

    text_cols = {
        "prompt": F.col(prompt_col) if prompt_col else F.lit(""),
        "text": F.col("text"),
    }
    non_null_cols = (
        F.coalesce(col.cast("string"), F.lit("")).alias(name)
        for name, col in text_cols.items()
    )
    sorted_df = examples.select(
        F.col("doc_id").cast("long"), *non_null_cols
    ).sortWithinPartitions("doc_id", "prompt", "text")
    return limit_arrow_batch_size(sorted_df).mapInArrow(
        pack_partition, f"{PIECE_SCHEMA}, sequence_id long, offset long"
    )


class Placement(NamedTuple):
    """The packed parts in item order, each with its start within the item, its size, its bin and its bin offset."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    loss_tokens: np.ndarray
    bins: np.ndarray
    offsets: np.ndarray


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray, cut_to_fill: bool = False
) -> Placement:
    """Assign items to bins, filling one bin at a time.

    ``demands`` has one column of (tokens, segments, loss tokens) per item, and every item must fit in an empty bin.
    Dimensions are weighted by their mean demand, so the scarcest resource dominates.
    """
    weights = (demands.mean(axis=1) / capacity**3.0)[:, None]
    demands, weighted_demands, parts, n_bins = demands.copy(), demands * weights, [], 0
    n_tokens = demands[0].copy()

    def place_part(item: int, part: np.ndarray) -> np.ndarray:
        parts.append(
            (
                item,
                n_tokens[item] - demands[0, item],
                part[0],
                part[2],
                n_bins,
                capacity[0] - free[0],
            )
        )
        demands[:, item] -= part
        weighted_demands[:, item] = demands[:, item] * weights[:, 0]
        return free - part

    while len(candidates := np.flatnonzero(demands[0])):
        free, weighted_candidates = capacity, weighted_demands.take(candidates, axis=1)
        while len(candidates):
            best = np.argmax(free @ weighted_candidates)
            demand = demands[:, candidates[best]].copy()
            if demand[0] and (demand <= free).all():
                free, weighted_candidates[:, best] = (
                    place_part(candidates[best], demand),
                    0,
                )
                continue
            remaining = demands.take(candidates, axis=1)
            candidates = candidates[
                (remaining <= free[:, None]).all(axis=0) & (remaining[0] > 0)
            ]
            weighted_candidates = weighted_demands.take(candidates, axis=1)
        if (
            cut_to_fill
            and free[0] > NEGLIGIBLE_FREE_FRACTION * capacity[0]
            and free[1]
            and demands[0].any()
        ):
            longest = np.argmax(demands[0])
            n_masked = demands[0, longest] - demands[2, longest]
            if length := min(free[0], n_masked + free[2]):
                place_part(longest, np.array([length, 0, max(length - n_masked, 0)]))
        n_bins += 1
    return Placement(
        *np.array(sorted(parts), np.int64).reshape(-1, len(Placement._fields)).T.copy()
    )


def _apply_placement(buffer: pa.RecordBatch, placement: Placement) -> dict:
    return {
        "doc_id": buffer["doc_id"].take(placement.items),
        "start": buffer["start"].to_numpy()[placement.items] + placement.starts,
        "length": placement.lengths,
        "loss_tokens": placement.loss_tokens,
        "doc_tokens": buffer["doc_tokens"].take(placement.items),
        "token_ids": from_byte_buffer(
            to_byte_buffer(buffer["token_ids"])[0],
            counts_to_offsets(placement.lengths) * TOKEN_DTYPE.itemsize,
        ),
    }


@dataclass(frozen=True)
class _CachingEncoder:
    """Text encoder that caches the token ids of pre-tokens."""

    tokenizer: Tokenizer
    cache: WorkerCache = field(default_factory=WorkerCache)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as one byte string."""
        pretokens = self.tokenizer.split(texts)
        encoded_inner = self.cache.get(
            pretokens.vocabulary, self.tokenizer.encode_inner
        )
        encoded = pa.concat_arrays(
            [encoded_inner, self.tokenizer.encode(pretokens.heads)]
        )
        indices = np.insert(
            pretokens.ids,
            counts_to_offsets(pretokens.counts)[:-1],
            np.arange(len(encoded_inner), len(encoded)),
        )
        data, offsets = to_byte_buffer(encoded.take(indices))
        return from_byte_buffer(data, offsets[counts_to_offsets(pretokens.counts + 1)])


def _tokenize_and_split(
    examples: pa.RecordBatch,
    encoder: _CachingEncoder,
    eos_id: int,
    limits: SequenceLimits,
) -> dict:
    n = len(examples)
    eos_tokens = pa.array(
        [np.array(eos_id, TOKEN_DTYPE).tobytes()] * n, pa.large_binary()
    )
    parts = pa.concat_arrays(
        [
            encoder.encode(examples["prompt"]),
            encoder.encode(examples["text"]),
            eos_tokens,
        ]
    )
    data, offsets = to_byte_buffer(parts.take(np.arange(3 * n).reshape(3, n).T.ravel()))
    sizes = np.diff(offsets).reshape(n, 3) // TOKEN_DTYPE.itemsize
    n_prompt = sizes[:, 0]
    n_tokens = sizes.sum(axis=1)
    stride = np.where(
        n_tokens - n_prompt > limits.loss_tokens,
        min(limits.tokens, limits.loss_tokens),
        limits.tokens,
    )
    n_pieces = -(-n_tokens // stride)
    row_indices = counts_to_group_ids(n_pieces)
    starts = concat_ranges(0, n_pieces) * stride[row_indices]
    lengths = np.minimum(stride[row_indices], n_tokens[row_indices] - starts)
    return {
        "doc_id": examples["doc_id"].take(row_indices),
        "start": starts,
        "length": lengths,
        "loss_tokens": np.clip(starts + lengths - n_prompt[row_indices], 0, lengths),
        "doc_tokens": n_tokens[row_indices],
        "token_ids": from_byte_buffer(
            data, counts_to_offsets(lengths) * TOKEN_DTYPE.itemsize
        ),
    }


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for chunk in (
        batch.slice(start, BUFFER_PIECES)
        for batch in batches
        for start in range(0, len(batch), BUFFER_PIECES)
    ):
        buffer.append(chunk)
        if (
            sum(map(len, buffer)) >= BUFFER_PIECES
            or sum(chunk.nbytes for chunk in buffer) >= BUFFER_BYTES
        ):
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
