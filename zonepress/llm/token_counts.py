"""Exact token counts using a two-tier lookup, without shuffling texts or their pre-tokens.

A text's token count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a compact broadcast hash
table; the rest are encoded on the worker and cached for its later tasks. The table is built from one single-row
frequency summary per partition. Summaries are tree-reduced and bounded in size, so no group-by on pre-token is needed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.llm.batches import (
    add_text_columns,
    make_batch_builder,
    iter_text_chunks,
    limit_arrow_batch_size,
    share,
)
from zonepress.llm.lookup import MISSING_ID, KEY_BYTES, KeyIndex, WorkerCache
from zonepress.llm.tokenizing import Tokenizer, n_tokens

SUMMARIES_PER_MERGE = 8
_SUMMARY_SCHEMA = "node int, pre_tokens array<binary>, uses array<long>"


class TokenCounter:
    """Counts tokens using precomputed ``lengths`` for frequent pre-tokens and a per-worker cache for the rest."""

    def __init__(
        self, tokenizer: Tokenizer, frequent_pre_tokens: pa.Array, lengths: np.ndarray
    ):
        self._tokenizer = tokenizer
        self._frequent = KeyIndex(len(frequent_pre_tokens))
        self._cache = WorkerCache()
        self._lengths = np.insert(
            lengths[self._frequent.add(frequent_pre_tokens)], MISSING_ID, 0
        ).astype(np.uint16)

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens = self._tokenizer.split(texts)
        entry_ids = self._frequent.find(pre_tokens.vocabulary)
        lengths = self._lengths[entry_ids].astype(np.int64)
        misses = np.flatnonzero(entry_ids == MISSING_ID)
        lengths[misses] = self._cache.get_numbers(
            pre_tokens.vocabulary.take(misses), self._encoded_lengths, np.int32
        )
        return pre_tokens.per_text(lengths) + n_tokens(
            self._tokenizer.encode(pre_tokens.heads)
        )

    def _encoded_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        return n_tokens(self._tokenizer.encode_inner(pre_tokens))


def build_token_counter(
    documents: DataFrame, tokenizer: Tokenizer, max_entries: int = 2**17
) -> TokenCounter:
    """Build a counter whose lookup table holds up to ``max_entries`` pre-tokens that are frequent in ``documents``.

    The table only affects performance: counts are exact for any text, including text from another corpus.
    """
    lookup_schema = "pre_token binary, length int"
    to_summary_batch = make_batch_builder(_SUMMARY_SCHEMA)
    to_lookup_batch = make_batch_builder(lookup_schema)

    def pack_summary(node: int, counts: Counter) -> pa.RecordBatch:
        top = dict(counts.most_common(max_entries))
        return to_summary_batch(
            {
                "node": [node // SUMMARIES_PER_MERGE],
                "pre_tokens": [[*top]],
                "uses": [[*top.values()]],
            }
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for pre_tokens in (
            tokenizer.split(chunk)
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        ):
            frequencies = zip(
                pre_tokens.vocabulary.to_numpy(zero_copy_only=False),
                np.bincount(pre_tokens.ids).tolist(),
            )
            counts.update(
                {
                    pre_token: n
                    for pre_token, n in frequencies
                    if len(pre_token) < KEY_BYTES
                }
            )
            if len(counts) > 4 * max_entries:
                counts = _heavy_hitters(counts, 2 * max_entries)
        yield pack_summary(TaskContext.get().partitionId(), counts)

    def merge_summaries(summaries: pa.Table) -> pa.Table:
        counts = Counter()
        for pre_tokens, frequencies in zip(summaries["pre_tokens"], summaries["uses"]):
            counts.update(
                dict(
                    zip(
                        pre_tokens.values.to_numpy(zero_copy_only=False),
                        frequencies.values.to_numpy().tolist(),
                    )
                )
            )
        return pa.table(pack_summary(summaries["node"][0].as_py(), counts))

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pre_tokens in (batch["pre_tokens"].flatten() for batch in batches):
            yield to_lookup_batch(
                {
                    "pre_token": pre_tokens,
                    "length": n_tokens(tokenizer.encode_inner(pre_tokens)),
                }
            )

    texts = limit_arrow_batch_size(documents).select(
        F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
    summaries, n_summaries = (
        texts.mapInArrow(summarize_partition, _SUMMARY_SCHEMA),
        texts.rdd.getNumPartitions(),
    )
    while n_summaries > 1:
        summaries = summaries.groupBy("node").applyInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
        n_summaries = math.ceil(n_summaries / SUMMARIES_PER_MERGE)
    lookup_table = summaries.mapInArrow(compute_lengths, lookup_schema).toArrow()
    return TokenCounter(
        tokenizer,
        lookup_table["pre_token"].combine_chunks(),
        lookup_table["length"].to_numpy(),
    )


def count_tokens(documents: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add an ``n_tokens`` column with the number of tokens in each row's full text.

    Null and empty texts have zero tokens. Text is never truncated, duplicate rows are counted independently, and empty
    input yields empty output. Other columns pass through; an existing ``n_tokens`` column is replaced.
    """
    broadcast_counter = share(documents.sparkSession, counter)
    return add_text_columns(
        documents,
        lambda texts: {"n_tokens": broadcast_counter.value.count(texts)},
        "n_tokens long",
    )


def _heavy_hitters(counts: Counter, capacity: int) -> Counter:
    """Prune counts to a Misra-Gries summary. Each count is underestimated by at most the total divided by ``capacity``."""
    if len(counts) <= capacity:
        return counts
    threshold = sorted(counts.values())[-capacity - 1]
    return Counter(
        {pre_token: n - threshold for pre_token, n in counts.items() if n > threshold}
    )
