"""Detect and remove benchmark contamination in training texts.

The words of the benchmark items are indexed in a generalised suffix automaton. Scanning a text with it gives the
longest match against any item that ends at each word. A match qualifies if it is long enough or covers a large enough
fraction of an item.

Each automaton holds a bounded number of words and is built on an executor. If the benchmark fits in one automaton, the
corpus is never shuffled. Larger benchmarks are split into blocks: the corpus is scanned once per block, and the matches
are joined back to it in a single join.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepress.llm.arrays import (
    counts_to_offsets,
    distinct,
    distinct_pairs,
    find,
    to_list_array,
    counts_to_group_ids,
    concat_ranges,
    to_byte_buffer,
)
from zonepress.llm.automaton import SuffixAutomaton
from zonepress.llm.batches import add_text_columns, temp_column_name, share
from zonepress.llm.spans import covered_length, replace_spans
from zonepress.llm.words import Words, byte_class, byte_to_char_offsets, split_words
from zonepress.operators.joins import splittable_join, union_all
from zonepress.session import stage

# After ASCII lowercasing, words consist of digits, letters and any non-ASCII bytes.
WORD_BYTE_PATTERN = rb"[0-9a-z\x80-\xFF]"
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# A serialised automaton is split into rows of this size, because Parquet readers load thousands of rows per batch.
SLICE_BYTES = 2**13
# The ellipsis counts as a word, so the text on either side of a removed span cannot form a new match.
REMOVAL_MARKER = "[…]"

CONTAMINATION_SCHEMA = (
    "n_words long, longest_match long, item_ids array<string>, "
    "spans array<struct<start: int, end: int, start_word: int, end_word: int>>"
)


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds: a match qualifies if it has at least ``words`` words or covers ``item_coverage`` of an item.

    ``block_words`` caps the words per automaton, and therefore the broadcast size, at about 100 bytes per word.
    """

    words: int = 10
    item_coverage: float = 1.0
    block_words: int = 1_000_000

    def __post_init__(self):
        if not (0 < self.words <= self.block_words and 0 < self.item_coverage <= 1):
            raise ValueError(f"limits out of range: {self}")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, limits: MatchLimits = MatchLimits()
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and the benchmark items (``item_id``, ``text``).

    ``spans`` holds the qualifying matches as end-exclusive code point and word offsets. ``n_hit`` is how many of the
    ``n_words`` words they cover, ``longest_match`` is the longest match in words against a single item within a block,
    and ``item_ids`` lists the matched items as sorted strings. Matching ignores ASCII case and punctuation.

    Null and empty texts have no words, in both inputs. A passage that occurs in several items matches all of them; an
    item with a null id is matched but not listed. Texts are never truncated, duplicate rows are kept, and an empty
    benchmark matches nothing. Other columns pass through unless they share a name with a result column.
    """
    blocks = _broadcast_blocks(benchmark, limits)
    result_df = _scan(documents, next(blocks))
    join_key = temp_column_name()
    text_hash = F.sha2(F.col("text").cast("string"), 256)
    merge_funcs = {"longest_match": F.greatest, "item_ids": F.concat, "spans": F.concat}
    scans = (
        _scan(documents.select("text"), block).filter("longest_match > 0")
        for block in blocks
    )
    if match_dfs := [
        stage(
            scan.select(text_hash.alias(join_key), *merge_funcs).dropDuplicates(
                [join_key]
            )
        )
        for scan in scans
    ]:
        extra_col = temp_column_name()
        array_aggs = (
            F.flatten(F.sort_array(F.collect_list(name))).alias(name)
            for name in ("item_ids", "spans")
        )
        struct_agg = F.struct(
            F.max("longest_match").alias("longest_match"), *array_aggs
        ).alias(extra_col)
        extra_matches_df = union_all(match_dfs).groupBy(join_key).agg(struct_agg)
        result_df = splittable_join(
            result_df.withColumn(join_key, text_hash),
            extra_matches_df,
            [join_key],
            "left",
        )
        merged_cols = {
            name: F.coalesce(merge(name, F.col(extra_col)[name]), name)
            for name, merge in merge_funcs.items()
        }
        result_df = result_df.withColumns(merged_cols).drop(join_key, extra_col)
    n_hit = covered_length(
        F.col("spans.start_word"), F.col("spans.end_word"), F.col("n_words")
    )
    return result_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "n_hit": n_hit,
        }
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_coverage: float = 0.5,
) -> DataFrame:
    """Replace the spans found by :func:`find_contamination` in ``text`` with a marker, leaving the rest unchanged.

    Rows are dropped if the spans cover more than ``max_coverage`` of their words.
    """
    annotated_df = find_contamination(
        documents.select(F.struct("*").alias("row"), "text"), benchmark, limits
    )
    cleaned_text = replace_spans(
        F.col("text"), F.col("spans.start"), F.col("spans.end"), REMOVAL_MARKER
    )
    retained_df = annotated_df.filter(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return retained_df.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _scan(documents: DataFrame, block: Broadcast) -> DataFrame:
    return add_text_columns(
        documents, lambda texts: block.value.scan(texts), CONTAMINATION_SCHEMA
    )


def _split_items(benchmark: DataFrame, limits: MatchLimits) -> DataFrame:
    """Split each item into ``words`` and compute ``window``, its minimum qualifying match length.

    Items larger than a block are split into overlapping parts, so every window falls entirely within one part.
    """
    window = f"int(least({limits.words}, ceil(round(double({limits.item_coverage}) * size(words), 9))))"
    return (
        benchmark.selectExpr(
            "make_valid_utf8(string(item_id)) AS item_id",
            "make_valid_utf8(string(text)) AS text",
        )
        .selectExpr(
            "item_id", f"regexp_extract_all(text, r'{WORD_PATTERN}', 0) AS words"
        )
        .filter("size(words) > 0")
        .selectExpr("*", f"{window} AS window")
        .selectExpr(
            "*",
            f"explode(sequence(0, size(words) - window, {limits.block_words} - window + 1)) AS start",
        )
        .selectExpr(
            "item_id",
            "window",
            f"slice(words, start + 1, {limits.block_words}) AS words",
        )
    )


def _assign_blocks(parts_df: DataFrame, block_words: int) -> DataFrame:
    """Assign each part to a ``block`` by cumulative word count. Parts larger than half a block get their own block."""
    load_expr = f"IF(2 * size(words) > {block_words}, 0, size(words)) AS load"
    parts_df = stage(
        parts_df.selectExpr(
            "*",
            load_expr,
            "spark_partition_id() AS origin",
            "monotonically_increasing_id() AS n",
        )
    )
    totals = (
        parts_df.groupBy("origin")
        .agg(F.sum("load").alias("load"), F.max("load").alias("largest"))
        .collect()
    )
    partition_starts = dict(
        zip(
            (row.origin for row in totals),
            counts_to_offsets([row.load for row in totals]).tolist(),
        )
    )
    start = F.lit(
        [
            partition_starts.get(pid, 0)
            for pid in range(max(partition_starts, default=0) + 1)
        ]
    )[F.col("origin")]
    offset = (
        start
        + F.sum("load").over(Window.partitionBy("origin").orderBy("n"))
        - F.col("load")
    )
    # Leave enough headroom for the last part that starts in a block to fit.
    stride = block_words - max((row.largest for row in totals), default=0) + 1
    return parts_df.withColumn("offset", offset).withColumn(
        "block", F.expr(f"IF(load = 0, -1 - n, offset div {stride})")
    )


def _broadcast_blocks(benchmark: DataFrame, limits: MatchLimits) -> Iterator[Broadcast]:
    """Build the blocks on executors, then collect and broadcast them one at a time. Always yields at least one."""

    def build_block(key: tuple, items: pa.Table) -> pa.Table:
        data = cloudpickle.dumps(
            _BenchmarkBlock(
                *(
                    items[name].combine_chunks()
                    for name in ("item_id", "words", "window")
                )
            )
        )
        slices = [
            data[start : start + SLICE_BYTES]
            for start in range(0, len(data), SLICE_BYTES)
        ]
        return pa.table(
            {
                "block": [key[0].as_py()] * len(slices),
                "n": np.arange(len(slices)),
                "data": slices,
            }
        )

    spark = benchmark.sparkSession
    parts_df = _assign_blocks(_split_items(benchmark, limits), limits.block_words)
    blocks_df = stage(
        parts_df.groupBy("block").applyInArrow(
            build_block, "block long, n long, data binary"
        )
    )
    block_ids = sorted(
        row.block for row in blocks_df.filter("n = 0").select("block").collect()
    )
    if not block_ids:
        yield share(
            spark,
            _BenchmarkBlock(
                *(
                    pa.array([], dtype)
                    for dtype in (pa.string(), pa.list_(pa.string()), pa.int32())
                )
            ),
        )
    for block_id in block_ids:
        slices = (
            blocks_df.filter(F.col("block") == block_id).toArrow().sort_by("n")["data"]
        )
        yield share(spark, _PickledValue(b"".join(slices.to_pylist())))


@dataclass(frozen=True)
class _PickledValue:
    """Wrapper for already pickled ``data`` that is deserialised on the worker, never on the driver."""

    data: bytes

    def __reduce__(self):
        return pickle.loads, (self.data,)


class _BenchmarkBlock:
    """Suffix automaton for a block of items, with an inverted index from n-gram key (state, length) to items."""

    def __init__(self, item_ids: pa.Array, words: pa.Array, window_sizes: pa.Array):
        encoded = (
            pc.ascii_lower(words.flatten()).cast(pa.large_binary()).dictionary_encode()
        )
        symbols = encoded.indices.to_numpy()
        word_counts = pc.list_value_length(words).to_numpy().astype(np.int64)
        item_widths = window_sizes.to_numpy().astype(np.int64)
        item_starts = counts_to_offsets(word_counts)[:-1]
        self.vocabulary = encoded.dictionary
        self.item_ids = item_ids
        self.automaton = SuffixAutomaton.of(
            part.tolist() for part in np.split(symbols, item_starts[1:])
        )
        self.widths = distinct(item_widths)[::-1].tolist() or [1]
        self.widest = self.automaton.shortened(self.widths[0])

        last_indices, widths, keys = self._stretches(
            *self.automaton.longest_matches(symbols, item_starts, word_counts)
        )
        item_indices = counts_to_group_ids(word_counts)[last_indices]
        is_window = widths == item_widths[item_indices]
        self.windows = distinct(keys[is_window])
        window_ids, self.window_items = distinct_pairs(
            np.searchsorted(self.windows, keys[is_window]), item_indices[is_window]
        )
        self.window_bounds = np.searchsorted(
            window_ids, np.arange(len(self.windows) + 1)
        )

    def _stretches(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the last word index, width and key of each matched n-gram whose width is some item's window size."""
        links, ngrams = self.automaton.links, []
        states = self.widest[states]
        for width in self.widths:
            last_indices = pending = np.flatnonzero(lengths >= width)
            while len(
                pending := pending[
                    self.automaton.lengths[links[states[pending]]] >= width
                ]
            ):
                states[pending] = links[states[pending]]
            ngrams.append(
                [
                    last_indices,
                    np.full(len(last_indices), width),
                    states[last_indices].astype(np.int64) << 32 | width,
                ]
            )
        return np.concatenate(ngrams, axis=1)

    def scan(self, texts: pa.Array) -> dict:
        words = split_words(pc.ascii_lower(texts), byte_class(WORD_BYTE_PATTERN))
        symbols = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        # An out-of-vocabulary word resets the automaton, so only scan in-vocabulary runs long enough to match.
        starts, ends = _find_word_runs(symbols >= 0, words)
        is_candidate = ends - starts >= self.widths[-1]
        states, lengths = self.automaton.longest_matches(
            symbols, starts[is_candidate], (ends - starts)[is_candidate]
        )
        last_indices, widths, keys = self._stretches(states, lengths)
        window_ids, is_match = find(self.windows, keys)
        last_indices = last_indices[is_match]
        widths = widths[is_match]
        window_ids = window_ids[is_match]

        is_hit = np.zeros(len(symbols), bool)
        longest = np.zeros(len(texts), np.int64)
        is_hit[concat_ranges(last_indices - widths + 1, widths)] = True
        np.maximum.at(longest, words.owners[last_indices], lengths[last_indices])
        return {
            "n_words": words.counts,
            "longest_match": longest,
            "item_ids": self._items(words.owners[last_indices], window_ids, len(texts)),
            "spans": _build_spans(texts, words, *_find_word_runs(is_hit, words)),
        }

    def _items(
        self, text_indices: np.ndarray, window_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_indices, window_ids = distinct_pairs(text_indices, window_ids)
        starts = self.window_bounds[window_ids]
        ends = self.window_bounds[window_ids + 1]
        text_indices, item_indices = distinct_pairs(
            text_indices.repeat(ends - starts),
            self.window_items[concat_ranges(starts, ends - starts)],
        )
        return to_list_array(text_indices, self.item_ids.take(item_indices), n_texts)


def _find_word_runs(mask: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of words selected by ``mask`` within a single text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & (words.owners[1:] == words.owners[:-1])
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def _build_spans(
    texts: pa.Array, words: Words, run_starts: np.ndarray, run_ends: np.ndarray
) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    text_indices = words.owners[run_starts]
    text_start, start, end = byte_to_char_offsets(
        data,
        np.stack(
            [offsets[text_indices], words.starts[run_starts], words.ends[run_ends - 1]]
        ),
    )
    first_word = counts_to_offsets(words.counts)[text_indices]
    fields = np.array(
        [
            start - text_start,
            end - text_start,
            run_starts - first_word,
            run_ends - first_word,
        ],
        np.int32,
    )
    return to_list_array(
        text_indices,
        pa.StructArray.from_arrays(fields, ["start", "end", "start_word", "end_word"]),
        len(texts),
    )
