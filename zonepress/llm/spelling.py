"""Group spelling variants under their most frequent form.

Two words are *neighbors* if their edit distance is one: a single code point insertion, deletion or substitution.
Neighbors are found by partitioning the vocabulary into buckets of bounded size and scanning each in sorted order
(:mod:`zonepress.llm.edit_scan`).

Neighbors share the prefix before the edit and the suffix after it. A bucket therefore holds the words of length
``size`` or ``size + 1`` with the same ``head`` (prefix) and ``tail`` (suffix), and covers edits in the ``stem`` between
them. The initial stems are the two halves of a word. Oversized buckets are split by halving their stems again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.llm.batches import limit_arrow_batch_size
from zonepress.llm.edit_scan import SortedWordLists
from zonepress.operators.joins import splittable_join, union_all
from zonepress.session import stage

MIN_LENGTH, MIN_COUNT = 5, 3
LETTERS = r"[A-Za-zÀ-ÿ]"
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BUCKET_KEY = ["size", "head", "tail"]
_FREQUENCY_ORDER = [("n", "descending"), ("word", "ascending")]
# Approximate size in bytes of each batch of buckets that is scanned together.
_BYTES_AT_ONCE = 2**21


def extract_words(
    documents: DataFrame, *keep: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return one ``word`` row per run of at least ``min_length`` Latin-1 letters in ``text``, lowercasing only A-Z.

    Null and empty texts yield no rows, and text is never truncated. Only the columns in ``keep`` pass through.
    """
    matches = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"{LETTERS}{{{min_length},}}"), 0
    )
    is_ascii = F.octet_length("word") == F.length("word")
    lowercased = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower())
    )
    return documents.select(*keep, F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each non-null ``word`` that meets ``min_length`` and ``min_count``, with its row count ``n``."""
    word_counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.expr("count(*) AS n"))
    )
    return word_counts.filter(F.col("n") >= min_count)


def group_spelling_variants(
    vocabulary: DataFrame, dominance: float = 2, list_letters: int = 2**16
) -> DataFrame:
    """Return each distinct ``word`` with its count ``n``, neighbor count ``n_near``, ``form``, ``form_n`` and ``root``.

    A word's form is its most frequent neighbor (ties broken by code point order), provided that neighbor is at least
    ``dominance`` times as frequent; otherwise ``form`` and ``form_n`` are null. The root is the last word in the chain
    of forms. Buckets are split while their total stem length exceeds ``list_letters``, which never affects the result.

    Rows with a null, a count below one or a word shorter than two code points are dropped. Counts of duplicate words
    are summed, there is no maximum word length, other columns are ignored, and empty input yields empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms could go round in a circle"
        )
    valid_words = vocabulary.selectExpr(
        "string(word) AS word", "bigint(n) AS n"
    ).filter("length(word) > 1 AND n > 0")
    vocabulary = stage(valid_words.groupBy("word").agg(F.expr("sum(n) AS n")))
    entries = (
        _assign_buckets(vocabulary, list_letters)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY, "stem")
    )
    neighbors = limit_arrow_batch_size(entries).mapInArrow(
        _find_neighbors, "word string, n_near long, best string, best_n long"
    )
    words = (
        vocabulary.unionByName(neighbors, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.expr("max(n) AS n"),
            F.expr("coalesce(sum(n_near), 0) AS n_near"),
            F.expr(
                "min(struct(-best_n AS minus_n, best AS word)) FILTER (WHERE best IS NOT NULL) AS best"
            ),
        )
        .withColumn(
            "best",
            F.when(-F.col("best.minus_n") >= F.col("n") * dominance, F.col("best")),
        )
        .selectExpr(
            "word", "best.word AS form", "n", "n_near", "-best.minus_n AS form_n"
        )
    )
    words = stage(words)
    with_roots = words.join(_resolve_roots(words), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _assign_buckets(vocabulary: DataFrame, list_letters: int) -> DataFrame:
    """Assign words to buckets. Buckets with single-letter stems cannot be split, but the alphabet bounds their size."""
    sizes_expr = "explode(array(length(word), length(word) - 1)) AS size"
    entries = vocabulary.selectExpr(
        sizes_expr, "'' AS head", "'' AS tail", "word AS stem", "n"
    ).filter("size > 1")
    finalized = []
    while True:
        entries = _split_buckets(entries)
        bucket_stats = entries.groupBy(*_BUCKET_KEY).agg(
            F.expr("count(*) AS n_words"), F.expr("sum(length(stem)) AS n_letters")
        )
        is_oversized = f"n_words > 1 AND n_letters > {list_letters:d} AND size - length(head || tail) > 1"
        oversized = stage(
            bucket_stats.filter(is_oversized).selectExpr(
                *_BUCKET_KEY, "true AS too_long"
            )
        )
        if oversized.isEmpty():
            return union_all([*finalized, entries])
        flagged = stage(splittable_join(entries, oversized, _BUCKET_KEY, "left"))
        finalized.append(flagged.filter("too_long IS NULL").drop("too_long"))
        entries = flagged.filter("too_long")


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Emit two rows per entry: one for edits in the first half of its stem, and one for edits in the second half."""
    stem_width = "size - length(head || tail)"
    halves_expr = """stack(2,
        head, right(stem, back) || tail, left(stem, length(stem) - back),
        head || left(stem, front), tail, substr(stem, front + 1)
    ) AS (head, tail, stem)"""
    with_widths = entries.selectExpr(
        "*",
        f"int(({stem_width}) div 2) AS front",
        f"int(({stem_width} + 1) div 2) AS back",
    )
    return with_widths.selectExpr("size", halves_expr, "n")


def _find_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbor count and most frequent neighbor of each entry that has neighbors in its bucket.

    Pairs are aggregated within the task, so they are never shuffled.
    """
    for entries in _rebatch_by_bucket(batches):
        words = pc.binary_join_element_wise(
            entries["head"], entries["stem"], entries["tail"], ""
        )
        by_frequency = pc.sort_indices(
            entries.append_column("word", words), _FREQUENCY_ORDER
        ).to_numpy()
        ranks = np.argsort(by_frequency)
        best = np.full(len(words), len(words))
        n_neighbors = np.zeros(len(words), np.int64)
        for pairs in _find_neighbor_pairs(entries):
            for src, dst in (pairs, pairs[::-1]):
                np.add.at(n_neighbors, src, 1)
                np.minimum.at(best, src, ranks[dst])
        matched = np.flatnonzero(n_neighbors)
        best = by_frequency[best[matched]]
        columns = [
            words.take(matched),
            n_neighbors[matched],
            words.take(best),
            entries["n"].take(best),
        ]
        yield pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


def _find_neighbor_pairs(
    entries: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each neighbor pair owned by these buckets once. A bucket owns pairs that first differ before its tail."""
    buckets = SortedWordLists(entries["stem"], _bucket_start_mask(entries))
    head_lengths, tail_lengths = (
        pc.utf8_length(entries[part]).to_numpy() for part in ("head", "tail")
    )
    is_shorter = (
        head_lengths + buckets.lengths + tail_lengths == entries["size"].to_numpy()
    )
    for queries, neighbors in buckets.one_edit_from(np.flatnonzero(is_shorter)):
        differs_in_stem = (tail_lengths[queries] == 0) | ~buckets.begins_with(
            neighbors, queries
        )
        is_owned = np.where(is_shorter[neighbors], queries < neighbors, differs_in_stem)
        yield queries[is_owned], neighbors[is_owned]


def _bucket_start_mask(entries: pa.RecordBatch) -> np.ndarray:
    key_changes = [
        pc.not_equal(entries[key][1:], entries[key][:-1]).to_numpy(zero_copy_only=False)
        for key in _BUCKET_KEY
    ]
    return np.append(True, np.any(key_changes, axis=0))


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that no bucket spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) >= _BYTES_AT_ONCE:
            entries = pa.concat_batches(buffered)
            if last_bucket_start := np.flatnonzero(_bucket_start_mask(entries))[-1]:
                yield entries[:last_bucket_start]
            buffered = [entries[last_bucket_start:]]
    if buffered:
        yield pa.concat_batches(buffered)


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops on each iteration.

    Counts grow geometrically along a chain of forms, so a few iterations are enough for any corpus.
    """
    links = words.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not links.filter("moved").isEmpty():
        next_hops = links.selectExpr(
            "word AS root", "root AS next", "moved AS next_moved"
        )
        jumped = splittable_join(links.filter("moved"), next_hops, ["root"], "left")
        jumped = jumped.selectExpr(
            "word", "coalesce(next, root) AS root", "next_moved IS TRUE AS moved"
        )
        links = stage(jumped.union(links.filter("NOT moved")))
    return links.drop("moved")
