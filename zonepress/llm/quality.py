"""Quality filtering: exact count-based rules first, then a calibrated logistic regression over hashed n-grams.

The features are the frequencies of word unigrams, word bigrams and within-word character 2- to 4-grams, normalized by
word count. Tasks fit the regression on shards of a bounded sample, and the weights are averaged (Mann et al., 2009).
Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from zonepress.llm.arrays import (
    counts_to_offsets,
    distinct_pairs,
    mix,
    number_pairs,
    concat_ranges,
    to_byte_buffer,
)
from zonepress.llm.batches import (
    add_text_columns,
    iter_chunk_slices,
    iter_text_chunks,
    share,
)
from zonepress.llm.training import Calibration, LabelledSample, sample_by_label
from zonepress.llm.words import (
    Words,
    byte_class,
    byte_to_char_offsets,
    to_code_points,
    hash_strings,
    split_words,
)

SYMBOL_BYTES = byte_class(rb"[#*$%&|<>]")
LINE_BYTES = byte_class(rb"[^\n]")
REPEAT_NGRAM_SIZE = 3
MAX_CHAR_NGRAM_SIZE = 4
MIN_SHARDS = 4
ROWS_PER_SHARD = 600
NEWTON_STEPS = 8
CONJUGATE_GRADIENT_STEPS = 10

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per hash bucket and a sigmoid calibration from margin to probability."""

    weights: np.ndarray
    calibration: Calibration

    def margins(self, words: Words) -> np.ndarray:
        vocab_ids, buckets = _vocabulary_buckets(words.vocabulary, len(self.weights))
        word_scores = np.bincount(
            vocab_ids, self.weights[buckets], len(words.vocabulary)
        )[words.ids].astype(float)
        bigram_starts, bigram_buckets = _bigram_buckets(words, len(self.weights))
        word_scores[bigram_starts] += self.weights[bigram_buckets]
        return words.per_text(word_scores) / np.maximum(words.counts, 1)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    max_rows_per_label: int = 2000,
    n_buckets: int = 2**17,
    l2_penalty: float = 1e-4,
) -> QualityModel:
    """Fit a classifier for ``labels.quality`` (1 is good) on at most ``max_rows_per_label`` full documents per label.

    Only documents that pass the count-based rules are used, since the model only affects the outcome for those.
    Probabilities are calibrated on out-of-fold margins: each row is scored by the shards that did not train on it. If
    either class has no examples, the model always predicts the smoothed positive rate, which is 0.5 without any labels.
    """
    sample = sample_by_label(documents, labels, "quality", max_rows_per_label)
    with_counts = add_text_columns(
        sample.rows,
        lambda texts: _compute_counts(texts, split_words(texts)),
        COUNTS_SCHEMA,
    )
    sample = sample.narrowed_to(with_counts.filter(~thresholds.base_failed()))
    if not all(sample.sizes):
        return QualityModel(np.zeros(n_buckets), Calibration.constant(sample.prior))

    def fit(rows: pa.Table) -> pa.Table:
        shard_weights = _fit_shard(rows.sort_by("doc_id"), n_buckets, l2_penalty)
        return pa.table(
            {"share": rows["share"][:1], "weights": [shard_weights.tobytes()]}
        )

    shards = _stratify_into_shards(sample)
    shard_fits = sorted(shards.applyInArrow(fit, "share int, weights binary").collect())
    weights = {row.share: np.frombuffer(row.weights) for row in shard_fits}
    margins, true_labels = _held_out_margins(
        shards, share(documents.sparkSession, weights)
    )
    return QualityModel(
        np.mean(list(weights.values()), axis=0),
        Calibration.fit(margins, true_labels, sample.prior),
    )


def assess_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics, the probability of good quality and the filter flags to every row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by a repeated trigram. ``base_failed`` flags texts that are too short or too repetitive; ``kept`` flags the
    remaining texts whose ``quality_score`` meets the threshold.

    A null or empty text has no words and fails. Texts are never truncated, duplicate rows are scored independently,
    empty input gives empty output, and other columns pass through unless an output column has the same name.
    """
    broadcast_model = share(documents.sparkSession, model)

    def compute_metrics(texts: pa.Array) -> dict:
        words = split_words(texts)
        return _compute_counts(texts, words) | {
            "quality_score": broadcast_model.value.calibration(
                broadcast_model.value.margins(words)
            )
        }

    scored = add_text_columns(
        documents, compute_metrics, f"{COUNTS_SCHEMA}, quality_score double"
    )
    base_failed = thresholds.base_failed()
    is_kept = ~base_failed & (F.col("quality_score") >= thresholds.min_score)
    return scored.withColumns({"base_failed": base_failed, "kept": is_kept})


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`assess_quality` flags as ``kept``, with their original columns and values."""
    wrapped = documents.select(F.struct("*").alias("row"), "text")
    return assess_quality(wrapped, model, thresholds).filter("kept").select("row.*")


def _stratify_into_shards(sample: LabelledSample) -> GroupedData:
    """Group rows into shards (column ``share``), round-robin per label. Even one row per label yields two shards."""
    n_shards = max(MIN_SHARDS, math.ceil(sum(sample.sizes) / ROWS_PER_SHARD))
    position = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
    ) + F.col("label")
    assignments = sample.rows.select("doc_id", (position % n_shards).alias("share"))
    return (
        sample.rows.join(F.broadcast(assignments), "doc_id")
        .repartition(2 * n_shards, "share")
        .groupBy("share")
    )


def _held_out_margins(
    shards: GroupedData, weights: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's margin under the mean weights of all other shards, along with its label."""

    def score(rows: pa.Table) -> pa.Table:
        held_out_id = rows["share"][0].as_py()
        other_weights = [
            shard_weights
            for shard_id, shard_weights in weights.value.items()
            if shard_id != held_out_id
        ]
        model = QualityModel(np.mean(other_weights, axis=0), Calibration(1, 0))
        margins = [
            model.margins(split_words(texts))
            for texts in iter_text_chunks(rows["text"].combine_chunks())
        ]
        return pa.table({"margin": np.concatenate(margins), "label": rows["label"]})

    scored = shards.applyInArrow(score, "margin double, label int").toArrow()
    return scored["margin"].to_numpy(), scored["label"].to_numpy()


def _compute_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    n_whitespace = np.diff(offsets) - words.per_text(words.ends - words.starts).astype(
        np.int64
    )
    return {
        "n_words": words.counts,
        "word_chars": np.diff(byte_to_char_offsets(data, offsets)) - n_whitespace,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(SYMBOL_BYTES.take(data)), offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    lines = split_words(texts, LINE_BYTES)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.owners[has_word]
    deduped_text_indices, _ = distinct_pairs(text_indices, lines.ids[has_word])
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_starts = words.windows(REPEAT_NGRAM_SIZE)
    text_ngram_ids = number_pairs(
        words.owners[ngram_starts], words.window_ids(ngram_starts, REPEAT_NGRAM_SIZE)
    )
    repeated_starts = ngram_starts[np.bincount(text_ngram_ids)[text_ngram_ids] > 1]
    covered = np.zeros(len(words.ids), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).astype(np.int64)


def _bigram_buckets(words: Words, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bigram_starts = words.windows(2)
    return bigram_starts, _hash_to_bucket(
        words.window_hashes(bigram_starts, 2), n_buckets
    )


def _vocabulary_buckets(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (vocabulary id, bucket) pairs for each word and for the character n-grams of the space-padded word."""
    code_points = to_code_points(
        b" ".join([b"", *vocabulary.to_numpy(zero_copy_only=False), b""]).decode(
            errors="replace"
        )
    )
    char_to_word = np.cumsum(code_points == ord(" ")) - 1
    vocab_ids = [np.arange(len(vocabulary))]
    hashes = [hash_strings(vocabulary)]
    ngram_hashes = mix(code_points)
    for shift in range(1, MAX_CHAR_NGRAM_SIZE):
        ngram_hashes = mix(ngram_hashes[:-1] ^ code_points[shift:])
        within_word = np.flatnonzero(
            char_to_word[: len(ngram_hashes)] == char_to_word[shift - 1 : -1]
        )
        vocab_ids.append(char_to_word[within_word])
        hashes.append(ngram_hashes[within_word])
    return np.concatenate(vocab_ids), _hash_to_bucket(np.concatenate(hashes), n_buckets)


def _term_frequencies(
    words: Words, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as (text index, bucket, count per word) arrays, sorted by text and bucket."""
    vocab_ids, buckets = _vocabulary_buckets(words.vocabulary, n_buckets)
    sizes = np.bincount(vocab_ids, minlength=len(words.vocabulary))
    word_keys = buckets[np.argsort(vocab_ids, kind="stable")][
        concat_ranges(counts_to_offsets(sizes)[words.ids], sizes[words.ids])
    ]
    bigram_starts, bigram_buckets = _bigram_buckets(words, n_buckets)
    word_keys += np.repeat(words.owners * n_buckets, sizes[words.ids])
    keys, counts = np.unique(
        np.append(word_keys, words.owners[bigram_starts] * n_buckets + bigram_buckets),
        return_counts=True,
    )
    text_indices, buckets = np.divmod(keys, n_buckets)
    return text_indices, buckets, counts / words.counts[text_indices]


def _fit_shard(rows: pa.Table, n_buckets: int, l2_penalty: float) -> np.ndarray:
    """Fit one shard's weights with Newton-CG. The intercept is fitted as an extra last bucket and is not returned."""
    labels, n = rows["label"].to_numpy(), len(rows)
    texts = rows["text"].combine_chunks()
    coo_chunks = [(np.arange(n), np.full(n, n_buckets), np.ones(n))]
    for chunk in iter_chunk_slices(texts):
        text_indices, buckets, values = _term_frequencies(
            split_words(texts[chunk]), n_buckets
        )
        coo_chunks.append((text_indices + chunk.start, buckets, values))
    text_indices, buckets, values = map(np.concatenate, zip(*coo_chunks, strict=True))

    def margins(weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values * weights[buckets])

    def mean_over_rows(factors: np.ndarray) -> np.ndarray:
        return np.bincount(buckets, values * factors[text_indices]) / n

    weights = np.zeros(n_buckets + 1)
    for _ in range(NEWTON_STEPS):
        probs = Calibration(1, 0)(margins(weights))
        direction = residual = mean_over_rows(labels - probs) - l2_penalty * weights
        for _ in range(CONJUGATE_GRADIENT_STEPS):
            if (residual_norm_sq := residual @ residual) < 1e-12:
                break
            hessian_product = (
                mean_over_rows(probs * (1 - probs) * margins(direction))
                + l2_penalty * direction
            )
            step = residual_norm_sq / (direction @ hessian_product)
            weights, residual = (
                weights + step * direction,
                residual - step * hessian_product,
            )
            direction = residual + direction * (residual @ residual) / residual_norm_sq
    return weights[:-1]
