"""Near-duplicate detection with b-bit MinHash (Li and König, 2010), verified against the full shingle sets.

1. A single pass computes each document's LSH band keys and a packed signature of the low bits of its MinHash values.
   Documents with identical words are deduplicated, with the smallest id as their representative.
2. Documents that share a band are candidate pairs. Similarity is estimated by popcount over their signatures, corrected
   for chance collisions, and only likely matches are clustered. No text is shuffled up to this point.
3. Within each cluster, likely matches are verified by exact Jaccard similarity. The connected components of the
   verified links are the duplicate groups.

There are no false positive links. The false negative probability is below ``2 * miss_rate`` per link, and far lower
above the threshold. Buckets and clusters of any size are processed in bounded tiles.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.llm.arrays import (
    counts_to_offsets,
    from_byte_buffer,
    distinct_pairs,
    to_list_array,
    mix,
    concat_ranges,
    to_byte_buffer,
)
from zonepress.llm.batches import add_text_columns
from zonepress.llm.tiles import connect_within_groups, with_group_sizes
from zonepress.llm.words import Words, split_words
from zonepress.operators.joins import splittable_join
from zonepress.session import stage

# Documents with more shingles than this are weighted proportionally when a cluster is split into blocks.
SHINGLES_PER_DOCUMENT = 2048
# Number of shingles permuted at a time, chosen to fit in the CPU cache.
SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class MinHash:
    """Settings that link documents whose ``shingle_words``-word shingles reach ``min_percent`` Jaccard similarity."""

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    block_documents: int = 256

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "a signature must be whole 64-bit words of 1, 2, 4 or 8 bits per permutation"
            )
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.permutations, self.block_documents) < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def band_rows(self) -> int:
        """The largest LSH band size that misses a pair at the threshold with probability at most ``miss_rate``."""
        similarity = self.min_percent / 100
        k = self.permutations
        return max(
            (
                n
                for n in range(1, k + 1)
                if (1 - similarity**n) ** (k // n) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def min_estimate(self) -> float:
        """The estimated similarity that a pair at the threshold reaches with probability at least ``1 - miss_rate``."""
        k = self.permutations
        p_match = 1 - (1 - self.min_percent / 100) * (1 - 2**-self.bits)
        cdf = accumulate(
            math.comb(k, n) * p_match**n * (1 - p_match) ** (k - n)
            for n in range(k + 1)
        )
        return self._corrected(sum(tail_prob <= self.miss_rate for tail_prob in cdf))

    def estimate(self, signatures: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity of packed signatures, given as rows of 64-bit words."""
        diff_bits = signatures[:, None] ^ signatures
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(1 << step)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.permutations
            - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=2, dtype=int)
        )

    def _corrected(self, n_equal):
        p_collision = 2**-self.bits
        return (n_equal / self.permutations - p_collision) / (1 - p_collision)


def group_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group near-duplicates, returning one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the group, and ``kept`` is true for the document with that id.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than the shingle size forms one
    shingle; a null or blank text has none and is never linked. Texts are never truncated.

    Rows with a null id are dropped. Rows that share an id are deduplicated deterministically by keeping the smallest
    ``text_hash``, which is also returned. Empty input gives empty output, and other columns are ignored.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS node", "string(text) AS text", "xxhash64(text) AS text_hash"
    )
    texts = texts.filter("node IS NOT NULL")
    schema = "n_shingles long, digest binary, signature binary, bands array<long>"
    sketches = stage(
        add_text_columns(
            texts, lambda batch: compute_sketches(batch, minhash), schema
        ).drop("text")
    )
    exact_groups = stage(_find_exact_duplicates(sketches))
    originals = exact_groups.filter("node = original AND n_shingles > 0").select(
        "node", "text_hash"
    )
    sketches = stage(
        sketches.drop("digest")
        .dropDuplicates(["node", "text_hash"])
        .join(originals, originals.columns)
    )

    links = _verify_candidate_links(
        _find_candidate_clusters(sketches, minhash), sketches, texts, minhash
    )
    grouped = splittable_join(
        exact_groups, links.withColumnRenamed("node", "original"), ["original"], "left"
    )
    return grouped.selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(parent, original) AS component_id",
        "node = coalesce(parent, original) AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, preserving its original columns and values."""
    kept_keys = stage(
        group_near_duplicates(documents, minhash)
        .filter("kept")
        .select("doc_id", "text_hash")
    )
    keyed_rows = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "struct(*) AS row"
    )
    return (
        keyed_rows.dropDuplicates(kept_keys.columns)
        .join(kept_keys, kept_keys.columns)
        .select("row.*")
    )


def compute_sketches(texts: pa.Array, minhash: MinHash) -> dict:
    """Compute each text's distinct shingle count, word digest, packed signature and LSH band keys."""
    words = split_words(pc.ascii_lower(texts))
    window_starts, window_ids, text_ids, shingle_ids = _build_shingle_sets(
        words, minhash.shingle_words
    )
    hashes = np.empty(len(window_starts), np.uint32)
    hashes[window_ids] = mix(words.window_hashes(window_starts, minhash.shingle_words))
    min_hashes = mix(
        _compute_signatures(
            text_ids, hashes[shingle_ids], len(texts), minhash.permutations
        )
    )

    values_per_uint64 = 64 // minhash.bits
    low_bits = (min_hashes & np.uint64(2**minhash.bits - 1)).reshape(
        -1, values_per_uint64
    )
    packed = np.bitwise_or.reduce(
        low_bits << np.arange(0, 64, minhash.bits, dtype=np.uint64), axis=1
    )
    n_bands = minhash.permutations // minhash.band_rows
    bands = np.arange(n_bands, dtype=np.uint64)
    for row in range(minhash.band_rows):
        bands = mix(bands) ^ min_hashes[:, row * n_bands : (row + 1) * n_bands]
    word_lists = to_list_array(
        words.owners, words.vocabulary.take(words.ids), len(texts)
    )
    data, offsets = to_byte_buffer(
        pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
    )
    row_idx = np.arange(len(texts) + 1)
    return {
        "n_shingles": np.bincount(text_ids, minlength=len(texts)),
        "digest": [
            hashlib.sha256(data[start:end]).digest() for start, end in pairwise(offsets)
        ],
        "signature": from_byte_buffer(
            packed.view(np.uint8), row_idx * minhash.permutations * minhash.bits // 8
        ),
        "bands": pa.ListArray.from_arrays(
            (row_idx * n_bands).astype(np.int32), bands.view(np.int64).ravel()
        ),
    }


def _build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Return each shingle's start index and collision-free id, followed by the distinct (text, shingle id) pairs."""
    window_starts = words.windows(width, keep_short=True)
    window_ids = words.window_ids(window_starts, width)
    return (
        window_starts,
        window_ids,
        *distinct_pairs(words.owners[window_starts], window_ids),
    )


def _compute_signatures(
    text_ids: np.ndarray, hashes: np.ndarray, n_texts: int, permutations: int
) -> np.ndarray:
    """Compute each text's minimum hash under each permutation, which is a multiplication by an odd 32-bit integer."""
    multipliers = mix(np.arange(permutations)).astype(np.uint32) | np.uint32(1)
    min_hashes = np.full((n_texts, permutations), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        batch = slice(start, start + SHINGLES_PER_BATCH)
        offsets = np.flatnonzero(np.diff(text_ids[batch], prepend=-1))
        batch_text_ids, values, permuted = (
            text_ids[batch][offsets],
            hashes[batch],
            np.empty_like(hashes[batch]),
        )
        batch_mins = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), offsets)
            for factor in multipliers
        ]
        min_hashes[batch_text_ids] = np.minimum(
            min_hashes[batch_text_ids], np.transpose(batch_mins)
        )
    return min_hashes


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one row per node, with ``original`` set to the smallest node id that has identical words."""
    nodes = sketches.groupBy("node").agg(
        F.expr("min(struct(text_hash, n_shingles, digest)) AS chosen")
    )
    nodes = nodes.select("node", "chosen.*")
    min_nodes = nodes.groupBy("digest").agg(F.min("node").alias("smallest"))
    return splittable_join(nodes, min_nodes, ["digest"]).selectExpr(
        "node",
        "text_hash",
        "n_shingles",
        "IF(n_shingles > 0, smallest, node) AS original",
    )


def _make_candidate_filter(batch: pa.RecordBatch, minhash: MinHash):
    signatures = (
        to_byte_buffer(batch["signature"])[0].view(np.uint64).reshape(len(batch), -1)
    )
    min_estimate = minhash.min_estimate
    return lambda tile: minhash.estimate(signatures[tile]) >= min_estimate


def _find_candidate_clusters(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign a ``group`` to each ``node`` that shares an LSH bucket with a node whose signature is similar enough."""
    buckets = with_group_sizes(
        sketches.selectExpr("explode(bands) AS group", "node"), minhash.block_documents
    )
    members = stage(buckets.join(sketches.select("node", "signature"), "node"))
    forest = connect_within_groups(
        members,
        lambda batch: (
            _make_candidate_filter(batch, minhash),
            lambda row, others: np.ones(len(others), bool),
        ),
    )
    roots = forest.selectExpr("parent AS node", "parent").distinct()
    return forest.union(roots).withColumnRenamed("parent", "group")


def _verify_candidate_links(
    clusters: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def make_predicates(batch: pa.RecordBatch):
        *_, text_ids, shingle_ids = _build_shingle_sets(
            split_words(pc.ascii_lower(batch["text"])), minhash.shingle_words
        )
        sizes = np.bincount(text_ids, minlength=len(batch))
        offsets = counts_to_offsets(sizes)
        in_row = np.zeros(shingle_ids.max() + 1, np.int8)

        def meets_jaccard_threshold(row: int, others: np.ndarray) -> np.ndarray:
            left = shingle_ids[offsets[row] : offsets[row + 1]]
            right = shingle_ids[concat_ranges(offsets[others], sizes[others])]
            in_row[left] = 1
            intersection = np.add.reduceat(
                in_row[right], counts_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            in_row[left] = 0
            return 100 * intersection >= minhash.min_percent * (
                sizes[row] + sizes[others] - intersection
            )

        return _make_candidate_filter(batch, minhash), meets_jaccard_threshold

    members = with_group_sizes(
        stage(clusters.join(sketches.drop("bands"), "node")),
        minhash.block_documents * SHINGLES_PER_DOCUMENT,
        weight=f"greatest(n_shingles, {SHINGLES_PER_DOCUMENT})",
    )
    join_keys = ["node", "text_hash"]
    return connect_within_groups(
        stage(
            splittable_join(texts, stage(members), join_keys).dropDuplicates(join_keys)
        ),
        make_predicates,
    )
