"""Test near-duplicate grouping against an all-pairs comparison of shingle sets."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.slow import reference_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_words,
    generate_random_strings,
    generate_prose,
)
from tests.support.compare import assert_rows
from zonepress.llm import jobs, tiles
from zonepress.llm.arrays import to_byte_buffer
from zonepress.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    group_near_duplicates,
    compute_sketches,
)


def make_near_duplicates(n, n_words, max_edits, seed):
    """Yield copies of one text with a few words replaced, giving similarities both above and below the threshold."""
    rng = random.Random(seed)
    base_words = generate_words(n_words, seed)
    for _ in range(n):
        edited_indices = set(rng.sample(range(n_words), rng.randint(0, max_edits)))
        yield " ".join(
            f"{rng.random()}" if i in edited_indices else word
            for i, word in enumerate(base_words)
        )


@pytest.mark.parametrize(
    "minhash",
    [
        MinHash(shingle_words=2),
        MinHash(),
        MinHash(shingle_words=2, block_documents=8, bits=4),
    ],
    ids=["word pairs", "five words", "many tiles"],
)
def test_groups_match_reference_near_similarity_threshold(table, minhash):
    texts = [
        *make_near_duplicates(150, 70, 6, 1),
        *make_near_duplicates(60, 200, 12, 2),
        *generate_random_strings(80, ["a ", "A\t", "b "], 7),
        *EDGE_CASE_TEXTS * 2,
    ]
    documents = list(
        zip(random.Random(0).sample(range(-1000, 1000), len(texts)), texts)
    )
    result_df = group_near_duplicates(table(documents), minhash).drop("text_hash")
    assert_rows(result_df, reference_duplicate_groups(documents, minhash.shingle_words))


def test_grouping_is_threshold_inclusive_transitive_and_uses_full_text(table):
    words = [f"w{n}" for n in range(300)]
    long_text = generate_prose(300_000, seed=1)
    chain = [" ".join(words[start : start + 46]) for start in range(0, 100, 5)]
    below_threshold = " ".join(words[101:147])
    texts = [
        *chain,
        below_threshold,
        long_text,
        f"{long_text} end",
        f"{long_text} {generate_prose(100_000, seed=2)}",
    ]
    result_df = group_near_duplicates(table(enumerate(texts)), MinHash(shingle_words=2))
    assert_rows(
        result_df.select("doc_id", "component_id"),
        enumerate([0] * 20 + [20, 21, 21, 23]),
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_similarity_estimates_correct_for_hash_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits, permutations=1024)
    words = [f"w{n}" for n in range(2000)]
    texts = [" ".join(words[start : start + 900]) for start in (0, 100, 300, 900)]
    signature_bytes = to_byte_buffer(
        compute_sketches(pa.array(texts), minhash)["signature"]
    )[0]
    assert len(signature_bytes) == 4 * 1024 * bits // 8
    assert minhash.estimate(signature_bytes.view(np.uint64).reshape(4, -1))[
        0
    ] == pytest.approx([1, 0.8, 0.5, 0], abs=0.08)


def test_connects_large_group_with_bounded_tiles_and_linear_work(spark):
    rows_compared = spark.sparkContext.accumulator(0)

    def build_matcher(rows):
        def find_candidates(tile):
            size = tile.stop - tile.start
            assert size < 200
            rows_compared.add(size)
            return np.ones((size, size), bool)

        return find_candidates, lambda row, others: np.ones(len(others), bool)

    members_df = tiles.with_group_sizes(
        spark.range(20_000).selectExpr("7L AS group", "id AS node"), block_weight=100
    )
    assert_rows(
        tiles.connect_within_groups(members_df, build_matcher)
        .groupBy("parent")
        .agg(F.count("*")),
        [(0, 19_999)],
    )
    assert rows_compared.value < 2 * 20_000


def test_keeps_one_row_per_duplicate_group(table):
    text = generate_prose(200, seed=1)
    other_text = generate_prose(200, seed=2)
    rows = [
        (5, text, "a"),
        (3, f"{text} more", "b"),
        (3, f"{text} more", "b"),
        (None, other_text, "c"),
        (8, other_text, "d"),
    ]
    rows += [(9, None, "e"), (10, None, "f"), (11, "either", "g"), (11, "or", "g")]
    deduplicated_df = drop_near_duplicates(
        table(rows, "doc_id long, text string, kept string")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept"]
    assert_rows(
        deduplicated_df.drop("text"),
        [(3, "b"), (8, "d"), (9, "e"), (10, "f"), (11, "g")],
    )


def test_handles_empty_input(table):
    assert group_near_duplicates(table([])).collect() == []


def test_near_duplicate_report_on_sample_data(spark, sample, sample_rows):
    documents = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    assert_rows(
        jobs.near_duplicate_report(spark, sample),
        reference_duplicate_groups(documents, 2),
    )
