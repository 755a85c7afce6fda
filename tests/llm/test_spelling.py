"""Tests for spelling variants against a brute-force reference that enumerates all edits. Inputs are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.slow import (
    count_frequent_words,
    extract_lowercase_words,
    reference_spelling_variants,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_strings
from tests.support.compare import assert_rows
from zonepress.llm import spelling
from zonepress.llm.edit_scan import SortedWordLists
from zonepress.llm.jobs import spelling_report
from zonepress.llm.spelling import count_words, group_spelling_variants, extract_words


@pytest.fixture
def vocabulary(table):
    return lambda rows: table(rows, "word string, n long")


def edit_distance(source: str, target: str) -> int:
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def assign_random_counts(words) -> dict[str, int]:
    rng = random.Random(3)
    return {
        word: 2 ** rng.randint(0, 12) for word in sorted(set(words)) if len(word) > 1
    }


def test_scan_matches_brute_force_edit_distance():
    buckets = [
        sorted(set(generate_random_strings(150, ["a", "b", "é", "😀"], 6, seed)) - {""})
        for seed in range(3)
    ]
    entries = [
        (bucket_id, word) for bucket_id, words in enumerate(buckets) for word in words
    ]
    bucket_ids, words = zip(*entries)
    matches = SortedWordLists(
        pa.array(words), np.diff(bucket_ids, prepend=-1) > 0
    ).one_edit_from(np.arange(len(words)))
    expected = [
        (i, j)
        for i, j in product(range(len(words)), repeat=2)
        if bucket_ids[i] == bucket_ids[j] and edit_distance(words[i], words[j]) == 1
    ]
    assert (
        sorted(
            pair for queries, neighbors in matches for pair in zip(queries, neighbors)
        )
        == expected
    )


def test_scan_prunes_nonmatching_prefixes_and_reuses_shared_prefixes(monkeypatch):
    words = ["".join(letters) for letters in product("abcdef", repeat=6)]
    word_lists = SortedWordLists(pa.array(words), np.arange(len(words)) == 0)
    calls = []
    next_row = word_lists._next_row
    monkeypatch.setattr(
        word_lists, "_next_row", lambda *args: calls.append(1) or next_row(*args)
    )
    assert (
        sum(
            len(neighbors)
            for _, neighbors in word_lists.one_edit_from(
                np.array([words.index("abcdef")])
            )
        )
        == 6 * 5
    )
    assert len(calls) < len(words) / 40


def test_variants_and_roots_match_hand_computed_example(vocabulary):
    counts = {
        "house": 40,
        "mouse": 40,
        "houses": 20,
        "horses": 10,
        "horsey": 6,
        "ouse": 1,
        "hosue": 3,
    }
    assert_rows(
        group_spelling_variants(vocabulary(counts.items())),
        [
            ("house", None, "house", 40, 3, None),
            ("mouse", None, "mouse", 40, 2, None),
            ("houses", "house", "house", 20, 2, 40),
            ("horses", "houses", "house", 10, 2, 20),
            ("horsey", None, "horsey", 6, 1, None),
            ("ouse", "house", "house", 1, 2, 40),
            ("hosue", None, "hosue", 3, 0, None),
        ],
    )


@pytest.mark.parametrize("list_letters", [2**16, 40, 0])
def test_dense_vocabulary_matches_reference_for_any_bucket_size(
    vocabulary, configure, monkeypatch, list_letters
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    monkeypatch.setattr(spelling, "_BYTES_AT_ONCE", 9_000)
    counts = assign_random_counts(
        generate_random_strings(3000, ["a", "b"], 12)
        + generate_random_strings(3000, ["a", "z", "ÿ", "\uffff", "😀"], 6)
    )
    variants_df = group_spelling_variants(
        vocabulary(counts.items()), list_letters=list_letters
    )
    assert_rows(variants_df, reference_spelling_variants(counts))


def test_words_with_long_common_prefix_are_split_into_small_buckets(vocabulary):
    counts = assign_random_counts(
        "x" * 9 + "".join(suffix) for suffix in product("abcdefgh", repeat=4)
    )
    bucket_sizes_df = (
        spelling._assign_buckets(vocabulary(counts.items()), 300)
        .groupBy("size", "head", "tail")
        .count()
    )
    assert bucket_sizes_df.agg({"count": "max"}).first()[0] <= 100
    assert_rows(
        group_spelling_variants(vocabulary(counts.items()), list_letters=300),
        reference_spelling_variants(counts),
    )


def test_long_variant_chain_resolves_to_root(vocabulary):
    variants_df = group_spelling_variants(
        vocabulary(("a" * n, 2**n) for n in range(2, 60))
    )
    assert_rows(variants_df.groupBy("root").count(), [("a" * 59, 58)])


def test_handles_very_long_words(table):
    word = "ab" * 50_000
    counts_df = count_words(
        extract_words(
            table([(1, f"{word} " * 6), (2, f"{word[:777]}{word[778:]} " * 3)])
        )
    )
    variants_df = group_spelling_variants(counts_df, list_letters=4096).selectExpr(
        "length(word)", "length(root)", "n_near"
    )
    assert_rows(variants_df, [(99_999, 100_000, 1), (100_000, 100_000, 1)])


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(table):
    df = table(
        [(None, text, "other", 1) for text in EDGE_CASE_TEXTS * 3],
        "doc_id long, text string, word string, n int",
    )
    expected = count_frequent_words(
        word for text in EDGE_CASE_TEXTS * 3 for word in extract_lowercase_words(text)
    )
    assert {"École", "école", "straße"} <= expected.keys()
    assert_rows(
        group_spelling_variants(count_words(extract_words(df))),
        reference_spelling_variants(expected),
    )


def test_handles_edge_case_vocabularies(vocabulary):
    rows = [
        ("ab", 1),
        ("ab", 1),
        ("abc", 1),
        ("a", 9),
        ("", 9),
        (None, 9),
        ("abd", None),
        ("abe", 0),
    ]
    assert_rows(
        group_spelling_variants(vocabulary(rows)),
        reference_spelling_variants({"ab": 2, "abc": 1}),
    )
    assert_rows(group_spelling_variants(vocabulary([])), [])
    with pytest.raises(ValueError, match="more frequent"):
        group_spelling_variants(vocabulary(rows), dominance=1)


def test_spelling_report_matches_reference_on_sample(spark, sample, sample_rows):
    counts = count_frequent_words(
        word
        for row in sample_rows("documents")
        for word in extract_lowercase_words(row["text"])
    )
    assert_rows(spelling_report(spark, sample), reference_spelling_variants(counts))
