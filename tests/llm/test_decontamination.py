"""Test benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import math
import os
import re
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_strings, generate_prose
from tests.support.compare import assert_rows
from zonepress.llm import jobs
from zonepress.llm.automaton import SuffixAutomaton
from zonepress.llm.decontamination import MatchLimits, decontaminate, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
TEN_WORDS = "one two three four five six seven eight nine ten"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_matches(documents, items, width=10, coverage=1.0):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        size = min(width, math.ceil(coverage * len(words)))
        for start in range(len(words) - size + 1) if words else ():
            ngram_index[tuple(words[start : start + size])].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in documents:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ngram_index:
                    matched_positions |= set(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abc", max_size=12), max_size=4),
    st.text("abcd", max_size=30),
    st.sampled_from([1, 3, 128]),
)
def test_automaton_finds_longest_match_at_every_position(passages, text, lane_length):
    automaton = SuffixAutomaton.of(passage.encode() for passage in passages)
    symbols = np.array(list(text.encode()), int)
    with patch("zonepress.llm.automaton.LANE_LENGTH", lane_length):
        _, lengths = automaton.longest_matches(
            symbols, np.array([0]), np.array([len(text)])
        )
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in passage for passage in passages)
        )
        for end in range(1, len(text) + 1)
    ]
    assert lengths.tolist() == expected


@pytest.mark.parametrize(
    "limits",
    [
        MatchLimits(),
        MatchLimits(6),
        MatchLimits(7, item_coverage=0.5),
        MatchLimits(6, block_words=70),
    ],
    ids=["as in production", "shorter windows", "half an item", "in blocks"],
)
def test_matches_reference_on_random_texts(table, limits):
    fragments = ["a ", "B, ", "é ", "b\n", "😀-"]
    items = [
        *enumerate(generate_random_strings(14, fragments, 16, seed=3), 5),
        (None, "one"),
        (5, "two"),
        (98, None),
        (99, "!?"),
    ]
    items.append((100, "a b " * 50))
    documents = list(
        enumerate(
            [*generate_random_strings(200, [*fragments, "x "], 60), *EDGE_CASE_TEXTS]
        )
    )
    result_df = find_contamination(
        table(documents), table(items, BENCHMARK_SCHEMA), limits
    )
    expected = reference_matches(documents, items, limits.words, limits.item_coverage)
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_builds_automata_on_executors_without_rewriting_corpus(spark, table, target):
    items = [(n, generate_prose(12 + n, n)) for n in range(12)]
    table([*items, *items, (99, None)]).write.parquet(target)
    documents_df = spark.read.parquet(target)
    driver_pid = os.getpid()
    build_automaton = SuffixAutomaton.of

    class ExecutorOnlyAutomaton:
        @staticmethod
        def of(parts):
            parts = list(parts)
            if os.getpid() == driver_pid or sum(map(len, parts)) > 100:
                raise RuntimeError("built outside a task, or too large")
            return build_automaton(parts)

    with patch("zonepress.llm.decontamination.SuffixAutomaton", ExecutorOnlyAutomaton):
        result_df = find_contamination(
            documents_df, table(items, BENCHMARK_SCHEMA), MatchLimits(block_words=100)
        )
    expected = [(n, 12 + n, [str(n)]) for n in range(12)] * 2 + [(99, 0, [])]
    assert_rows(result_df.select("doc_id", "longest_match", "item_ids"), expected)
    assert set(documents_df.inputFiles()) <= set(result_df.inputFiles())


def test_finds_long_match_at_end_of_very_long_text(table):
    item = generate_prose(700, seed=1)
    result_df = find_contamination(
        table([(1, f"{generate_prose(400_000, seed=2)} 0 {item}")]),
        table([(1, item)], BENCHMARK_SCHEMA),
    )
    assert_rows(
        result_df.select("n_words", "n_hit", "longest_match"), [(400_701, 700, 700)]
    )


def test_matches_long_repetitive_item_in_linear_time(table):
    benchmark_df = table([(1, f"{'la ' * 100_000}di da"), (2, "da")], BENCHMARK_SCHEMA)
    result_df = find_contamination(
        table([(1, f"{'la ' * 150_000}da di")]), benchmark_df
    )
    assert_rows(
        result_df.select("n_hit", "longest_match", "item_ids"),
        [(150_001, 100_000, ["1", "2"])],
    )


def test_removes_contaminated_passages_and_preserves_clean_rows(table):
    clean_text = "é😀 " * 12
    rows = [
        (1, f"{clean_text}({TEN_WORDS.upper()}) end", 7),
        (2, clean_text, 7),
        (2, clean_text, 7),
        (None, None, None),
        (4, f"So: {TEN_WORDS}", 7),
    ]
    cleaned_df = decontaminate(
        table(rows, "doc_id long, text string, n_hit long"),
        table([(1, TEN_WORDS)], BENCHMARK_SCHEMA),
    )
    assert_rows(cleaned_df, [(1, f"{clean_text}([…]) end", 7), *rows[1:4]])


def test_removing_passage_does_not_create_new_match(table):
    benchmark_df = table([(1, TEN_WORDS), (2, "inner item")], BENCHMARK_SCHEMA)
    cleaned_df = decontaminate(
        table([(1, TEN_WORDS.replace("five", "five inner item"))]), benchmark_df
    )
    assert_rows(find_contamination(cleaned_df, benchmark_df).select("n_hit"), [(0,)])


def test_handles_empty_input_and_column_name_collisions(table):
    assert (
        find_contamination(
            table([]), table([(1, TEN_WORDS)], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        table([(TEN_WORDS, "x", "y")], "text string, spans string, `a.b` string"),
        table([], BENCHMARK_SCHEMA),
    )
    assert_rows(result_df.select("n_hit", "spans", "`a.b`"), [(0, [], "y")])


def test_contamination_report_on_sample_data(spark, sample, sample_rows):
    documents = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    items = [(row["item_id"], row["text"]) for row in sample_rows("benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_matches(documents, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        jobs.contamination_report(spark, sample).drop("longest_match"), expected
    )
