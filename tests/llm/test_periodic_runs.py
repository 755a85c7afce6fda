"""Test periodic run detection against a brute-force search over all periods and positions. Texts are synthetic."""

import random
from fractions import Fraction
from hashlib import sha256
from itertools import product

import pytest

from tests.llm.slow import reference_periodic_runs, collapse_repeats
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose
from zonepress.llm.jobs import repetition_report, summarise_runs
from zonepress.llm.periodic_runs import RunThresholds, find_periodic_runs


def collect_runs(table, texts, thresholds=RunThresholds()):
    rows = (
        find_periodic_runs(table(enumerate(texts)), thresholds)
        .orderBy("doc_id")
        .collect()
    )
    return [(list(map(tuple, row.runs)), row.collapsed) for row in rows]


def expected_runs(texts, *thresholds):
    return [
        (
            runs := reference_periodic_runs(text, *thresholds),
            collapse_repeats(text, runs),
        )
        for text in texts
    ]


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, rng.randrange(depth))
    ]
    return (pattern * 7)[: rng.randint(len(pattern), 6 * len(pattern))]


def test_matches_hand_computed_runs(table):
    texts = [
        "so no no no no no no way",
        "no no no no no",
        "x a b a b a b a b a y",
        "a a a a a a b " * 4,
    ]
    nested_runs = [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)]
    assert collect_runs(table, texts) == [
        ([(1, 6, 1)], "so no way"),
        ([], texts[1]),
        ([(1, 9, 2)], "x a b y"),
        (nested_runs, "a b"),
    ]


def test_matches_reference_exhaustively_for_two_word_vocabulary(table):
    texts = [" ".join(words) for words in product("ab", repeat=13)]
    assert collect_runs(table, texts) == expected_runs(texts)


@pytest.mark.parametrize("rule", [(6, 4), (0, 4), (20, 5)])
def test_finds_nested_and_overlapping_runs(table, rule):
    rng = random.Random(5)
    texts = [
        " ".join(make_nested_repeats(rng, 3) + make_nested_repeats(rng, 2))
        for _ in range(400)
    ]
    assert collect_runs(table, texts, RunThresholds(*rule)) == expected_runs(
        texts, *rule
    )


def test_finds_minimum_length_run_for_each_period_and_offset(table):
    cases = list(product(range(66), range(2, 35)))
    texts = [
        " ".join(map(str, [*range(-start, 0), *[*range(period)] * 4]))
        for start, period in cases
    ]
    assert [runs for runs, _ in collect_runs(table, texts)] == [
        [(start, 4 * period, period)] for start, period in cases
    ]


def test_handles_long_repetitive_texts(table):
    passage = generate_prose(30_000, seed=1)
    texts = ["la " * 500_000, f"{passage} " * 5, ("la " * 9_999 + "li ") * 10]
    nested_runs = sorted(
        [(0, 100_000, 10_000), *((n, 9_999, 1) for n in range(0, 100_000, 10_000))],
        key=lambda r: r[::2],
    )
    assert collect_runs(table, texts) == [
        ([(0, 500_000, 1)], "la"),
        ([(0, 150_000, 30_000)], passage),
        (nested_runs, "la li"),
    ]


def test_handles_document_boundaries_and_edge_case_texts(table):
    texts = [*["a a a"] * 5, *EDGE_CASE_TEXTS, "é\xa0😀\t" * 6]
    assert collect_runs(table, texts) == expected_runs(texts)


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(table):
    df = table(
        [(None, "a " * 6, "old", 7)] * 2,
        "doc_id long, text string, runs string, start int",
    )
    result_df = find_periodic_runs(df).select(
        "doc_id", "start", "runs.length", "n_words"
    )
    assert list(map(tuple, result_df.collect())) == [(None, 7, [6], 6)] * 2
    assert summarise_runs(df).first().start == 0
    assert summarise_runs(table([])).count() == 0


def test_rejects_min_repeats_below_four():
    with pytest.raises(ValueError, match="fewer than four"):
        RunThresholds(min_repeats=3)


def test_summary_reports_earliest_run_with_most_repeats(table):
    texts = ["a b " * 4 + "c d " * 6 + "e " * 6, None]
    first, second = summarise_runs(table(enumerate(texts))).orderBy("doc_id").collect()
    digests = (
        sha256(text).hexdigest() for text in (b"0,8,2\n8,12,2\n20,6,1\n", b"a b c d e")
    )
    assert tuple(first) == (0, 3, 8, 12, 2, 6000, *digests)
    assert tuple(second) == (
        1,
        0,
        None,
        None,
        None,
        None,
        *[sha256(b"").hexdigest()] * 2,
    )


def test_repetition_report_on_sample_data(spark, sample, sample_rows):
    report = {row.doc_id: row for row in repetition_report(spark, sample).collect()}
    for document in sample_rows("documents"):
        runs, row = (
            reference_periodic_runs(document["text"]),
            report[document["doc_id"]],
        )
        top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *top_run)
