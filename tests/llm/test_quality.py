"""Test quality metrics against a pure-Python reference, and the quality model on held-out rows."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_words,
    generate_random_strings,
    generate_prose,
)
from tests.support.compare import assert_rows
from zonepress.llm import jobs
from zonepress.llm.quality import assess_quality, drop_low_quality, fit_quality_model
from zonepress.llm.training import Calibration, sample_by_label

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_corrupted_text(seed):
    """Return synthetic text that is deliberately corrupted with symbol noise."""
    words = generate_prose(80, seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)][seed % 3]


@pytest.fixture(scope="module")
def untrained(table):
    return fit_quality_model(table([]), table([], LABELS_SCHEMA))


def test_counts_match_reference_on_edge_case_and_long_texts(table, untrained):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(
            300, ["a ", "é#", "b\n", "\n", " ", "<c>\r\n", "\x0b"], 120
        ),
        generate_prose(400_000, seed=1),
    ]
    documents = [*enumerate(texts), (None, "a b c"), (None, "a b c")]
    assert_rows(
        assess_quality(table(documents), untrained).select(COUNT_COLUMNS),
        [reference_counts(*row) for row in documents],
    )


def test_heuristic_rules_at_threshold_boundaries(table, untrained):
    words = [f"w{n}" for n in range(100)]
    texts = [words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:26]]
    result_df = assess_quality(
        table((n, " ".join(text)) for n, text in enumerate(texts)), untrained
    )
    assert_rows(
        result_df.select("doc_id", "kept"), enumerate([False, True, True, False])
    )


def test_drops_corrupted_text_and_keeps_prose_in_held_out_rows(table):
    documents = [
        (n, make_corrupted_text(n) if n % 4 == 0 else generate_prose(80, n), "mine")
        for n in range(800)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(600)]
    df = table(documents, "doc_id long, text string, kept string")
    model = fit_quality_model(df, table(labels, LABELS_SCHEMA), max_rows_per_label=120)
    assert_rows(
        drop_low_quality(df.filter("doc_id >= 600"), model),
        [row for row in documents[600:] if row[0] % 4],
    )


def test_few_uninformative_labels_yield_low_confidence_scores(table):
    df = table(
        (n, " ".join(generate_words(60, n, "abcdefghijklmnopqrstuvwxyz")))
        for n in range(160)
    )
    model = fit_quality_model(
        df, table([(n, n % 2) for n in range(160)], LABELS_SCHEMA)
    )
    scores = dict(assess_quality(df, model).select("doc_id", "quality_score").collect())
    assert np.mean([scores[n] if n % 2 else 1 - scores[n] for n in scores]) < 0.8


def test_sampling_caps_class_size_and_ignores_invalid_labels(table):
    labels = [
        *((n, 1) for n in range(20)),
        (20, 0),
        (20, 0),
        (21, 0),
        (21, 1),
        (22, None),
        (None, 0),
        (99, 0),
    ]
    documents = [*((n, "text") for n in range(23)), (20, None)]
    sample = sample_by_label(
        table(documents), table(labels, LABELS_SCHEMA), "quality", per_class=5
    )
    assert (sample.sizes, sample.population, sample.rows.count()) == (
        (1, 5),
        (1, 20),
        6,
    )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < Calibration(2.0, -1.0)(margins)).astype(int)
    downsample_mask = (labels == 1) | (rng.random(20_000) < 0.3)
    fitted = Calibration.fit(
        margins[downsample_mask], labels[downsample_mask], prior=labels.mean()
    )
    assert (fitted.slope, fitted.offset) == pytest.approx((2.0, -1.0), abs=0.1)


def test_handles_empty_input(table, untrained):
    assert assess_quality(table([]), untrained).collect() == []


def test_quality_report_on_sample_data(spark, sample, sample_rows):
    report = {row.doc_id: row for row in jobs.quality_report(spark, sample).collect()}
    expected = [
        reference_counts(row["doc_id"], row["text"]) for row in sample_rows("documents")
    ]
    assert sorted(
        tuple(row[name] for name in COUNT_COLUMNS) for row in report.values()
    ) == sorted(expected)
    labelled = [row for row in sample_rows("labels") if row["quality"] is not None]
    passed_heuristics = [
        row for row in labelled if not report[row["doc_id"]].base_failed
    ]
    assert (
        np.mean(
            [report[row["doc_id"]].kept == row["quality"] for row in passed_heuristics]
        )
        > 0.98
    )
