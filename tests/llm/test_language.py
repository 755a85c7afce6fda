"""Test cross-parsing language identification against a substring-search reference and on held-out texts."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import generate_words, generate_random_strings, generate_prose
from tests.support.compare import assert_rows
from zonepress.llm import jobs
from zonepress.llm.language import (
    cross_parse,
    identify_languages,
    fit_language_models,
    normalise,
)

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages. The first two share an alphabet and differ only in vocabulary.
VOCABULARIES = {
    "aa": generate_words(200, 1),
    "bb": generate_words(200, 2),
    "cc": generate_words(200, 3, "абвгдежз"),
}


@pytest.fixture(scope="module")
def languages(table):
    doc_counts = {"aa": 300, "bb": 6, "cc": 20}
    rows = [
        (lang, generate_prose(100, seed, VOCABULARIES[lang]))
        for lang, n in doc_counts.items()
        for seed in range(n)
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("dd", "123"), *rows[:5]]
    return fit_language_models(
        table(rows, LABELLED_SCHEMA), max_documents=50, max_bytes=20_000
    )


def reference_phrase_count(text, passages):
    n_phrases = 0
    while text:
        match_length = 1
        while match_length < len(text) and any(
            text[: match_length + 1] in passage for passage in passages
        ):
            match_length += 1
        text, n_phrases = text[match_length:], n_phrases + 1
    return n_phrases


def test_cross_parse_uses_longest_matches(table):
    training_texts = [
        "a" + text for text in generate_random_strings(9, list("abé "), 60)
    ]
    texts = generate_random_strings(60, list("abéx "), 700, seed=1)
    (model,) = fit_language_models(
        table([("xx", text) for text in training_texts], LABELLED_SCHEMA)
    )
    normalised = normalise(pa.array(texts))
    passages = normalise(pa.array(training_texts)).to_pylist()
    expected = [
        reference_phrase_count(text, passages) for text in normalised.to_pylist()
    ]
    assert cross_parse(normalised, [model])[0] / math.log2(
        max(model.n_bytes, 256)
    ) == pytest.approx(expected)


def test_cross_parse_handles_phrases_misaligned_with_block_boundaries(table):
    (model,) = fit_language_models(
        table([("xx", "語" * 199), ("xx", "aaaaaaa")], LABELLED_SCHEMA)
    )
    texts = normalise(pa.array(["語" * 5000, "a" * 7001, "a" * 256]))
    assert cross_parse(texts, [model])[0] / math.log2(model.n_bytes) == pytest.approx(
        [26, 1001, 37]
    )


def test_predictions_match_substring_search_reference(table):
    training_texts = {
        lang: [generate_prose(15, seed, words) for seed in range(8)]
        for lang, words in VOCABULARIES.items()
    }
    texts = [
        generate_prose(90, seed, VOCABULARIES["aa"] + VOCABULARIES["bb"])
        for seed in range(100, 140)
    ]

    def compute_bit_cost(text, lang):
        text, *passages = normalise(pa.array([text, *training_texts[lang]])).to_pylist()
        return reference_phrase_count(text, passages) * math.log2(
            sum(map(len, passages))
        )

    models = fit_language_models(
        table(
            [(lang, text) for lang in training_texts for text in training_texts[lang]],
            LABELLED_SCHEMA,
        )
    )
    result_df = identify_languages(table(enumerate(texts)), models).select(
        "doc_id", "lang_pred"
    )
    assert_rows(
        result_df,
        [
            (n, min(training_texts, key=partial(compute_bit_cost, text)))
            for n, text in enumerate(texts)
        ],
    )


def test_duplicate_training_rows_do_not_change_models(table):
    rows = [
        (lang, generate_prose(5, seed, words))
        for lang, words in VOCABULARIES.items()
        for seed in range(20)
    ]
    baseline_models, duplicate_row_models = (
        fit_language_models(table(rows * n, LABELLED_SCHEMA), max_documents=10)
        for n in (1, 2000)
    )
    assert [model.name for model in duplicate_row_models] == ["aa", "bb", "cc"]
    assert all(
        np.array_equal(a.cells, b.cells)
        for a, b in zip(baseline_models, duplicate_row_models)
    )


def test_normalise_lowercases_and_collapses_non_letters():
    result = normalise(pa.array(["", " Ein, 12 ÄPFEL!", "...", "x"])).to_pylist()
    assert result == [b"", "ein äpfel ".encode(), b"", b"x"]


def test_training_respects_size_limit_and_skips_invalid_rows(languages):
    assert [model.name for model in languages] == ["aa", "bb", "cc"]
    assert max(model.n_bytes for model in languages) == 20_000


def test_classifies_unseen_texts_including_low_resource_languages(table, languages):
    rows = [
        (lang, generate_prose(12, -seed - 999, words).upper())
        for lang, words in VOCABULARIES.items()
        for seed in range(30)
    ]
    assert (
        identify_languages(table(rows, LABELLED_SCHEMA), languages)
        .filter("lang != lang_pred OR score < 0.5")
        .isEmpty()
    )


def test_long_text_is_not_truncated(table, languages):
    text = f"{generate_prose(100_000, 1, VOCABULARIES['aa'])} {generate_prose(300_000, 2, VOCABULARIES['bb'])}"
    assert_rows(
        identify_languages(table([(1, text)]), languages).select("lang_pred"), [("bb",)]
    )


def test_handles_texts_without_letters_and_column_name_collisions(table, languages):
    texts = [None, None, "", "12 + 3 …", "😀"]
    result_df = identify_languages(
        table([(text, "clash") for text in texts], "text string, score string"),
        languages,
    )
    assert_rows(
        result_df.select("text", "lang_pred", "score"),
        [(text, "und", 0.0) for text in texts],
    )


def test_tolerates_invalid_utf8(spark, languages):
    # The trailing bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT 'где же ваза' || string(X'FFC3') AS text")
    assert_rows(
        identify_languages(malformed_df, languages).select("lang_pred"), [("cc",)]
    )


def test_handles_ties_and_empty_input(table, languages):
    tied_models = fit_language_models(
        table([("b", "same text"), ("a", "same text")], LABELLED_SCHEMA)
    )
    assert_rows(
        identify_languages(table([(1, "text")]), tied_models), [(1, "text", "a", 0.5)]
    )
    no_models = fit_language_models(table([], LABELLED_SCHEMA))
    assert_rows(
        identify_languages(table([(1, "text")]), no_models), [(1, "text", "und", 0.0)]
    )
    assert identify_languages(table([]), languages).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample, sample_rows):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in sample_rows("documents")
        if row["lang"] and row["text"]
    }
    held_out = [
        row
        for row in jobs.language_report(spark, sample).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
