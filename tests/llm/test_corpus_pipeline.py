"""Test the pipeline stages in sequence on a corpus with a synthetic case for each stage."""

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from tests.llm.slow import reference_duplicate_groups
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose
from tests.support.compare import assert_rows
from zonepress.llm.tokenizing import tokenizer_path
from zonepress.session import stage

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string, row string, findings string"


@pytest.fixture
def corpus(table, tmp_path):
    def write_corpus(texts, labels=(), items=()):
        documents = [
            (doc_id, text, None, text and len(text) or None, "a", "b", "c")
            for doc_id, text in texts
        ]
        table(documents, DOCUMENTS_SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        table(labels, "doc_id long, quality int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        table(items, "item_id long, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_applies_only_its_own_transformation(spark, corpus):
    clean = {n: generate_prose(120, n) for n in range(30)} | {
        30: generate_prose(100_000, 30)
    }
    benchmark_text = generate_prose(20, 99)
    low_quality = {n: " | ".join(generate_prose(120, n).split()) for n in range(40, 50)}
    short = dict(enumerate(EDGE_CASE_TEXTS, 60))
    dedup_cases = {80: clean[0], 81: f"{clean[1]} more", None: generate_prose(120, 82)}
    redaction_cases = {
        90: f"{generate_prose(120, 90)} {benchmark_text}",
        91: f"{generate_prose(120, 91)} password=madeup123",
    }
    texts = [
        *(clean | low_quality | short | dedup_cases | redaction_cases).items(),
        (2, clean[2]),
    ]
    sf_dir = corpus(
        texts,
        [*((n, 1) for n in range(20)), *((n, 0) for n in range(40, 46))],
        [(1, benchmark_text)],
    )

    after_quality = clean | dedup_cases | redaction_cases
    after_decontamination = (
        clean | redaction_cases | {90: f"{generate_prose(120, 90)} […]"}
    )
    after_redaction = after_decontamination | {
        91: f"{generate_prose(120, 91)} password=[REDACTED]"
    }
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    expected_by_stage = [
        after_quality,
        clean | redaction_cases,
        after_decontamination,
        after_redaction,
    ]
    for (name, stage_fn), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_dtypes = docs.dtypes
        docs = stage(stage_fn(spark, docs, sf_dir))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert set(rows) == {
            (doc_id, text, None, len(text), "a", "b", "c")
            for doc_id, text in expected.items()
        }
        assert len(rows) == len(expected) + (name == "quality")

    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    chunks = (
        corpus_pipeline.pack_sequences(spark, docs, sf_dir).orderBy("start").collect()
    )
    for doc_id, text in after_redaction.items():
        ids = np.frombuffer(
            b"".join(chunk.token_ids for chunk in chunks if chunk.doc_id == doc_id),
            "<u4",
        )
        assert ids.tolist() == [*tokenizer.encode(text).ids, 2]


def test_downstream_stages_handle_null_and_empty_texts(spark, corpus):
    texts = list(enumerate([None, None, "", "", " \n", generate_prose(60, 1)]))
    sf_dir = corpus(texts, items=[(1, generate_prose(20, 99)), (2, None), (3, "")])
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage_fn in corpus_pipeline.STAGES[1:-1]:
        assert_rows(stage_fn(spark, docs, sf_dir), docs.collect())
    lengths_df = (
        corpus_pipeline.pack_sequences(spark, docs, sf_dir)
        .filter("doc_id < 4")
        .select("doc_id", "length")
    )
    assert_rows(lengths_df, [(doc_id, 1) for doc_id in range(4)])


def test_deduplication_matches_all_pairs_reference_on_sample_data(
    spark, sample, sample_rows
):
    groups = reference_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in sample_rows("documents")], width=5
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(
        spark, spark.read.parquet(f"{sample}/documents.parquet"), sample
    )
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id, *_, is_kept in groups if is_kept],
    )


def test_handles_empty_input(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []
