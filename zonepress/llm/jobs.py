"""Jobs that run each operator with its production settings on a directory of ``<table>.parquet`` inputs.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Reports replace long values with digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.llm.archiving import write_packages
from zonepress.llm.byte_pairs import Decoder, Encoder, decode_tokens, encode_texts
from zonepress.llm.decontamination import find_contamination
from zonepress.llm.language import identify_languages, fit_language_models
from zonepress.llm.near_duplicates import MinHash, group_near_duplicates
from zonepress.llm.packing import SequenceLimits, pack_examples
from zonepress.llm.periodic_runs import find_periodic_runs, most_repeated_run
from zonepress.llm.quality import assess_quality, fit_quality_model
from zonepress.llm.secrets import BASE_RULES, detect_secrets
from zonepress.llm.spelling import count_words, group_spelling_variants, extract_words
from zonepress.llm.token_counts import build_token_counter, count_tokens
from zonepress.llm.tokenizing import Tokenizer, tokenizer_path
from zonepress.llm.toxicity import fit_toxicity_model, score_toxicity
from zonepress.llm.web_archives import (
    list_members,
    read_index,
    read_records,
    resolve_revisits,
)
from zonepress.session import new_staging_path, ensure_parallelism, stage

CONTEXT_TOKENS = 4096
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's count of words in benchmark 10-gram matches, with a digest of the matched item ids."""
    matches = find_contamination(
        ensure_parallelism(_read_texts(spark, source)),
        read_table(spark, source, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def language_report(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of each document, holding out 20% of the labels to measure accuracy."""
    documents = read_table(spark, source, "documents")
    held_out = _is_held_out(0, 5)
    predictions = identify_languages(
        ensure_parallelism(_read_texts(spark, source)),
        fit_language_models(documents.filter(~held_out)),
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigrams have a Jaccard similarity of at least 80%."""
    return group_near_duplicates(
        ensure_parallelism(_read_texts(spark, source)), MinHash(shingle_words=2)
    ).drop("text_hash")


def toxicity_report(spark: SparkSession, source: str) -> DataFrame:
    """Score the toxicity of each document, holding out 25% of the labels to measure accuracy."""
    documents = _read_texts(spark, source)
    held_out = _is_held_out(2, 4)
    model = fit_toxicity_model(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = score_toxicity(ensure_parallelism(documents), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "worst_sentence",
    )


def secret_report(
    spark: SparkSession, source: str, ledger_path: str | None = None
) -> DataFrame:
    """Report the secret spans in each document. Given a previous run's ``ledger_path``, scan only new texts."""
    scanned = detect_secrets(
        _read_texts(spark, source), ledger_path or new_staging_path(spark, "ledger")
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def archive_report(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the packages back, and report the stored record for each page."""
    packages = write_packages(
        read_table(spark, source, "pages"),
        output_dir or new_staging_path(spark, "archives"),
    )
    records = read_records(read_index(list_members(packages))).selectExpr(
        "IF(error IS NULL, bigint(page_id), raise_error(error)) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(
        stage(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality rule metrics, its model score and whether it passes the filter."""
    documents = _read_texts(spark, source)
    assessed = assess_quality(
        ensure_parallelism(documents),
        fit_quality_model(documents, read_table(spark, source, "labels")),
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_score"
    )


def token_count_report(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds the context window."""
    documents = _read_texts(spark, source)
    counter = build_token_counter(
        documents, Tokenizer(tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    )
    return count_tokens(ensure_parallelism(documents), counter).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into context-length sequences and return each segment's position, token ids and their CRC-32."""
    tokenizer = Tokenizer(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    limits = SequenceLimits(
        tokens=CONTEXT_TOKENS, segments=CONTEXT_TOKENS, loss_tokens=CONTEXT_TOKENS
    )
    segments = pack_examples(
        documents, tokenizer, EOS_TOKEN_ID, limits, cut_to_fill=True
    )
    segments = segments.withColumn("ids_crc32", F.crc32("token_ids"))
    return segments.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing_report(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report how documents are packed into training sequences, omitting the token ids."""
    return pack_documents(_read_texts(spark, source), tokenizer_dir).drop("token_ids")


def spelling_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the corpus vocabulary, mapping each word to the more frequent spelling it is likely a variant of."""
    return group_spelling_variants(
        count_words(extract_words(ensure_parallelism(_read_texts(spark, source))))
    )


def encoding_report(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded text."""
    path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    encoded = encode_texts(
        ensure_parallelism(_read_texts(spark, source)), Encoder(path)
    )
    return decode_tokens(encoded, Decoder(path)).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of the runs and the collapsed text."""
    runs_expr = r"array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n'), '')"
    runs = find_periodic_runs(documents).select(
        "doc_id", "runs", "collapsed", most_repeated_run("runs").alias("top")
    )
    return runs.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "top.*",
        "1000 * top.length div top.period AS exponent_milli",
        f"sha2({runs_expr}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def repetition_report(spark: SparkSession, source: str) -> DataFrame:
    """Report which documents contain periodic repetition and how severe it is."""
    return summarise_runs(ensure_parallelism(_read_texts(spark, source)))
