"""Test fragment-based BPE encoding and decoding against the tokenizers library on full texts. Texts are synthetic."""

import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_strings, generate_prose
from tests.support.compare import assert_rows
from zonepress.llm.byte_pairs import Decoder, Encoder, decode_tokens, encode_texts
from zonepress.llm.jobs import encoding_report
from zonepress.llm.tokenizing import TOKEN_DTYPE, tokenizer_path

WORD_ENDS = "word_bpe_49k.json"
PLAIN_BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *[
        "a",
        "th",
        "ING",
        "q",
        "x",
        "'s",
        "'",
        "ll",
        "1",
        "²",
        ".",
        ",",
        "!",
        "-",
        "</w>",
        "<",
        "|",
    ],
    *[" ", " ", "\n", "\t", "\r", "\xa0", "\x85", "\x1c", "\u2003", "\u200b", "\x00"],
    *[
        "é",
        "e\u0301",
        "\u0338",
        "İ",
        "Σ",
        "ß",
        "日",
        "😀",
        "\u1100",
        "\u1161",
        "Ȁ",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


@pytest.fixture(scope="module", params=[WORD_ENDS, PLAIN_BYTES])
def path(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(path)


def packed(ids) -> bytes:
    return np.array(ids, TOKEN_DTYPE).tobytes()


def reference_round_trip(tokenizer, text: str | None) -> tuple[int, bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return len(ids), packed(ids), tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_encoding_matches_library_with_cold_and_warm_cache(library, encoder):
    rng = random.Random(1)
    random_unicode = [
        "".join(map(chr, rng.choices(range(0x3400), k=12))) for _ in range(2000)
    ]
    texts = generate_random_strings(8000, EDGE_CASE_FRAGMENTS, 14) + random_unicode
    expected = [reference_round_trip(library, text)[1] for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_splits_words_exactly_where_no_token_contains_the_byte_pair(library, encoder):
    word = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=400))
    vocab = library.get_vocab()
    token_bodies = "\n".join(
        token.removesuffix("</w>")[:-1] if token.endswith("</w>") else token
        for token in vocab
    )
    split_points = [
        i for i in range(1, len(word) - 1) if word[i - 1 : i + 1] not in token_bodies
    ]
    fragments, _ = encoder.fragments(pa.array([word]))
    ends = np.cumsum(
        [len(fragment) // TOKEN_DTYPE.itemsize for fragment in fragments.to_pylist()]
    )
    assert split_points and ends[ends < len(word) - 1].tolist() == split_points


def test_decoding_arbitrary_ids_matches_library(path, library):
    rng = random.Random(3)
    sequences = [
        rng.choices([*range(300), *range(49_300, 50_300)], k=n % 9) for n in range(2000)
    ] + [[2**32 - 1]]
    decoded = Decoder(path).decode(pa.array(map(packed, sequences)))
    assert decoded.to_pylist() == library.decode_batch(
        sequences, skip_special_tokens=False
    )
    with pytest.raises(ValueError, match="4 bytes"):
        Decoder(path).decode(pa.array([b"abc", b"d"]))


def test_handles_edge_case_long_and_duplicate_rows(table, path, library):
    long_texts = [
        generate_prose(150_000, seed=1),
        "a" * 300_000,
        "thestation" * 30_000,
        "!" * 99_999,
        "日本語" * 20_000,
    ]
    rows = [
        (n % 3 or None, text, "old", 1.5)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2 + long_texts)
    ]
    documents_df = table(
        rows, "doc_id long, text string, token_ids string, decoded double"
    )
    result_df = decode_tokens(encode_texts(documents_df, Encoder(path)), Decoder(path))
    expected = [
        (doc_id, *reference_round_trip(library, text)) for doc_id, text, *_ in rows
    ]
    assert_rows(
        result_df.select("doc_id", "n_tokens", "token_ids", "decoded"), expected
    )


def test_byte_level_round_trip_is_lossless():
    path = tokenizer_path(PLAIN_BYTES)
    texts = pa.array(generate_random_strings(2000, EDGE_CASE_FRAGMENTS, 20))
    assert Decoder(path).decode(Encoder(path).encode(texts)) == texts


def test_handles_empty_input_null_text_and_null_token_ids(table, path):
    encoder, decoder = Encoder(path), Decoder(path)
    assert_rows(decode_tokens(encode_texts(table([]), encoder), decoder), [])
    assert_rows(
        decode_tokens(encode_texts(table([(1, None)]), encoder), decoder),
        [(1, None, b"", 0, "")],
    )
    assert_rows(
        decode_tokens(table([(None,)], "token_ids binary"), decoder), [(None, "")]
    )


@pytest.mark.parametrize(
    ("part", "change", "message"),
    [
        ("model", {"dropout": 0.1}, "no plain byte-level"),
        ("pre_tokenizer", {"add_prefix_space": True}, "word by word"),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change, message):
    config = json.loads(Path(tokenizer_path(PLAIN_BYTES)).read_text())
    config[part] |= change
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match=message):
        Encoder(str(tmp_path / "changed.json"))


def test_encoding_report_on_sample_data(spark, sample, sample_rows):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(WORD_ENDS))
    expected = []
    for row in sample_rows("documents"):
        n_tokens, ids, decoded = reference_round_trip(tokenizer, row["text"])
        expected.append(
            (
                row["doc_id"],
                n_tokens,
                sha256(ids).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert_rows(encoding_report(spark, sample), expected)
