"""Fragment-based encoding and decoding with a byte-level BPE vocabulary.

Every merge produces a vocabulary token, so two bytes that are not adjacent in any token can never be merged, and the
text on either side of them is tokenised independently. Texts are split at all such *forced boundaries*, each fragment
is merged separately, and the resulting ids are concatenated.

A *symbol* is a byte value (plus 256 at the end of a pre-token) or a special token (512 and above). Encoding uses the
tokenizers library only for the normaliser and pre-tokeniser defined in the tokenizer file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.llm.arrays import counts_to_offsets, from_byte_buffer, to_byte_buffer
from zonepress.llm.batches import (
    add_text_columns,
    iter_text_chunks,
    limit_arrow_batch_size,
    share,
)
from zonepress.llm.lookup import WorkerCache
from zonepress.llm.tokenizing import (
    SPLIT_CHAR_SETS,
    PROBE_TEXT,
    TOKEN_DTYPE,
    n_tokens,
    split_pre_tokens,
)
from zonepress.llm.words import to_code_points

_AT_END, _SPECIAL = 256, 512

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): byte for n, byte in enumerate(_UNPRINTABLE_BYTES)
}


class Encoder:
    """BPE encoder that produces the same ids as the tokenizers library for a ``.json`` file, without adding BOS or EOS.

    It is self-contained, so executors do not need the tokenizer file. Unsupported tokenizers raise ``ValueError``.
    """

    def __init__(self, path: str):
        tokenizer, config = _load_tokenizer(path)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._signs = {
            content: chr(_SPECIAL + n) for n, content in enumerate(special_tokens)
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._symbol_of = np.arange(_SPECIAL + len(special_tokens))
        self._symbol_of[list(map(ord, _CHAR_TO_BYTE))] = list(_CHAR_TO_BYTE.values())
        byte_tokens = [
            char + end
            for end in ("", suffix)
            for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        if not vocab.keys() >= set(byte_tokens):
            raise ValueError(f"{path} lacks a token for some byte")
        self._id_of = np.array(
            [*map(vocab.get, byte_tokens), *special_tokens.values()], TOKEN_DTYPE
        )
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(config["model"]["merges"])
        }
        self._products = [
            vocab[left + right] for left, right in config["model"]["merges"]
        ]
        self._joinable = _build_adjacency_matrix(
            vocab.keys() - special_tokens.keys(), suffix
        )
        self._cache = WorkerCache()

        probe = " ".join(
            [
                PROBE_TEXT,
                *(
                    f"a{content} {content.upper()} {content}b"
                    for content in special_tokens
                ),
            ]
        )
        expected = np.array(
            tokenizer.encode(probe, add_special_tokens=False).ids, TOKEN_DTYPE
        ).tobytes()
        if self._in_pieces(pa.array([probe]), self._encode_anew)[0].as_py() != expected:
            raise ValueError(
                f"{path} prepares a text differently when it comes word by word"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a byte string of ``TOKEN_DTYPE`` ids, caching the result for each word."""
        return self._in_pieces(
            texts, lambda words: self._cache.get(words, self._encode_anew)
        )

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at forced boundaries and return each fragment's unmerged ids and each text's fragment offsets."""
        pre_tokens = [
            list(self._pre_tokens(text))
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        offsets = counts_to_offsets(
            [len(pre_token) for pre_token in chain.from_iterable(pre_tokens)]
        )
        symbols = self._symbol_of[
            to_code_points("".join(chain.from_iterable(pre_tokens)))
        ]
        last_indices = offsets[1:] - 1
        symbols[last_indices[symbols[last_indices] < _SPECIAL]] += _AT_END
        symbol_classes = symbols.clip(max=_SPECIAL)
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[symbol_classes[:-1], symbol_classes[1:]]
        boundaries = np.flatnonzero(is_boundary)
        fragments = from_byte_buffer(
            self._id_of[symbols].view(np.uint8), boundaries * TOKEN_DTYPE.itemsize
        )
        return fragments, np.searchsorted(
            boundaries, offsets[counts_to_offsets(list(map(len, pre_tokens)))]
        )

    def _in_pieces(self, texts: pa.Array, encode_words) -> pa.Array:
        pieces = split_pre_tokens(texts, SPLIT_CHAR_SETS[0])
        encoded = pa.concat_arrays(
            [encode_words(pieces.vocabulary), self._encode_anew(pieces.heads)]
        )
        head_indices = len(pieces.vocabulary) + np.arange(len(texts))
        ordered = encoded.take(
            np.insert(pieces.ids, counts_to_offsets(pieces.counts)[:-1], head_indices)
        )
        return _concat_by_offsets(ordered, counts_to_offsets(pieces.counts + 1))

    def _encode_anew(self, texts: pa.Array) -> pa.Array:
        fragments, offsets = self.fragments(texts)
        distinct = fragments.dictionary_encode()
        merged = [
            self._merge(memoryview(ids).cast("I").tolist())
            for ids in distinct.dictionary.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(merged), TOKEN_DTYPE)
        encoded = from_byte_buffer(
            ids.view(np.uint8),
            counts_to_offsets(list(map(len, merged))) * TOKEN_DTYPE.itemsize,
        )
        return _concat_by_offsets(encoded.take(distinct.indices), offsets)

    def _pre_tokens(self, text: str) -> Iterator[str]:
        """Yield pre-tokens with one character per byte. Each special token becomes a single placeholder character."""
        for part in self._special.split(text):
            if part in self._signs:
                yield self._signs[part]
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                yield pre_token

    def _merge(self, ids: list[int]) -> list[int]:
        """Merge the lowest-ranked pair, leftmost first, until no merge applies. Runs in ``O(n log n)``."""
        get_rank = self._ranks.get
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapify(heap)
        # Tokens form a doubly linked list. None marks merged-away tokens and is the sentinel at both ends.
        ids.append(None)
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((ids[pos], ids[second_pos])) != rank:
                continue
            left, right, token = (
                prev_pos[pos],
                next_pos[second_pos],
                self._products[rank],
            )
            ids[pos], ids[second_pos], next_pos[pos], prev_pos[right] = (
                token,
                None,
                right,
                pos,
            )
            if (rank := get_rank((ids[left], token))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((token, ids[right]))) is not None:
                heappush(heap, (rank, pos))
        return [token for token in ids if token is not None]


class Decoder:
    """BPE decoder that produces the same text as the tokenizers library, including special tokens.

    With a byte-level decoder, tokens are mapped back to their bytes. With no decoder, they are joined with spaces.
    """

    def __init__(self, path: str):
        tokenizer, config = _load_tokenizer(path)
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"{path} has a decoder that is not byte-level")
        self._separator, to_bytes = (
            (b"", _token_to_bytes) if config["decoder"] else (b" ", str.encode)
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in tokenizer.get_vocab().items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each byte string of ``TOKEN_DTYPE`` ids, skipping unknown ids and replacing invalid UTF-8."""
        data, offsets = to_byte_buffer(encoded)
        if (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError(f"token ids must have {TOKEN_DTYPE.itemsize} bytes each")
        tokens = self._spellings.take(
            data.view(TOKEN_DTYPE).clip(max=len(self._spellings) - 1)
        )
        offsets = counts_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets // TOKEN_DTYPE.itemsize
        ]
        tokens_per_text = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(
            tokens_per_text, pa.scalar(self._separator, pa.large_binary())
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_texts(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``token_ids`` (packed little-endian uint32) and ``n_tokens`` to every row, without a shuffle.

    Null and empty texts have no tokens. Texts are never truncated, duplicate rows are kept, and empty input gives
    empty output. Other columns pass through unless they share a name with an added column.
    """
    encoder_broadcast = share(documents.sparkSession, encoder)

    def encode(texts: pa.Array) -> dict:
        ids = encoder_broadcast.value.encode(texts)
        return {"token_ids": ids, "n_tokens": n_tokens(ids)}

    return add_text_columns(documents, encode, "token_ids binary, n_tokens long")


def decode_tokens(encoded_df: DataFrame, decoder: Decoder) -> DataFrame:
    """Add or replace the ``decoded`` column by decoding ``token_ids``. Null or empty ids decode to an empty string."""
    decoder_broadcast = share(encoded_df.sparkSession, decoder)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decoder_broadcast.value.decode(chunk) for chunk in iter_text_chunks(ids)]
        )

    return limit_arrow_batch_size(encoded_df).withColumn(
        "decoded", F.arrow_udf(decode, "string")("token_ids")
    )


def _load_tokenizer(path: str) -> tuple[tokenizers.Tokenizer, dict]:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    is_byte_level = '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
    has_unsupported_options = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    if model["type"] != "BPE" or not is_byte_level or has_unsupported_options:
        raise ValueError(f"{path} is no plain byte-level BPE")
    return tokenizer, config


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _build_adjacency_matrix(tokens: set[str], suffix: str) -> np.ndarray:
    """Build a boolean matrix of symbol pairs that are adjacent in some token. A pre-token's end has no successor."""
    pairs = set()
    for token in tokens:
        if not suffix or not token.endswith(suffix):
            pairs.update(pairwise(_token_to_bytes(token)))
        if token.endswith(suffix) and (
            token_bytes := _token_to_bytes(token.removesuffix(suffix))
        ):
            pairs.update(pairwise([*token_bytes[:-1], token_bytes[-1] + _AT_END]))
    adjacency = np.zeros((_SPECIAL + 1, _SPECIAL + 1), bool)
    adjacency[tuple(np.array(list(pairs), int).reshape(-1, 2).T)] = True
    return adjacency


def _concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings between each pair of consecutive offsets."""
    data, byte_offsets = to_byte_buffer(strings)
    return from_byte_buffer(data, byte_offsets[offsets])
