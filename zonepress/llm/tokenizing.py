"""Load tokenizers from files, and split text into pre-tokens that can be encoded separately with the same result."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from zonepress.llm.arrays import counts_to_offsets, from_byte_buffer, to_byte_buffer
from zonepress.llm.words import NON_WHITESPACE, byte_class

TOKEN_DTYPE = np.dtype("<u4")
SPACE_MARKER = "▁"
# Unicode whitespace plus the SentencePiece space marker. A space that follows one of these may share a token with it.
WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    SPACE_MARKER
]
ASCII_LETTERS = byte_class(rb"[A-Za-z]")
# Candidate sets of characters to split before, from finest to coarsest.
SPLIT_CHAR_SETS = (" \n.,", " ")
# If a tokenizer treats the start of a text specially, each pre-token is prefixed with a letter during encoding.
ANCHOR_PREFIXES = ("", "a")
TEXTS_PER_CALL = 128
# Sample phrases and whitespace patterns used to detect tokens that span word boundaries.
PROBE_TEXT = "  It's one of the best,  in the end \n\n of a day .\t 1 2 30 é ́ ▁ x = ( y ).\nSo,\nno\n\ne.g. "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PreTokens:
    """A batch of texts, each split into a leading segment (``heads``) followed by ``counts`` pre-tokens.

    The pre-tokens are dictionary-encoded: ``ids`` are indices into ``vocabulary``.
    """

    heads: pa.Array
    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per vocabulary entry, over the pre-tokens of each text."""
        return np.diff(
            counts_to_offsets(values[self.ids])[counts_to_offsets(self.counts)]
        )


def _build_whitespace_suffix_table() -> np.ndarray:
    table = np.zeros((256, 256), bool)
    for char_bytes in map(str.encode, WHITESPACE_CHARS):
        table[
            char_bytes[-2] if len(char_bytes) > 1 else slice(None), char_bytes[-1]
        ] = True
    return table


def split_pre_tokens(texts: pa.Array, split_chars: str) -> PreTokens:
    """Split texts before ``split_chars``: whitespace only after non-whitespace, others only after an ASCII letter."""
    data, offsets = to_byte_buffer(texts)
    is_delimiter = np.append(
        np.any([data == ord(char) for char in split_chars], axis=0), False
    )
    is_delimiter[offsets] = False
    splits = np.flatnonzero(is_delimiter)
    follows_non_whitespace = ~_build_whitespace_suffix_table()[
        data[splits - 2], data[splits - 1]
    ]
    splits = splits[
        follows_non_whitespace
        & (ASCII_LETTERS[data[splits - 1]] | ~NON_WHITESPACE[data[splits]])
    ]
    n_splits_before = np.searchsorted(splits, offsets)
    segments = from_byte_buffer(data, np.insert(splits, n_splits_before, offsets))
    is_head = np.zeros(len(segments), bool)
    is_head[n_splits_before[:-1] + np.arange(len(texts))] = True
    encoded = segments.filter(~is_head).dictionary_encode()
    return PreTokens(
        segments.filter(is_head),
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(n_splits_before),
    )


class _SentencePieceBackend:
    def __init__(self, model_bytes: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)

    def encode(self, texts: list[str]) -> tuple[Iterable[int], Sequence[int]]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        encoded = self._processor.encode(texts, num_threads=1)
        return chain.from_iterable(encoded), list(map(len, encoded))

    def vocabulary(self) -> list[str]:
        return [
            self._processor.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            for token_id in range(len(self._processor))
        ]


class _HuggingFaceBackend:
    def __init__(self, model_bytes: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[str]) -> tuple[Iterable[int], Sequence[int]]:
        """Encode the texts as one pre-tokenized input, which keeps them independent but reduces per-text overhead."""
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return (
            encoding.ids,
            np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(texts)
            ).tolist(),
        )

    def vocabulary(self) -> list[str]:
        return [
            self._tokenizer.decode([token_id], False)
            for token_id in range(self._tokenizer.get_vocab_size())
        ]


class Tokenizer:
    """Wraps a SentencePiece ``.model`` or Hugging Face tokenizers ``.json`` file.

    The file contents are serialized with the object, so executors do not need access to the file.

    No BOS or EOS tokens are added, nothing is truncated or padded, and special tokens in the text follow the library's
    default handling. Texts are split as finely as the tokenizer allows, since short pre-tokens repeat more often.
    Raises ``ValueError`` if the tokenizer's tokens span word boundaries.
    """

    def __init__(self, path: str):
        self._kind = (
            _SentencePieceBackend if path.endswith(".model") else _HuggingFaceBackend
        )
        self._content = Path(path).read_bytes()
        vocabulary = pa.array(self._library.vocabulary())
        for self._cut_before, self._anchor in product(SPLIT_CHAR_SETS, ANCHOR_PREFIXES):
            if not self.split(vocabulary).counts.any() and self._encodes_in_pieces(
                PROBE_TEXT
            ):
                return
        raise ValueError(f"{path} cannot encode a text word by word")

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    @cached_property
    def _library(self) -> _SentencePieceBackend | _HuggingFaceBackend:
        return self._kind(self._content)

    def split(self, texts: pa.Array) -> PreTokens:
        return split_pre_tokens(texts, self._cut_before)

    def encode(self, texts: pa.Array, prefix: str = "") -> pa.Array:
        """Encode each full text or leading segment into token IDs, packed as a byte string of ``TOKEN_DTYPE``."""
        ids, counts = [], []
        for batch in batched(
            texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), TEXTS_PER_CALL
        ):
            batch_ids, batch_counts = self._library.encode(
                [prefix + text.decode(errors="replace") for text in batch]
            )
            ids += batch_ids
            counts += batch_counts
        return from_byte_buffer(
            np.array(ids, TOKEN_DTYPE).view(np.uint8),
            counts_to_offsets(counts) * TOKEN_DTYPE.itemsize,
        )

    def encode_inner(self, pre_tokens: pa.Array) -> pa.Array:
        """Like :meth:`encode`, but return the token IDs that each pre-token has in the middle of a text."""
        encoded_anchor = self.encode(pa.array([self._anchor]))[0].as_py()
        return pc.binary_replace_slice(
            self.encode(pre_tokens, self._anchor), 0, len(encoded_anchor), b""
        )

    def _encodes_in_pieces(self, text: str) -> bool:
        pre_tokens = self.split(pa.array([text]))
        encoded = pa.concat_arrays(
            [
                self.encode(pre_tokens.heads),
                self.encode_inner(pre_tokens.vocabulary).take(pre_tokens.ids),
            ]
        )
        return b"".join(encoded.to_pylist()) == self.encode(pa.array([text]))[0].as_py()


def n_tokens(encoded: pa.Array) -> np.ndarray:
    return np.diff(to_byte_buffer(encoded)[1]) // TOKEN_DTYPE.itemsize
