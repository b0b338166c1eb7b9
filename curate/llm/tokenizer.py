"""Public tokenizers, applied to whole texts without added special tokens, truncation or padding."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from curate.llm.arrays import (
    to_list_array,
    list_offsets,
    sizes_to_offsets,
    find_segment_indices,
)
from curate.llm.texts import Texts, is_white_space

Encoder = Callable[[pa.Array], pa.ListArray]

# Larger batches have a higher share of repeated words, so they benefit more from deduplication.
BYTES_PER_ENCODING = 2**22

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_PLAIN_WORD_BYTES = 256


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialized with the job so that executors need no local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(
        cls, name: str, directory: str | os.PathLike[str] | None = None
    ) -> Tokenizer:
        """Read a ``.json`` or ``.model`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"a tokenizer's file must end in one of {list(_LIBRARIES)}, unlike {path}"
            )
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of everything that determines the token IDs: the library, its version and the file contents."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)} ".encode() + self.content
        ).hexdigest()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token IDs, identical to the library's output. Nulls are treated as empty strings."""
        return _load_encoder(self)(Texts.of(texts).to_arrow())


@lru_cache(maxsize=2)
def _load_encoder(tokenizer: Tokenizer) -> Encoder:
    if tokenizer.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return lambda texts: pa.array(
            processor.encode(_decode_texts(texts), num_threads=1), _TOKEN_IDS_TYPE
        )

    # Disable parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    model.no_truncation()
    model.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        encodings = model.encode_batch_fast(
            _decode_texts(texts), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    config = json.loads(model.to_str())
    ranks = _merge_ranks(model, config) if _is_byte_level(config) else None
    return (
        _WordwiseEncoder(
            encode, ranks, [token["content"] for token in config["added_tokens"]]
        )
        if ranks
        else encode
    )


class _WordwiseEncoder:
    """A byte-level BPE encoder that is several times faster than passing whole texts to the tokenizer library.

    These tokenizers never merge a word with its trailing whitespace, so texts are split at that boundary and each
    distinct word in a batch is encoded once. Plain words are encoded in one tiktoken call with the same merges.
    The rest, such as words containing a special token or a character above U+07FF, fall back to the library.
    """

    def __init__(
        self,
        fallback_encoder: Encoder,
        ranks: dict[bytes, int],
        special_tokens: list[str],
    ) -> None:
        self._library = fallback_encoder
        self._special_strings = special_tokens
        self._merger = tiktoken.Encoding(
            "bpe", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int32)

    def __call__(self, column: pa.Array) -> pa.ListArray:
        texts = Texts.of(column)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = _is_non_whitespace_end(texts.data)[:-1] & is_white_space(
            texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()

        is_plain = self._is_plain(words.dictionary)
        plain = words.dictionary.filter(is_plain)
        fallback = words.dictionary.filter(~is_plain)
        positions = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        ids = pa.concat_arrays([self._merge(plain), self._library(fallback)]).take(
            positions[words.indices.to_numpy()]
        )
        return to_list_array(
            list_offsets(ids)[np.searchsorted(word_offsets, texts.offsets)],
            ids.flatten(),
        )

    def _is_plain(self, column: pa.Array) -> np.ndarray:
        words = Texts.of(column)
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        is_plain = (
            is_white_space(words.data[starts])
            & _is_non_whitespace_end(words.data)[ends - 1]
        )
        is_plain &= ends - starts <= _MAX_PLAIN_WORD_BYTES
        is_plain[
            find_segment_indices(words.offsets, np.flatnonzero(words.data >= 0xE0))
        ] = False
        raw_bytes = words.data.tobytes()
        for special_token in self._special_strings:
            if special_token.encode() in raw_bytes:
                is_plain &= ~pc.match_substring(column, special_token).to_numpy(
                    zero_copy_only=False
                )
        return is_plain

    def _merge(self, column: pa.Array) -> pa.ListArray:
        words = Texts.of(column)
        try:
            ids = self._merger.encode_to_numpy(words.data.tobytes().decode())
        except UnicodeDecodeError:
            return self._library(column)
        return to_list_array(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), words.offsets),
            ids,
        )


def _is_non_whitespace_end(data: np.ndarray) -> np.ndarray:
    """Return a byte mask that is true where a character ending at that byte cannot be whitespace."""
    is_non_whitespace = data > ord(" ")
    # In UTF-8, non-ASCII whitespace is C2 followed by one byte, or E1 to E3 followed by two.
    is_non_whitespace[1:] &= data[:-1] != 0xC2
    is_non_whitespace[2:] &= data[:-2] - np.uint8(0xE1) > 2
    return is_non_whitespace


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _is_byte_level(config: dict) -> bool:
    """Return whether the tokenizer applies only byte-level pre-tokenization and BPE merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _merge_ranks(model: tokenizers.Tokenizer, config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None if merging by lowest ID could differ from applying the merge list.

    The two are equivalent if IDs increase in merge order and each merged token's text encodes to that token.
    """
    # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }

    vocab = config["model"]["vocab"]
    tokenize = model.model.tokenize
    merged_tokens = ["".join(pair) for pair in config["model"]["merges"]]
    if not char_to_byte.keys() <= vocab.keys() or np.any(
        np.diff([vocab[token] for token in merged_tokens]) <= 0
    ):
        return None
    if any(len(tokenize(token)) != 1 for token in merged_tokens):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
