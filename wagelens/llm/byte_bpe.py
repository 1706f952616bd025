"""Byte-level BPE tokenizer for individual text chunks, using the tokenizers library's vocabulary format."""

import json
import os
import re
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from wagelens.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization regex: byte-level BPE splits text into words before applying merges.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches positions in UTF-8 where ASCII whitespace follows a character that is not Unicode whitespace.
# WORD_PATTERN always splits there, and the two sides are tokenized independently.
SAFE_BOUNDARY_PATTERN = re.compile(
    rb"(?=\s)(?<!\s)(?<!\xc2[\x85\xa0])(?<!\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)"
)

_SHORT_PIECE_BYTES = 1 << 14
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


class ByteBpe:
    """Standard byte-level BPE tokenizer. Rejects configs that use a normaliser, prefix space or dropout."""

    def __init__(self, serialized: str) -> None:
        self._serialized = serialized
        settings = json.loads(serialized)
        if not _is_standard_byte_bpe(settings):
            raise ValueError(
                "only byte-level BPE without a normaliser, prefix space or dropout is supported"
            )
        vocabulary = settings["model"]["vocab"]
        added_tokens = settings["added_tokens"]
        substitute_code_points = count(0x100)
        byte_decoder = {
            byte if byte in _PRINTABLE_BYTES else next(substitute_code_points): byte
            for byte in range(256)
        }
        if not all(chr(code_point) in vocabulary for code_point in byte_decoder):
            raise ValueError("the vocabulary must have a token for every byte")
        self._added = {token["id"]: token["content"].encode() for token in added_tokens}
        base_vocab = {
            token: token_id
            for token, token_id in vocabulary.items()
            if token_id not in self._added
        }
        self._ids = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in base_vocab.items()
        }
        self._ids_are_ranks = _ids_are_ranks(
            Tokenizer.from_str(serialized), base_vocab, settings["model"]["merges"]
        )

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load a local vocabulary file, defaulting to ``DEFAULT_VOCABULARY`` under ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_text("utf-8")
        )

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self._spellings).to_numpy()

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(len(self._spellings))

    def encode(self, chunk: bytes) -> list[int]:
        """Encode valid UTF-8 to the same token ids as the tokenizers library, including special tokens.

        The rank-based tiktoken path returns the same ids five times as fast, but its regex fails on very long words.
        """
        if (
            self._ids_are_ranks
            and len(chunk) <= _SHORT_PIECE_BYTES
            and not any(map(chunk.count, self._added.values()))
        ):
            return self._by_rank.encode_ordinary(chunk.decode())
        return self._by_merges.encode(chunk.decode(), add_special_tokens=False).ids

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text.

        Null lists stay null, unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        sentinel_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
        )
        offsets = arrays.sizes_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        byte_strings = pc.binary_join(
            arrays.to_list_array(tokens, offsets), b""
        ).to_pylist()
        null_mask = token_ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings],
            pa.string(),
            mask=null_mask,
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by token id, followed by an empty sentinel entry."""
        bytes_by_id = {
            token_id: token for token, token_id in self._ids.items()
        } | self._added
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.binary(),
        )

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=WORD_PATTERN,
            mergeable_ranks=self._ids,
            special_tokens={},
        )

    @cached_property
    def _by_merges(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._serialized)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_standard_byte_bpe(settings: dict) -> bool:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported = [
        settings["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in settings["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            re.search("[^!-~]", token["content"]),
        ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def _ids_are_ranks(
    tokenizer: Tokenizer, vocabulary: dict[str, int], merges: list[str | list[str]]
) -> bool:
    """Check that token ids follow merge order and that each token's bytes encode to that single token."""
    merged_ids = [
        vocabulary.get("".join(merge).replace(" ", ""), -1) for merge in merges
    ]
    tokens_round_trip = all(
        len(tokenizer.model.tokenize(token)) == 1 for token in vocabulary
    )
    return tokens_round_trip and all(
        prev_id < next_id for prev_id, next_id in pairwise([-1, *merged_ids])
    )
