"""Parse a SentencePiece model file into the lookup tables and settings used by the lattice.

Pieces and normalised texts use plain spaces in place of SentencePiece's U+2581 marker.
The lattice identifies a piece by its *number*, which is its index in ``PieceModel.numbered_ids``.
"""

import os
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wagelens.llm import arrays

DEFAULT_MODEL = "piece_bpe_32k.model"
UNIGRAM_PIECES_SCHEMA = "piece string, number int, score double"
BPE_PIECES_SCHEMA = "piece string, number int, head int, span int, reach int"
SPACE_MARK = "\u2581"

_UNKNOWN_PENALTY = 10.0

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_PIECE_TYPE, _MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# A normaliser spec with no character map, dummy prefix or whitespace collapsing.
# Appending it to a serialised model overrides the model's own settings.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class _Merge(NamedTuple):
    """A BPE merge that forms ``piece`` at step ``rank`` from head ``piece[:split]`` and tail ``piece[split:]``."""

    piece: str
    rank: float
    split: int


class PieceModel:
    """A unigram or BPE model. One with user-defined or unused pieces is refused."""

    def __init__(self, serialized: bytes) -> None:
        self._serialized = serialized
        fields = list(_fields(serialized))
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(value for field, value in fields if field == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        self._types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for field, value in fields
            if field == _PIECE
        ]
        self._kind = trainer.get(_MODEL_TYPE, _UNIGRAM)
        options_supported = not trainer.get(_SPACE_AS_SUFFIX) and not denormalizer.get(
            _CHARACTER_MAP
        )
        if (
            not options_supported
            or self._kind not in (_UNIGRAM, _BPE)
            or set(self._types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(
                "only plain unigram and BPE models without user-defined pieces are supported"
            )
        self._prefix = " " * normalizer.get(_DUMMY_PREFIX, 1)
        self._squeezes = bool(normalizer.get(_SQUEEZE_SPACES, 1))
        self._rewrites = self._squeezes or bool(normalizer.get(_CHARACTER_MAP))
        merge_ids = (
            [self._ids[merge.piece] for merge in self._merges] if self.is_bpe else []
        )
        self.numbered_ids = np.array(
            merge_ids + sorted(set(range(len(self._types))) - set(merge_ids)), np.int32
        )
        self._numbers = np.argsort(self.numbered_ids).astype(np.int32)

    def __getstate__(self) -> dict:
        """Exclude caches that are only needed to build the piece table when pickling the model for tasks."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_ids", "_merges")
        }

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _ids(self) -> dict[str, int]:
        normal_ids = (
            piece_id
            for piece_id, piece_type in enumerate(self._types)
            if piece_type == _NORMAL
        )
        return {
            self._processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }

    @property
    def is_bpe(self) -> bool:
        return self._kind == _BPE

    @property
    def unknown_id(self) -> int:
        return self._types.index(_UNKNOWN)

    @property
    def unknown_score(self) -> float:
        """The unigram score for an out-of-vocabulary character."""
        return (
            min(self._processor.get_score(list(self._ids.values()))) - _UNKNOWN_PENALTY
        )

    @property
    def unknown_number(self) -> int:
        return int(self._numbers[self.unknown_id])

    @property
    def byte_numbers(self) -> list[int]:
        """The piece number for each byte value, or an empty list if the model has no byte fallback."""
        if _BYTE not in self._types:
            return []
        return self._numbers[
            [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        ].tolist()

    def _scores(self) -> dict[str, float]:
        return dict(zip(self._ids, self._processor.get_score(list(self._ids.values()))))

    @cached_property
    def _merges(self) -> list[_Merge]:
        """BPE merges in depth-first order: each piece precedes those that use it as their tail, latest merge first."""
        ranks = {piece: -score for piece, score in self._scores().items()}
        merges_by_tail = defaultdict(list)
        for piece in sorted(ranks, key=ranks.get):
            if (split := _find_last_merge_split(piece, ranks)) is not None:
                merges_by_tail[piece[split:] if split else ""].append(
                    _Merge(piece, ranks[piece], split)
                )
        preorder, stack = [], merges_by_tail[""]
        while stack:
            preorder.append(stack.pop())
            stack += merges_by_tail[preorder[-1].piece]
        return preorder

    def piece_rows(self) -> list[tuple]:
        """Return the piece table rows, matching ``UNIGRAM_PIECES_SCHEMA`` or ``BPE_PIECES_SCHEMA``.

        A BPE piece has a tail of ``reach + 1`` characters. Its merge applies if the text before the tail
        ends in its head, or in a piece that only merges the head at a later rank. Those pieces are numbered
        ``head`` to ``head + span``. A single character may follow any piece. Unreachable pieces are omitted.
        """
        if not self.is_bpe:
            return [
                (piece, self._ids[piece], score)
                for piece, score in self._scores().items()
            ]
        numbers = {merge.piece: number for number, merge in enumerate(self._merges)}
        subtree_end = dict(numbers)
        merges_by_tail = defaultdict(list)
        for merge in reversed(self._merges):
            if merge.split:
                tail = merge.piece[merge.split :]
                subtree_end[tail] = max(subtree_end[tail], subtree_end[merge.piece])
                merges_by_tail[tail].append(merge)

        def get_merge_condition(merge: _Merge) -> tuple[int, int, int]:
            if not merge.split:
                return 0, len(self._types) - 1, 0
            head = merge.piece[: merge.split]
            children = merges_by_tail[head]
            next_idx = bisect_right(children, merge.rank, key=attrgetter("rank"))
            range_end = (
                subtree_end[children[next_idx].piece]
                if next_idx < len(children)
                else numbers[head]
            )
            return (
                numbers[head],
                range_end - numbers[head],
                len(merge.piece) - merge.split - 1,
            )

        return [
            (merge.piece, number, *get_merge_condition(merge))
            for number, merge in enumerate(self._merges)
        ]

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that never occur within a piece or character, indexed by little-endian value."""
        separable = np.ones((256, 256), bool)
        separable[0x80:0xC0] = False
        for first, second in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            separable[second, first] = False
        return separable.ravel()

    def split_words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it at boundaries that no piece can span.

        The resulting words can be encoded independently without changing the tokenisation.
        """
        normalized = [
            self._normalize(text).replace(SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        ]
        data = b"".join(normalized)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        ]
        text_offsets = arrays.sizes_to_offsets([len(text) for text in normalized])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1,
            pa.py_buffer(word_offsets.astype(np.int32)),
            pa.py_buffer(data),
        )
        return arrays.to_list_array(words, np.searchsorted(word_offsets, text_offsets))

    def _normalize(self, text: str) -> str:
        return (
            self._processor.normalize(text)
            if self._rewrites
            else text and self._prefix + text
        )

    def number_words(self, words: list[str]) -> list[np.ndarray]:
        """Encode words from ``split_words`` as piece numbers using the SentencePiece library."""
        processor = SentencePieceProcessor(
            model_proto=self._serialized + _IDENTITY_NORMALIZER_SPEC
        )
        return [self._numbers[ids] for ids in processor.encode(words, num_threads=1)]

    @cached_property
    def _surfaces(self) -> pa.Array:
        def decode_piece(piece_id: int, piece_type: int) -> bytes:
            piece = self._processor.id_to_piece(piece_id)
            if piece_type == _BYTE:
                return bytes.fromhex(piece[3:5])
            return (
                piece.replace(SPACE_MARK, " ")
                if piece_type == _NORMAL
                else self._processor.decode([piece_id])
            ).encode()

        return pa.array(
            [
                decode_piece(piece_id, piece_type)
                for piece_id, piece_type in enumerate(self._types)
            ]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        tokens = pc.list_flatten(ids).fill_null(-1).to_numpy()
        tokens = np.where(
            (tokens >= 0) & (tokens < len(self._types)), tokens, self.unknown_id
        )
        offsets = arrays.sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            arrays.to_list_array(self._surfaces.take(tokens), offsets), b""
        )
        texts = [
            data[self._added_spaces(tokens[start:end]) :].decode(errors="replace")
            for data, (start, end) in zip(joined.to_pylist(), pairwise(offsets))
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _added_spaces(self, tokens: np.ndarray) -> int:
        """Count the leading spaces in the decoded text that were added by normalisation."""
        n_spaces = 0
        for token in (token for token in tokens if self._types[token] != _CONTROL):
            piece = (
                self._surfaces[token].as_py() if self._types[token] == _NORMAL else b""
            )
            n_spaces += piece.startswith(b" ")
            if not (self._squeezes and piece == b" "):
                break
        return n_spaces if self._prefix or self._squeezes else 0


def _find_last_merge_split(piece: str, ranks: dict[str, float]) -> int | None:
    """Run BPE on a piece's characters and return the final merge's split offset, or None if it is unreachable."""
    symbols = list(piece)
    split = 0
    prev_rank = -np.inf
    if not ranks.keys() >= set(symbols):
        raise ValueError(
            f"a character of the piece {piece!r} is no piece, which BPE training rules out"
        )
    while len(symbols) > 1:
        candidates = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(symbols))
            if a + b in ranks
        ]
        if not candidates:
            return None
        rank, index = min(candidates)
        if rank < prev_rank:
            raise ValueError(
                f"a part of the piece {piece!r} ranks before its own parts, which BPE training rules out"
            )
        split, prev_rank = len(symbols[index]), rank
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return split


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message, as SentencePiece does not expose model settings."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] >= 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field, message[position : position + size]
            position += size
