"""Corpus-scale BPE encoding and decoding that encodes duplicated text only once.

Texts are split by content-defined chunking with a rolling hash. Boundaries depend only on nearby
content, so duplicates, near-duplicates and shared passages produce identical chunks at any offset
(Muthitacharoen et al., SOSP 2001).

1. Count chunk digests across the corpus, without shuffling any text.
2. Encode each repeated chunk at its first occurrence and join its token ids to every occurrence.
   The ids of the most frequent chunks are broadcast to avoid skew from hot keys.
3. Encode each document's remaining chunks locally. Only documents with a shared chunk are shuffled.
4. Re-encode the tokens around each chunk boundary, since it may fall inside a word, a run of spaces
   or a special token. The window doubles until the old and new ids match at both ends.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.bloom import bloom_filter_join
from wagelens.distributed.joins import skew_join
from wagelens.distributed.lineage import materialize_and_release_shuffles
from wagelens.distributed.workers import broadcast_with_code
from wagelens.llm import arrays
from wagelens.llm.byte_bpe import SAFE_BOUNDARY_PATTERN, ByteBpe
from wagelens.llm.frames import get_document_texts

WINDOW_BYTES = 16
# Maximum total text size of the hot chunks whose token ids are broadcast.
HOT_CHUNK_BYTES = 16 << 20

_HASH_BASE = 0x9E3779B1
_INITIAL_REPAIR_RADIUS = 8


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker. Its settings affect how much is reused, but never the resulting token ids."""

    min_bytes: int = 256
    mean_gap_bytes: int = 768
    max_bytes: int = 8192

    def __post_init__(self) -> None:
        if not 0 < self.min_bytes <= self.max_bytes or self.mean_gap_bytes < 2:
            raise ValueError(
                "min_bytes must be from 1 to max_bytes, and mean_gap_bytes at least 2"
            )

    def split(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield each text's chunks. Characters are never split, so a chunk may exceed ``max_bytes`` by three bytes."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        padding = bytes(WINDOW_BYTES)
        offsets = arrays.sizes_to_offsets(
            [len(text) + WINDOW_BYTES for text in encoded]
        )
        candidates = np.flatnonzero(
            _window_hashes(padding + padding.join(encoded))
            > 2**32 - 2**32 // self.mean_gap_bytes
        )
        for text, offset, text_candidates in zip(
            encoded,
            offsets,
            np.split(candidates, np.searchsorted(candidates, offsets[1:])),
        ):
            yield [
                text[start:end]
                for start, end in pairwise(
                    self._cuts(text, (text_candidates - offset).tolist())
                )
            ]

    def _cuts(self, text: bytes, candidates: list[int]) -> Iterator[int]:
        yield (boundary := 0)
        for candidate in (*candidates, len(text)):
            while candidate - boundary >= self.min_bytes or boundary < candidate == len(
                text
            ):
                boundary = min(candidate, boundary + self.max_bytes, len(text))
                while _is_utf8_continuation(text, boundary):
                    boundary += 1
                yield boundary
                if boundary == len(text):
                    return


def encode(
    documents: DataFrame, vocabulary: ByteBpe, chunker: Chunker = Chunker()
) -> DataFrame:
    """Tokenize documents, returning ``token_ids``, ``n_chunks`` and ``n_shared`` (shared chunks) per ``doc_id``.

    The ids match those of the tokenizers library. Special tokens in the text are recognised, but
    none are added. Null text is treated as empty and has no tokens, and invalid UTF-8 becomes
    U+FFFD. Long texts and words are never truncated. Rows with a null ``doc_id`` are dropped, and
    duplicate ids keep the row with the greatest text. Other columns are ignored, and empty input
    returns an empty result.
    """
    texts = get_document_texts(documents)
    broadcast_vocab = broadcast_with_code(texts.sparkSession, vocabulary)
    occurrences = materialize_and_release_shuffles(
        texts.mapInArrow(
            partial(_list_chunks, chunker), "doc_id bigint, number int, digest binary"
        )
    )
    encoded_chunks = materialize_and_release_shuffles(
        _encode_repeated_chunks(texts, occurrences, broadcast_vocab, chunker)
    )
    encoded_occurrences = skew_join(
        occurrences,
        encoded_chunks,
        ["digest"],
        "inner",
        max(HOT_CHUNK_BYTES // chunker.max_bytes, 1),
    )
    shared_by_doc = materialize_and_release_shuffles(
        encoded_occurrences.groupBy("doc_id").agg(
            F.collect_list(F.struct("number", "ids")).alias("shared")
        )
    )
    output_schema = (
        "doc_id bigint, token_ids array<int>, n_chunks bigint, n_shared bigint"
    )
    return bloom_filter_join(texts, shared_by_doc, "doc_id").mapInArrow(
        partial(_assemble_token_ids, broadcast_vocab, chunker), output_schema
    )


def decode(token_ids: Column | str, vocabulary: ByteBpe) -> Column:
    """Decode an array of token ids to text, including special tokens. A null array returns null.

    Null and out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_vocab = broadcast_with_code(SparkSession.active(), vocabulary)

    def decode_ids(ids: pa.Array) -> pa.Array:
        batch = pa.record_batch({"ids": ids, "size": ids.value_lengths().fill_null(0)})
        sub_batches = arrays.slice_batches([batch], size_column="size")
        return pa.concat_arrays(
            [
                broadcast_vocab.value.decode(sub_batch["ids"])
                for sub_batch in sub_batches
            ]
        )

    return F.arrow_udf(decode_ids, "string")(token_ids)


def repair_chunk_boundaries(
    vocabulary: ByteBpe, text: bytes, chunk_ids: list[np.ndarray]
) -> np.ndarray:
    """Merge independently encoded chunks into the full text's token ids, re-encoding around each boundary.

    The old and new ids must match up to a safe boundary on both sides of each chunk boundary, since
    only that guarantees that more distant text cannot change them. The start and end of the text
    also count as safe boundaries.
    """
    ids = np.concatenate([np.zeros(0, np.int32), *chunk_ids])
    byte_offsets = arrays.sizes_to_offsets(vocabulary.token_sizes[ids])
    repaired, cursor = [], 0
    for boundary in accumulate(map(len, chunk_ids[:-1])):
        radius = _INITIAL_REPAIR_RADIUS
        while cursor < boundary:
            start = max(boundary - radius, cursor)
            end = min(boundary + radius, len(ids))
            radius = 2 * radius
            while _is_utf8_continuation(text, byte_offsets[start]):
                start -= 1
            while _is_utf8_continuation(text, byte_offsets[end]):
                end += 1
            old_ids = ids[start:end].tolist()
            new_ids = vocabulary.encode(text[byte_offsets[start] : byte_offsets[end]])
            prefix_end = min(start + _common_prefix_length(old_ids, new_ids), boundary)
            suffix_start = max(
                end - _common_prefix_length(old_ids[::-1], new_ids[::-1]), boundary
            )
            safe_before = SAFE_BOUNDARY_PATTERN.search(
                text, byte_offsets[start], byte_offsets[prefix_end] + 1
            )
            safe_after = SAFE_BOUNDARY_PATTERN.search(
                text, byte_offsets[suffix_start], byte_offsets[end] + 1
            )
            if (safe_before or start == cursor) and (safe_after or end == len(ids)):
                repair_end = (
                    int(byte_offsets.searchsorted(safe_after.start()))
                    if safe_after
                    else end
                )
                repaired += [
                    ids[cursor:start],
                    np.array(new_ids[: len(new_ids) - (end - repair_end)], np.int32),
                ]
                cursor = repair_end
    return np.concatenate([*repaired, ids[cursor:]], dtype=np.int32)


def _encode_repeated_chunks(
    texts: DataFrame,
    occurrences: DataFrame,
    broadcast_vocab: Broadcast,
    chunker: Chunker,
) -> DataFrame:
    """Encode each repeated chunk at its first occurrence, returning its ``digest`` and packed ``ids``."""
    chunk_counts = occurrences.groupBy("digest").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "number")).alias("first")
    )
    first_occurrences = chunk_counts.filter("n > 1").select("first.*")
    chunks_to_encode = materialize_and_release_shuffles(
        first_occurrences.groupBy("doc_id").agg(
            F.collect_list("number").alias("numbers")
        )
    )
    source_docs = bloom_filter_join(texts, chunks_to_encode, "doc_id", "inner")
    return source_docs.mapInArrow(
        partial(_encode_selected_chunks, broadcast_vocab, chunker),
        "digest binary, ids binary",
    )


def _list_chunks(
    chunker: Chunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        chunked_texts = list(chunker.split(batch["text"]))
        counts = np.array([len(chunks) for chunks in chunked_texts])
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                "number": arrays.concat_ranges(np.zeros_like(counts), counts).astype(
                    np.int32
                ),
                "digest": pa.array(
                    [_digest(chunk) for chunks in chunked_texts for chunk in chunks],
                    pa.binary(),
                ),
            }
        )


def _encode_selected_chunks(
    shared: Broadcast, chunker: Chunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.value
    for batch in arrays.slice_batches(batches):
        chunks_and_indices = zip(
            chunker.split(batch["text"]), batch["numbers"].to_pylist()
        )
        selected_chunks = [
            chunks[index] for chunks, indices in chunks_and_indices for index in indices
        ]
        packed_ids = [
            np.array(vocabulary.encode(chunk), vocabulary.id_type).tobytes()
            for chunk in selected_chunks
        ]
        yield pa.record_batch(
            {"digest": [_digest(chunk) for chunk in selected_chunks], "ids": packed_ids}
        )


def _assemble_token_ids(
    shared: Broadcast, chunker: Chunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.value
    for batch in arrays.slice_batches(batches):
        chunked_texts, token_ids = list(chunker.split(batch["text"])), []
        for chunks, shared_chunks in zip(chunked_texts, batch["shared"].to_pylist()):
            cached_ids = {
                entry["number"]: np.frombuffer(entry["ids"], vocabulary.id_type)
                for entry in shared_chunks or ()
            }
            chunk_ids = [
                (
                    cached_ids[index]
                    if index in cached_ids
                    else np.array(vocabulary.encode(chunk), np.int32)
                )
                for index, chunk in enumerate(chunks)
            ]
            token_ids.append(
                repair_chunk_boundaries(vocabulary, b"".join(chunks), chunk_ids)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": arrays.to_list_array(
                    np.concatenate(token_ids),
                    arrays.sizes_to_offsets([*map(len, token_ids)]),
                ),
                "n_chunks": [len(chunks) for chunks in chunked_texts],
                "n_shared": batch["shared"]
                .value_lengths()
                .fill_null(0)
                .cast(pa.int64()),
            }
        )


def _window_hashes(data: bytes) -> np.ndarray:
    """Compute the polynomial hash of every ``WINDOW_BYTES`` sliding window by repeatedly doubling the width."""
    hashes = np.frombuffer(data, np.uint8) * np.uint32(_HASH_BASE)
    width = 1
    while width < WINDOW_BYTES:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 2**32)) + hashes[width:]
        )
        width = 2 * width
    return hashes


def _digest(chunk: bytes) -> bytes:
    return hashlib.sha256(chunk).digest()[:16]


def _is_utf8_continuation(text: bytes, offset: int) -> bool:
    return offset < len(text) and text[offset] & 0xC0 == 0x80


def _common_prefix_length(old_ids: list[int], new_ids: list[int]) -> int:
    return next(
        (index for index, (a, b) in enumerate(zip(old_ids, new_ids)) if a != b),
        len(old_ids),
    )
