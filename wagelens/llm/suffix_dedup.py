"""Exact substring deduplication: remove passages that occur in an earlier document, using suffix sorting.

All occurrences of a string are adjacent in a suffix array (Lee et al., "Deduplicating training
data makes language models better", ACL 2022). The suffix array of a corpus does not fit on one
machine, so suffixes are sharded by their *anchor* (minimizer): the minimum hash of any 16-byte
window in their first ``min_bytes``. Suffixes with the same prefix therefore go to the same shard.
Consecutive suffixes usually share an anchor, so they are shuffled together as one short *segment*
of text. Each shard deduplicates its segments and sorts their suffixes one bucket at a time with
``suffix_sort``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagelens.distributed.lineage import materialize_and_release_shuffles
from wagelens.distributed.workers import broadcast_with_code
from wagelens.llm import arrays
from wagelens.llm.frames import get_document_texts, map_shards, shard_count
from wagelens.llm.suffix_sort import iter_sorted_buckets

ANCHOR_BYTES = 16
MAX_HOT_KEYS = 100_000
_MAX_SEGMENT_SUFFIXES = 64
_SAMPLES_PER_HOT_KEY = 50
_PART_BYTES = 2 * arrays.SLICE_BYTES
_CACHE_CHUNK_POSITIONS = 1 << 15
_MAX_DOC_ID = np.iinfo(np.int64).max
_COUNTS_SCHEMA = pa.schema(
    {"anchor": pa.int64(), "text": pa.binary(), "doc_id": pa.int64(), "n": pa.int64()}
)


@dataclass(frozen=True)
class PassageDedupSettings:
    """Minimum length of a removed passage, plus three tuning options that do not affect the result.

    Shards are processed over ``passes`` scans of the corpus, so only one pass's segments are on
    disk at a time. ``hot_stretches`` is the skew threshold: an anchor or passage that would send
    that many segments to one shard is spread across all shards.
    """

    min_bytes: int = 50
    passes: int = 3
    shard_suffixes: int = 4_000_000
    hot_stretches: int = 50_000

    def __post_init__(self) -> None:
        if self.min_bytes < ANCHOR_BYTES or self.passes < 1:
            raise ValueError(
                f"min_bytes must be at least {ANCHOR_BYTES} and passes at least 1"
            )


def remove_duplicate_passages(
    documents: DataFrame, settings: PassageDedupSettings = PassageDedupSettings()
) -> DataFrame:
    """Return ``n_bytes``, the removed byte ranges (``spans``) and the remaining bytes (``kept``) per ``doc_id``.

    A byte of the UTF-8 text is removed if it lies in a window of ``min_bytes`` bytes that also
    occurs in the input text of a document with a smaller id. Duplicates within one document are kept.
    Spans are maximal and may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and long text is not truncated. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are ignored, and empty input returns an empty result.
    """
    texts = get_document_texts(documents)
    stats = _collect_corpus_stats(texts, settings, np.empty(0, np.int64))
    if len(stats.hot_anchors):
        # Hot anchors are segmented differently, so recount: the new segments may also be hot keys.
        stats = _collect_corpus_stats(texts, settings, stats.hot_anchors)._replace(
            hot_anchors=stats.hot_anchors
        )
    stats_broadcast = broadcast_with_code(texts.sparkSession, stats)
    shards = shard_count(
        texts.sparkSession,
        stats.total_bytes // settings.passes,
        settings.shard_suffixes,
    )
    segment_schema = "shard int, anchor array<int>, doc_id array<bigint>, start array<int>, text array<binary>"
    find_ranges = partial(_find_duplicate_ranges, min_bytes=settings.min_bytes)
    pass_results = []
    for pass_idx in range(settings.passes):
        segments = texts.mapInArrow(
            partial(_assign_shards, settings, stats_broadcast, pass_idx, shards),
            segment_schema,
        )
        duplicate_ranges = map_shards(
            segments,
            shards,
            find_ranges,
            "doc_id bigint, starts array<int>, ends array<int>",
        )
        pass_results.append(materialize_and_release_shuffles(duplicate_ranges))
    ranges_by_doc = (
        reduce(DataFrame.union, pass_results)
        .groupBy("doc_id")
        .agg(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("starts", "ends")
            )
        )
    )
    output_schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    return texts.join(ranges_by_doc.hint("merge"), "doc_id", "left").mapInArrow(
        _remove_ranges, output_schema
    )


class _CorpusStats(NamedTuple):
    """Corpus size and the hot keys that would skew a shard.

    For each hot segment in ``hot_stretches``, ``holders`` has the id of a document that contains it.
    """

    total_bytes: int
    hot_anchors: np.ndarray
    hot_stretches: pa.Array
    holders: pa.Array


def _collect_corpus_stats(
    texts: DataFrame, settings: PassageDedupSettings, hot_anchors: np.ndarray
) -> _CorpusStats:
    counts = texts.mapInArrow(
        partial(_count_keys, settings, hot_anchors), from_arrow_schema(_COUNTS_SCHEMA)
    )
    totals = counts.groupBy("anchor", "text").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("doc_id")
    )
    is_total = F.isnull("anchor") & F.isnull("text")
    total_and_hot_keys = totals.where(is_total | (F.col("n") >= settings.hot_stretches))
    rows = (
        materialize_and_release_shuffles(total_and_hot_keys)
        .orderBy(is_total.desc(), F.desc("n"), "anchor", "text")
        .take(1 + MAX_HOT_KEYS)
    )
    doc_id_by_segment = {
        bytes(row.text): row.doc_id for row in rows if row.text is not None
    }
    return _CorpusStats(
        rows[0].n if rows else 0,
        np.array([row.anchor for row in rows if row.anchor is not None], np.int64),
        pa.array(doc_id_by_segment.keys(), pa.binary()),
        pa.array(doc_id_by_segment.values(), pa.int64()),
    )


def _count_keys(
    settings: PassageDedupSettings,
    hot_anchors: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts for total bytes, anchors with multiple distinct segments, and duplicate segments.

    The remaining anchors and segments are sampled and weighted, to detect hot keys that occur only once per chunk.
    """
    min_bytes = settings.min_bytes
    sample_one_in = max(settings.hot_stretches // _SAMPLES_PER_HOT_KEY, 1)

    def build_counts_batch(
        n: np.ndarray, **keys: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            dict.fromkeys(_COUNTS_SCHEMA.names, pa.nulls(len(n))) | keys | {"n": n},
            schema=_COUNTS_SCHEMA,
        )

    for chunk_doc_ids, data, offsets in _parts(batches, min_bytes):
        anchors, starts, counts = _split_segments(data, offsets, min_bytes, hot_anchors)
        rows = np.searchsorted(offsets, starts, "right") - 1
        doc_ids = chunk_doc_ids[rows]
        texts = _extract_slices(data, starts, counts + min_bytes - 1)
        codes, unique_idx = _dictionary_encode(texts)
        sample_keys = (
            arrays.mix64(doc_ids[unique_idx]).view(np.int64)
            ^ (starts - offsets[rows])[unique_idx]
        )
        sample_weights = sample_one_in * (
            arrays.assign_shards(sample_keys, sample_one_in) == 0
        )
        min_doc_ids = _min_doc_id_per_code(doc_ids, codes, len(unique_idx))
        segment_counts = np.where(
            np.bincount(codes) > 1,
            np.bincount(codes[doc_ids == min_doc_ids[codes]]),
            sample_weights,
        )
        anchors, first_idx, anchor_counts = np.unique(
            anchors[unique_idx], return_index=True, return_counts=True
        )
        anchor_counts = np.where(
            anchor_counts > 1, anchor_counts, sample_weights[first_idx]
        )
        yield build_counts_batch(np.array([len(data)]))
        yield build_counts_batch(
            anchor_counts[anchor_counts > 0], anchor=anchors[anchor_counts > 0]
        )
        yield build_counts_batch(
            segment_counts[segment_counts > 0],
            text=texts.take(unique_idx[segment_counts > 0]),
            doc_id=min_doc_ids[segment_counts > 0],
        )


def _parts(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
    """Yield bounded chunks of the concatenated texts as (document ids, bytes, document start offsets).

    Chunks overlap so that the first ``min_bytes`` of each suffix are fully contained in exactly one chunk.
    """
    for batch in arrays.slice_batches(batches):
        data, offsets = _concatenate(batch["text"])
        for start in range(0, len(data), _PART_BYTES):
            yield batch["doc_id"].to_numpy(), data[
                start : start + _PART_BYTES + min_bytes - 1
            ], offsets - start


def _assign_shards(
    settings: PassageDedupSettings,
    shared_census: Broadcast,
    number: int,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition the segments of pass ``number`` into shards by anchor.

    A segment is a known duplicate if an earlier document in the same chunk or in the corpus stats
    also contains it. To avoid skew from hot passages, known duplicates are sharded by document id
    instead and get a null anchor.
    """
    stats = shared_census.value
    for chunk_doc_ids, data, offsets in _parts(batches, settings.min_bytes):
        anchors, starts, counts = _split_segments(
            data, offsets, settings.min_bytes, stats.hot_anchors
        )
        shard_ids, pass_ids = np.divmod(
            arrays.assign_shards(anchors, shards * settings.passes), settings.passes
        )
        shard_ids, anchors, starts, counts = (
            column[pass_ids == number]
            for column in (shard_ids, anchors, starts, counts)
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        doc_ids = chunk_doc_ids[rows]
        texts = _extract_slices(data, starts, counts + settings.min_bytes - 1)
        codes, unique_idx = _dictionary_encode(texts)
        hot_doc_ids = (
            stats.holders.take(pc.index_in(texts, stats.hot_stretches))
            .fill_null(_MAX_DOC_ID)
            .to_numpy()
        )
        is_duplicate = doc_ids > np.minimum(
            hot_doc_ids, _min_doc_id_per_code(doc_ids, codes, len(unique_idx))[codes]
        )
        shard_ids[is_duplicate] = arrays.assign_shards(doc_ids[is_duplicate], shards)
        yield arrays.pack_by_shard(
            shard_ids,
            anchor=pa.array(arrays.mix64(anchors).astype(np.int32), mask=is_duplicate),
            doc_id=doc_ids,
            start=(starts - offsets[rows]).astype(np.int32),
            text=texts,
        )


def _split_segments(
    data: bytes, offsets: np.ndarray, min_bytes: int, hot: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start position and suffix count of each segment.

    A suffix with a hot anchor becomes its own segment, with an anchor rehashed from its full ``min_bytes`` prefix.
    """
    loads = arrays.sliding_uint64(data)
    suffix_anchors = _compute_anchors(
        loads, max(len(data) - min_bytes + 1, 0), min_bytes
    )
    is_start = arrays.run_start_mask(suffix_anchors)
    is_start[offsets[(offsets >= 0) & (offsets < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    remaining_in_doc = (
        offsets[np.searchsorted(offsets, starts, "right")] - min_bytes + 1 - starts
    )
    counts = np.minimum(
        np.diff(starts, append=len(is_start)), np.maximum(remaining_in_doc, 0)
    )

    max_suffixes = np.where(
        np.isin(suffix_anchors[starts], hot), 1, _MAX_SEGMENT_SUFFIXES
    )
    num_splits = -(-counts // max_suffixes)
    starts, counts, max_suffixes = (
        np.repeat(column, num_splits) for column in (starts, counts, max_suffixes)
    )
    split_offsets = (
        arrays.concat_ranges(np.zeros_like(num_splits), num_splits) * max_suffixes
    )
    starts, counts = starts + split_offsets, np.minimum(
        counts - split_offsets, max_suffixes
    )
    anchors = suffix_anchors[starts].view(np.uint64)
    hot_idx = np.flatnonzero(max_suffixes == 1)
    for depth in _load_offsets(min_bytes):
        anchors[hot_idx] = arrays.mix64(
            anchors[hot_idx] ^ loads[starts[hot_idx] + depth]
        )
    return anchors.view(np.int64), starts, counts


def _compute_anchors(
    loads: np.ndarray, num_suffixes: int, min_bytes: int
) -> np.ndarray:
    """Compute each suffix's anchor as a sliding-window minimum by doubling, in chunks that fit the CPU cache."""
    window = min_bytes - ANCHOR_BYTES + 1
    anchors = np.empty(num_suffixes, np.int64)
    for start in range(0, num_suffixes, _CACHE_CHUNK_POSITIONS):
        end = min(start + _CACHE_CHUNK_POSITIONS, num_suffixes)
        half_hashes = loads[start : end + min_bytes - 8] * arrays.GOLDEN_RATIO_64
        half_hashes ^= half_hashes >> np.uint64(32)
        min_hashes = (half_hashes[:-8] * arrays.GOLDEN_RATIO_64 + half_hashes[8:]).view(
            np.int64
        )
        width = 1
        while step := min(width, window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        anchors[start:end] = min_hashes
    return anchors


def _find_duplicate_ranges(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the duplicate byte ranges found in this shard, grouped by document."""
    doc_ids, starts = arrays.unpack_columns(shard, "doc_id", "start")
    texts, anchors = (
        pc.list_flatten(shard[name]).combine_chunks() for name in ("text", "anchor")
    )
    sizes = pc.binary_length(texts).to_numpy()
    anchored_idx = np.flatnonzero(anchors.is_valid())
    codes, unique_idx = _dictionary_encode(texts.take(anchored_idx))
    min_doc_ids = _min_doc_id_per_code(doc_ids[anchored_idx], codes, len(unique_idx))

    # Suffixes with different anchors cannot match, so skip sorting anchors with only one distinct segment.
    _, anchor_codes, anchor_counts = np.unique(
        anchors.take(anchored_idx[unique_idx]), return_inverse=True, return_counts=True
    )
    needs_sort = anchor_counts[anchor_codes] > 1
    data, offsets = _concatenate(texts.take(anchored_idx[unique_idx[needs_sort]]))
    duplicate_positions = _find_duplicate_suffixes(
        data, offsets, min_doc_ids[needs_sort], min_bytes
    )

    is_earliest = doc_ids[anchored_idx] == min_doc_ids[codes]
    is_full_duplicate = np.ones(len(doc_ids), bool)
    is_full_duplicate[anchored_idx[is_earliest]] = False
    is_partial_candidate = is_earliest & needs_sort[codes]
    segment_idx = (np.cumsum(needs_sort) - 1)[codes[is_partial_candidate]]
    bounds = np.searchsorted(duplicate_positions, offsets)
    counts = np.diff(bounds)[segment_idx]
    partial_idx = np.repeat(anchored_idx[is_partial_candidate], counts)
    partial_starts = (
        starts[partial_idx]
        + duplicate_positions[arrays.concat_ranges(bounds[segment_idx], counts)]
        - np.repeat(offsets[segment_idx], counts)
    )
    return _group_ranges_by_document(
        np.concatenate([doc_ids[is_full_duplicate], doc_ids[partial_idx]]),
        np.concatenate([starts[is_full_duplicate], partial_starts]),
        np.concatenate(
            [
                starts[is_full_duplicate] + sizes[is_full_duplicate],
                partial_starts + min_bytes,
            ]
        ),
    )


def _find_duplicate_suffixes(
    stored: bytes, offsets: np.ndarray, doc_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the sorted positions in ``stored`` whose next ``min_bytes`` also occur in an earlier document."""
    loads = arrays.sliding_uint64(stored)
    segment_by_position = np.repeat(
        np.arange(len(doc_ids), dtype=np.int32), np.diff(offsets)
    )
    is_duplicate = np.zeros(len(stored), bool)
    for suffixes in iter_sorted_buckets(
        stored, arrays.concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    ):
        match_idx = np.arange(1, len(suffixes))
        for depth in _load_offsets(min_bytes):
            match_idx = match_idx[
                loads[suffixes[match_idx] + depth]
                == loads[suffixes[match_idx - 1] + depth]
            ]
        run_starts = np.delete(np.arange(len(suffixes)), match_idx)
        suffix_doc_ids = doc_ids[segment_by_position[suffixes]]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(suffix_doc_ids, run_starts),
            np.diff(run_starts, append=len(suffixes)),
        )
        is_duplicate[suffixes[min_doc_ids < suffix_doc_ids]] = True
    return np.flatnonzero(is_duplicate)


def _group_ranges_by_document(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    unique_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    starts, ends = _merge_ranges(doc_idx << 32 | starts, doc_idx << 32 | ends)
    offsets = np.searchsorted(starts, np.arange(len(unique_ids) + 1) << 32)
    starts, ends = (
        arrays.to_list_array(bounds.astype(np.int32), offsets)
        for bounds in (starts, ends)
    )
    return pa.table({"doc_id": unique_ids, "starts": starts, "ends": ends})


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. ``starts`` and ``ends`` may each be in any order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in arrays.slice_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        spans, deduped_texts = [], []
        for text, starts, ends in zip(texts, batch["starts"], batch["ends"]):
            starts, ends = (
                _merge_ranges(starts.values, ends.values)
                if starts.is_valid
                else ((), ())
            )
            spans.append(list(zip(starts, ends)))
            deduped_texts.append(
                b"".join(
                    text[prev_end:next_start]
                    for prev_end, next_start in zip((0, *ends), (*starts, len(text)))
                )
            )
        sizes = [len(text) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "spans": pa.array(spans, spans_type),
                "kept": deduped_texts,
            }
        )


def _load_offsets(size: int) -> list[int]:
    """Return the offsets of 8-byte loads that cover exactly ``size`` bytes, starting with the final load."""
    return [size - 8, *range(0, size - 8, 8)]


def _concatenate(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    data = pc.binary_join(
        arrays.to_list_array(texts.cast(pa.binary()), [0, len(texts)]), b""
    )[0].as_py()
    return data, arrays.sizes_to_offsets(pc.binary_length(texts).to_numpy())


def _extract_slices(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Extract short, possibly overlapping slices of ``data`` into a binary array."""
    max_size = sizes.max(initial=1)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data + bytes(max_size), np.uint8), max_size
    )[starts]
    values = windows[np.tri(max_size + 1, max_size, -1, bool)[sizes]]
    buffers = [
        None,
        pa.py_buffer(arrays.sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _dictionary_encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's dictionary code and the index of one representative text per code."""
    encoded = texts.dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def _min_doc_id_per_code(
    doc_ids: np.ndarray, codes: np.ndarray, count: int
) -> np.ndarray:
    min_doc_ids = np.full(count, _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids
