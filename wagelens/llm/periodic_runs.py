"""Detect and collapse periodic runs (consecutive repeats of a word sequence) in documents.

The search uses string synchronising sets (Kempa and Kociumaka, STOC 2019). At scale t, a position
is selected if the first or last t-word window in its next 2t words has the minimum hash. Identical
2t-word contexts are therefore selected consistently, and any t consecutive positions include a
selected one. Four repeats of a period between t and 2t thus contain two selected positions with
identical contexts exactly one period apart. These pairs give candidate periods, which are verified
by comparing the words.

Windows in highly periodic regions would tie everywhere, so they are excluded from selection.
Periods up to the initial scale are found separately by comparing the text with shifted copies of
itself, and the runs found at each scale mark the periodic regions for larger scales. A text of n
words takes O(n log n) steps regardless of content. Documents are processed independently, so the
search needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm import arrays
from wagelens.llm.frames import get_document_texts

INITIAL_SCALE = 8
# Minimum number of repeats guaranteed to contain a pair of synchronising positions.
MIN_GUARANTEED_REPEATS = 4

_RUN_FIELDS = ("start", "length", "period")
_RUN_SCHEMA = "struct<start: bigint, length: bigint, period: bigint>"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, runs array<{_RUN_SCHEMA}>, text string"
)
_EXCLUDED = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: a run needs at least ``min_words`` words and ``min_repeats`` repeats of its period."""

    min_words: int = 6
    min_repeats: int = MIN_GUARANTEED_REPEATS

    def __post_init__(self) -> None:
        if self.min_repeats < MIN_GUARANTEED_REPEATS:
            raise ValueError(f"min_repeats must be at least {MIN_GUARANTEED_REPEATS}")


def collapse_runs(
    documents: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Collapse each run to its first period, returning ``n_words``, ``runs`` and ``text`` per ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Each run is maximal and has a zero-based
    ``start``, a ``length`` and a minimal ``period``, all measured in words. Runs may overlap or nest,
    and are sorted by start, then period. The remaining words are joined with single spaces.

    Null or blank text has no words and becomes an empty string. Long texts are searched in full, with
    no limit on period length. Rows with a null id are dropped, and duplicate ids keep the greatest
    text. Other columns are ignored, and empty input returns an empty result.
    """
    return get_document_texts(documents).mapInArrow(
        partial(_collapse, settings), _RESULT_SCHEMA
    )


def digest_runs(collapsed: DataFrame) -> DataFrame:
    """Flatten ``collapse_runs`` output into ``n_runs``, the most repeated run, and digests of the runs and text."""
    run_lines_sql = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    return collapsed.withColumn("strongest", most_repeated_run("runs")).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def synchronising_positions(window_hashes: np.ndarray, scale: int) -> np.ndarray:
    """Return each position ``i`` where the minimum hash over ``[i, i + scale]`` occurs at either endpoint."""
    rolling_min, width = window_hashes, 1
    while width < scale:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(window_hashes[:-scale], window_hashes[scale:])
    return np.flatnonzero(
        (endpoint_min <= rolling_min[:-1]) & (endpoint_min != _EXCLUDED)
    )


def _collapse(
    settings: RunSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        # A trailing space ends each text with an empty sentinel word. Its unique id stops runs spanning documents.
        padded = pc.binary_join_element_wise(
            pc.ascii_trim_whitespace(batch["text"]), "", " "
        )
        word_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        word_ids = words.dictionary_encode().indices.to_numpy().copy()
        word_ids[offsets[1:] - 1] = -offsets[1:]

        runs = _find_runs(word_ids, np.diff(offsets))
        runs = runs[
            :, runs[1] >= np.maximum(settings.min_words, settings.min_repeats * runs[2])
        ]
        start, length, period = runs[:, np.lexsort((runs[2], runs[0]))]
        run_offsets = np.searchsorted(start, offsets)
        run_columns = [
            start - np.repeat(offsets[:-1], np.diff(run_offsets)),
            length,
            period,
        ]
        retained = np.flatnonzero(
            ~_coverage_mask(start + period, start + length, len(word_ids))
            & (word_ids >= 0)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets) - 1,
                "runs": arrays.to_list_array(
                    pa.StructArray.from_arrays(run_columns, _RUN_FIELDS), run_offsets
                ),
                "text": pc.binary_join(
                    arrays.to_list_array(
                        words.take(retained), np.searchsorted(retained, offsets)
                    ),
                    " ",
                ),
            }
        )


def _find_runs(word_ids: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
    """Return starts, lengths and periods of runs with ``MIN_GUARANTEED_REPEATS`` or more in concatenated texts."""
    runs = _find_small_period_runs(word_ids)
    positions = np.arange(len(word_ids))
    window_hashes = arrays.mix64(word_ids.astype(np.int64))
    scale = 1
    doc_length_at = np.repeat(doc_lengths, doc_lengths)
    while len(positions):
        context_hashes = arrays.mix64(
            window_hashes * arrays.GOLDEN_RATIO_64 + np.roll(window_hashes, -scale)
        )
        if scale >= INITIAL_SCALE:
            start, length, _ = runs[
                :, (MIN_GUARANTEED_REPEATS * runs[2] <= scale) & (runs[1] >= scale)
            ]
            start_idx = np.searchsorted(positions, start)
            is_periodic = _coverage_mask(
                start_idx,
                np.searchsorted(positions, start + length - scale, "right"),
                len(positions),
            )
            sync_idx = synchronising_positions(
                np.where(is_periodic, _EXCLUDED, window_hashes), scale
            )
            candidates = _find_run_candidates(
                positions[sync_idx], context_hashes[sync_idx], scale
            )
            runs = np.hstack(
                (
                    runs,
                    np.array([*_verify_run_candidates(word_ids, *candidates)], np.int64)
                    .reshape(-1, 3)
                    .T,
                )
            )
            long_enough = doc_length_at > MIN_GUARANTEED_REPEATS * 2 * scale
            positions = positions[long_enough]
            context_hashes = context_hashes[long_enough]
            doc_length_at = doc_length_at[long_enough]
        window_hashes, scale = context_hashes, 2 * scale
    return runs


def _find_small_period_runs(word_ids: np.ndarray) -> np.ndarray:
    """Find highly periodic regions: runs with a period of at most ``INITIAL_SCALE``."""
    runs_by_period = []
    for period in range(1, INITIAL_SCALE + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        start = boundaries[::2]
        length = boundaries[1::2] - boundaries[::2] + period
        runs_by_period.append(
            np.stack((start, length, np.full_like(start, period)))[
                :, length >= MIN_GUARANTEED_REPEATS * period
            ]
        )
    runs = np.hstack(runs_by_period)
    # Deduplicate on (start, length), since multiples of a period match the same span.
    return runs[:, np.unique(runs[:2], axis=1, return_index=True)[1]]


def _find_run_candidates(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions whose context next occurs at a distance in ``(scale, 2 * scale]``, and those distances."""
    order = np.argsort(context_hashes, kind="stable")
    positions, distances = positions[order][:-1], np.diff(positions[order])
    is_candidate = (
        ~arrays.run_start_mask(context_hashes[order])[1:]
        & (distances > scale)
        & (distances <= 2 * scale)
    )
    return positions[is_candidate], distances[is_candidate]


def _verify_run_candidates(
    word_ids: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Extend candidates in both directions, once per span. The nearest matching context gives the minimal period."""
    scanned_to = (0, 0)
    for period, position in sorted(zip(periods.tolist(), positions.tolist())):
        if (period, position) >= scanned_to:
            start = position - _common_prefix_length(
                word_ids[:position][::-1], word_ids[: position + period][::-1]
            )
            scanned_to = (
                period,
                position
                + _common_prefix_length(
                    word_ids[position + period :], word_ids[position:]
                ),
            )
            if (
                length := scanned_to[1] + period - start
            ) >= MIN_GUARANTEED_REPEATS * period:
                yield start, length, period


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    n_matched = 0
    while n_matched < len(shorter):
        end = min(2 * n_matched + 64, len(shorter))
        if len(
            mismatches := np.flatnonzero(
                shorter[n_matched:end] != longer[n_matched:end]
            )
        ):
            return n_matched + int(mismatches[0])
        n_matched = end
    return n_matched


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
