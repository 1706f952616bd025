"""Blockwise suffix sorting with a difference cover (Kärkkäinen, Theoretical Computer Science, 2007).

Ranks are precomputed only for suffixes at sampled positions. For any two positions, some shift
smaller than ``PERIOD`` moves both into the sample. Two suffixes that share their first ``PERIOD``
bytes can therefore be ordered by comparing two precomputed ranks, regardless of their common
prefix length, so the suffix array can be built one small bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from wagelens.llm.arrays import run_start_mask, sliding_uint64, mix64

PERIOD = 16
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 8)
BUCKET_SUFFIXES = 1 << 17

_SHIFTS = np.array(
    [
        [
            next(
                shift
                for shift in range(PERIOD)
                if {(a + shift) % PERIOD, (b + shift) % PERIOD} <= set(DIFFERENCE_COVER)
            )
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)
_SAMPLES_PER_BUCKET = 64
_HALF_WORD_BITS = np.uint64(32)


def iter_sorted_buckets(
    text: bytes, starts: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the positions in ``starts`` in suffix order, in buckets of roughly ``bucket_suffixes``.

    Suffixes that share their first eight bytes are in the same bucket. The text must be under 2 GiB.
    """
    loads = sliding_uint64(text + bytes(2 * PERIOD), ">")
    ranks = _rank_sample(loads, len(text) + PERIOD)
    step = max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1)
    splitters = np.sort(loads[starts[::step]].astype(np.uint64))[
        :: bucket_suffixes // step
    ][1:]
    bucket_ids = np.searchsorted(splitters, loads[starts]).astype(
        np.min_scalar_type(len(splitters))
    )
    for bucket_id in range(len(splitters) + 1):
        suffixes, is_run_start = _sort_by_prefix(loads, starts[bucket_ids == bucket_id])
        if len(suffixes):
            _resolve_long_ties(suffixes, is_run_start, ranks)
            yield suffixes


def _sort_by_prefix(
    loads: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first ``PERIOD`` bytes and a mask of where each run of equal prefixes starts."""
    prefixes = loads[suffixes].astype(np.uint64)
    order = np.argsort(prefixes)
    suffixes = suffixes[order]
    is_run_start = run_start_mask(prefixes[order])
    for depth in range(8, PERIOD, 4):
        tied_idx = _find_tied_indices(is_run_start)
        _break_ties(
            suffixes,
            is_run_start,
            tied_idx,
            loads[suffixes[tied_idx] + depth] >> _HALF_WORD_BITS,
        )
    return suffixes, is_run_start


def _find_tied_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))


def _find_run_starts(is_run_start: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the start of the run of ties containing each index. ``indices`` must cover complete runs."""
    return np.maximum.accumulate(indices * is_run_start[indices])


def _break_ties(
    suffixes: np.ndarray,
    is_run_start: np.ndarray,
    tied_idx: np.ndarray,
    keys: np.ndarray,
) -> None:
    """Sort each run of ties in place by a secondary 32-bit key."""
    keys = np.cumsum(
        is_run_start[tied_idx], dtype=np.uint64
    ) << _HALF_WORD_BITS | keys.astype(np.uint64)
    order = np.argsort(keys)
    suffixes[tied_idx] = suffixes[tied_idx[order]]
    is_run_start[tied_idx] = run_start_mask(keys[order])


def _rank_sample(loads: np.ndarray, size: int) -> np.ndarray:
    """Rank the sampled suffixes below ``size`` by prefix doubling. The result is indexed by position."""
    sample = np.add.outer(np.arange(0, size, PERIOD), DIFFERENCE_COVER).ravel()
    suffixes, is_run_start = _sort_by_prefix(loads, sample[sample < size])
    ranks = np.zeros(size, np.uint32)
    ranks[suffixes] = _find_run_starts(is_run_start, np.arange(len(suffixes)))
    depth = PERIOD
    while len(tied_idx := _find_tied_indices(is_run_start)):
        starts = suffixes[tied_idx]
        shifted_ranks = ranks.take(starts + depth, mode="clip")
        # Suffixes that end within this depth sort before the rest, shortest first.
        _break_ties(
            suffixes,
            is_run_start,
            tied_idx,
            np.where(starts + depth < size, size + shifted_ranks, size - 1 - starts),
        )
        ranks[suffixes[tied_idx]] = _find_run_starts(is_run_start, tied_idx)
        depth *= 2
    return ranks


def _resolve_long_ties(
    suffixes: np.ndarray, is_run_start: np.ndarray, ranks: np.ndarray
) -> None:
    """Sort all runs of ties in place with a vectorised quicksort that compares sampled suffix ranks."""
    tied_idx = _find_tied_indices(is_run_start)
    permutation = np.argsort(mix64(tied_idx))
    pending = suffixes[tied_idx][permutation]
    run_starts = _find_run_starts(is_run_start, tied_idx)[permutation]
    pivot_by_run = np.empty_like(suffixes)
    while len(pending):
        pivot_by_run[run_starts] = pending
        pivot = pivot_by_run[run_starts]
        shift = _SHIFTS[pending % PERIOD, pivot % PERIOD]
        is_smaller = ranks[pending + shift] < ranks[pivot + shift]
        pivot_idx = (
            run_starts
            + np.bincount(run_starts[is_smaller], minlength=len(suffixes))[run_starts]
        )
        suffixes[pivot_idx] = pivot
        is_not_pivot = pending != pivot
        pending = pending[is_not_pivot]
        run_starts = np.where(is_smaller, run_starts, pivot_idx + 1)[is_not_pivot]
