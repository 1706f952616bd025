"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    size_column: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes``, not counting each slice's last row.

    Row sizes come from ``size_column`` if given, otherwise from the byte length of ``text``.
    """
    for batch in batches:
        sizes = batch[size_column] if size_column else pc.binary_length(batch["text"])
        offsets = sizes_to_offsets(sizes.to_numpy())
        for start, num_rows in zip(*find_equal_runs(offsets[:-1] // max_bytes)):
            yield batch.slice(start, num_rows)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. A reused worker would otherwise hold its peak memory while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive items to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_array``, and their positions in it."""
    positions = np.searchsorted(sorted_array, values)
    in_bounds = np.flatnonzero(positions < len(sorted_array))
    matched_indices = in_bounds[sorted_array[positions[in_bounds]] == values[in_bounds]]
    return matched_indices, positions[matched_indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Hash-partition 64-bit keys into shards, uniformly and deterministically."""
    scaled = (mix64(keys) >> np.uint64(32)) * np.uint64(shards)
    return (scaled >> np.uint64(32)).astype(np.min_scalar_type(shards))


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset of ``data`` as a uint64, zero-padding past the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_by_shard(
    shard: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack items into one row of lists per ``shard``, which Spark shuffles much faster than one row per item."""
    sort_indices = np.argsort(shard, kind="stable")
    starts, sizes = find_equal_runs(shard[sort_indices])
    list_columns = {
        name: to_list_array(values.take(sort_indices), sizes_to_offsets(sizes))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard[sort_indices[starts]].astype(np.int32), **list_columns}
    )


def unpack_columns(
    table: pa.Table | pa.RecordBatch, *column_names: str
) -> list[np.ndarray]:
    """Flatten each of the given numeric list columns into a NumPy array."""
    return [pc.list_flatten(table[name]).to_numpy() for name in column_names]
