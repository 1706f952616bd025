"""A merge-on-read table that ingests each batch exactly once, at a cost proportional to the batch size."""

import posixpath
from collections.abc import Callable, Collection, Sequence
from itertools import takewhile
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.distributed.bloom import MAX_BLOCKS, BloomFilter, compute_num_blocks
from wagelens.sources import storage
from wagelens.sources.outputs import VersionedOutput
from wagelens.sources.tables import create_local_dataframe

COMPACTION_FAN_IN = 16
_KEY_FILTER = "_keys"

Transform = Callable[[DataFrame], DataFrame]


def sum_by(*keys: str) -> Transform:
    """Return a combine function that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in df.columns if c not in keys)
    )


class MergedTable:
    """A table whose batches are stored as Parquet directories and combined on read.

    ``combine`` reduces rows with the same ``key``. Its result must not depend on how rows are split
    into batches, as with sums, minima and latest values. Without it, the table is append-only.

    Each batch is written separately, and every ``fold_width`` batches are compacted into one directory,
    so a merge never touches older rows. Only ``compact``, run as a separate job, rewrites the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | StructType,
        combine: Transform | None = None,
        key: Sequence[str] = (),
        fold_width: int = COMPACTION_FAN_IN,
    ) -> None:
        if fold_width < 2:
            raise ValueError("fold_width must be at least 2")
        self._spark = spark
        self._output = VersionedOutput(spark, location)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._combine = combine
        self._key = key
        self._fold_width = fold_width

    def batches(self) -> list[str]:
        """Return the names of the merged batches in commit order."""
        return [
            unquote(name)
            for label, _ in self._output.published()
            if (name := label.partition("-")[2])
        ]

    def merge(self, batch_name: str, df: DataFrame, combined: bool = False) -> bool:
        """Merge a batch atomically. If ``batch_name`` was already merged, do nothing and return False.

        Set ``combined`` if the batch already has one row per key, to avoid a shuffle.
        """
        if batch_name in self.batches():
            return False
        live_dirs = self._live_folders()
        uncompacted_dirs = list(takewhile(lambda path: live_dirs[path] == 1, live_dirs))
        dirs_to_compact = (
            uncompacted_dirs if len(uncompacted_dirs) + 1 >= self._fold_width else []
        )
        df = df.select(*self._schema.fieldNames())
        if dirs_to_compact:
            df = self._scan(dirs_to_compact).unionByName(df)
        self._publish(
            self._combined(df) if dirs_to_compact or not combined else df,
            len(dirs_to_compact),
            batch_name,
        )
        return True

    def compact(self, finalize: Transform = lambda df: df) -> str:
        """Compact the table into one directory that external tools can read directly, and return its path.

        ``finalize`` may add columns for those readers. An already compacted table is not rewritten.
        """
        versions = self._output.published()
        if not versions or versions[-1][0] != f"{len(versions)}-":
            self._publish(finalize(self.read()), len(versions), "")
        return self._output.current()

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge.

        Once the oldest directory holds multiple batches, it is not shuffled in full. Bloom filters from the
        newer directories select the rows that may have updates; combining a false positive leaves it unchanged.
        """
        live_dirs = self._live_folders()
        if len(live_dirs) <= 1:
            return self._scan(live_dirs)
        *delta_dirs, base_dir = live_dirs
        if self._key and live_dirs[base_dir] > 1:
            key_filter = BloomFilter.merged(
                [*map(self._key_filter, delta_dirs)],
                compute_num_blocks(self._scan(delta_dirs).count()),
            )
            candidates, unchanged = key_filter.split(self._scan([base_dir]), self._key)
            return unchanged.union(
                self._combined(candidates.union(self._scan(delta_dirs)))
            )
        return self._combined(self._scan(live_dirs))

    def read_uncombined(self) -> DataFrame:
        """Read the stored rows without the combine shuffle; a key may appear once per directory."""
        return self._scan(self._live_folders())

    def superseded_folders(self) -> list[str]:
        """Return the directories replaced by compaction, for cleanup under the owner's retention policy."""
        live_dirs = self._live_folders()
        return [path for _, path in self._output.published() if path not in live_dirs]

    def _publish(self, df: DataFrame, num_superseded: int, batch_name: str) -> None:
        """Commit ``df`` as a new version that replaces the previous ``num_superseded`` versions."""
        needs_key_filter = (
            batch_name and max(self._live_folders().values(), default=0) > 1
        )
        with self._output.publish(
            f"{num_superseded + 1}-{quote(batch_name, safe='')}"
        ) as output_dir:
            df.write.parquet(output_dir)
            if self._key and needs_key_filter:
                self._key_filter(output_dir).save(
                    posixpath.join(output_dir, _KEY_FILTER)
                )

    def _key_filter(self, path: str) -> BloomFilter:
        """Load or build a Bloom filter of a directory's keys, at maximum size so reads can downsize it."""
        if storage.exists(
            self._spark, filter_path := posixpath.join(path, _KEY_FILTER)
        ):
            return BloomFilter.load(self._spark, filter_path)
        return BloomFilter.of(self._scan([path]), self._key, MAX_BLOCKS)

    def _live_folders(self) -> dict[str, int]:
        """Map each live directory to the number of versions it covers, newest first."""
        versions = self._output.published()
        live_dirs, remaining = {}, len(versions)
        while remaining > 0:
            label, path = versions[remaining - 1]
            live_dirs[path] = int(label.partition("-")[0])
            remaining -= live_dirs[path]
        return live_dirs

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _combined(self, df: DataFrame) -> DataFrame:
        return (
            self._combine(df).select(*self._schema.fieldNames())
            if self._combine
            else df
        )
