"""A DataFrame-backed Bloom filter, built and merged by aggregation and probed with a broadcast join.

This is a split-block filter (Putze, Sanders and Singler, 2007) with one row per block. Each key hashes
to a block and sets one bit in each of its eight words. At 16 bits per key, the false positive rate is
about 0.1%. The row count is capped at ``MAX_BLOCKS``, so the filter can always be broadcast. Exceeding
its capacity raises the false positive rate but never causes false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize_as_table

KEYS_PER_BLOCK = 32
# A 64 MiB bitset: 33 million keys at a false positive rate of 1 in 1,000, or 100 million at 1 in 7.
MAX_BLOCKS = 1 << 20

_WORD_COLUMNS = tuple(f"_word{i}" for i in range(8))


def compute_num_blocks(num_keys: int) -> int:
    """Return the block count for ``num_keys`` distinct keys, as a power of two so any two filters can be merged."""
    return min(1 << (num_keys // KEYS_PER_BLOCK).bit_length(), MAX_BLOCKS)


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter. ``blocks`` is the total block count; ``bits`` stores only non-empty blocks."""

    bits: DataFrame
    blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_columns: Sequence[Column | str],
        blocks: int | None = None,
    ) -> "BloomFilter":
        """Build a filter from the keys in ``df``, including nulls. By default it is sized from the row count."""
        blocks = blocks or compute_num_blocks(df.count())
        if blocks > MAX_BLOCKS or blocks.bit_count() != 1:
            raise ValueError(f"blocks must be a power of two up to {MAX_BLOCKS}")
        hashed_df = df.select(F.xxhash64(*key_columns).alias("_hash"))
        mask_exprs = (
            f"{_bit_sql(i)} AS {word}" for i, word in enumerate(_WORD_COLUMNS)
        )
        return cls._of_marks(
            hashed_df.selectExpr(f"_hash & {blocks - 1} AS _block", *mask_exprs), blocks
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        """Load a filter written by ``save``."""
        saved_df = spark.read.parquet(path)
        return cls(
            saved_df.drop("_blocks"),
            next((row._blocks for row in saved_df.take(1)), MAX_BLOCKS),
        )

    def save(self, path: str) -> None:
        """Write the filter to a new Parquet directory."""
        self.bits.withColumn("_blocks", F.lit(self.blocks)).write.parquet(path)

    @classmethod
    def merged(
        cls, filters: Sequence["BloomFilter"], blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Return the union of ``filters``, downsized to ``blocks`` or the smallest input size, whichever is less."""
        blocks = min(blocks, *(bloom_filter.blocks for bloom_filter in filters))
        masks_df = reduce(
            DataFrame.union, (bloom_filter.bits for bloom_filter in filters)
        )
        return cls._of_marks(
            masks_df.withColumn("_block", F.col("_block").bitwiseAND(blocks - 1)),
            blocks,
        )

    def split(
        self, df: DataFrame, key_columns: Sequence[Column | str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle.

        The key columns must have the same types as those used to build the filter.
        """
        hashed_df = df.withColumn("_hash", F.xxhash64(*key_columns))
        probed_df = hashed_df.join(
            F.broadcast(self.bits),
            F.expr(f"_block = _hash & {self.blocks - 1}"),
            "left",
        )
        might_contain = " AND ".join(
            f"coalesce({word}, 0) & {_bit_sql(i)} != 0"
            for i, word in enumerate(_WORD_COLUMNS)
        )
        temp_columns = ("_hash", "_block", *_WORD_COLUMNS)
        return probed_df.filter(might_contain).drop(*temp_columns), probed_df.filter(
            f"NOT ({might_contain})"
        ).drop(*temp_columns)

    @classmethod
    def _of_marks(cls, masks_df: DataFrame, blocks: int) -> "BloomFilter":
        return cls(
            materialize_as_table(
                masks_df.groupBy("_block").agg(
                    *(F.bit_or(w).alias(w) for w in _WORD_COLUMNS)
                )
            ),
            blocks,
        )


def bloom_filter_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Run a 'left' or 'inner' join, using a Bloom filter to shuffle only the ``left_df`` rows that may match.

    Intended for wide rows and a join key that cannot be skewed. A left join scans ``left_df`` twice.
    """
    right_df = materialize_as_table(right_df)
    candidates_df, unmatched_df = BloomFilter.of(right_df, [join_key]).split(
        left_df, [join_key]
    )
    joined_df = candidates_df.join(right_df.hint("merge"), join_key, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def _bit_sql(word_index: int) -> str:
    """Return the SQL expression for the single-bit mask that ``_hash`` maps to in the given word."""
    return f"shiftleft(1L, int(shiftright(xxhash64(_hash), {6 * word_index}) & 63))"
