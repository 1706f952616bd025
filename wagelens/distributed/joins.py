"""Join helpers that check table size before broadcasting and handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize, materialize_as_table

BROADCAST_SETTING = "spark.wagelens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 10_000
TILE_ROWS = 2_000
TILE_COLUMNS = ("_rows", "_columns")
_CELL_BYTES = 16
# The shortest JSON element (a digit and a comma) takes eight bytes in a Spark row.
_BYTES_PER_JSON_BYTE = 4


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its estimated size is within the session's broadcast limit."""
    max_bytes = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_exprs = [str(_CELL_BYTES * len(table.columns))]
    for name, dtype in table.dtypes:
        if "<" in dtype:
            size_exprs.append(
                f"{_BYTES_PER_JSON_BYTE}L * coalesce(octet_length(to_json(`{name}`)), 0)"
            )
        elif dtype in ("string", "binary"):
            size_exprs.append(f"bigint(coalesce(octet_length(`{name}`), 0))")
    [(size_bytes,)] = table.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_bytes <= max_bytes


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key.

    The table is broadcast if it is small enough; otherwise ``skew_join`` is used. ``how`` is
    'left', 'inner', 'left_semi' or 'left_anti'.
    """
    return prepare_lookup_join(table, keys, how)(rows)


def prepare_lookup_join(
    table: DataFrame, keys: Sequence[str], how: str = "left"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``lookup_join`` function, materializing and sizing the table only once."""
    table = materialize(table)
    if fits_broadcast(table):
        return lambda rows: rows.join(F.broadcast(table), list(keys), how)
    return lambda rows: skew_join(materialize_as_table(rows), table, keys, how)


def join_by_id(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join like ``lookup_join`` on a key with no skew; ``rows`` is read once and never materialized."""
    table = materialize_as_table(table)
    return rows.join(
        F.broadcast(table) if fits_broadcast(table) else table.hint("merge"), key, how
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Use a broadcast join for the ``hot_keys`` most frequent keys and a sort-merge join for the rest.

    No shuffled key accounts for more than ``1 / hot_keys`` of the rows.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = rows.groupBy(key_hash.alias("_hot")).count()
    hot_hashes = F.broadcast(
        materialize(key_counts.orderBy(F.desc("count")).limit(hot_keys).select("_hot"))
    )
    is_hot = key_hash == F.col("_hot")
    hot_table = F.broadcast(table.join(hot_hashes, is_hot, "left_semi"))
    broadcast_joined = rows.join(hot_hashes, is_hot, "left_semi").join(
        hot_table, list(keys), how
    )
    shuffle_joined = rows.join(hot_hashes, is_hot, "left_anti").join(
        table.hint("merge"), list(keys), how
    )
    return broadcast_joined.unionByName(shuffle_joined)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a salted many-to-many inner join in tiles of about ``tile_rows`` rows per key and side.

    Keys with more rows are split into buckets by hashing each side's ID, and each pair of buckets
    (a tile) becomes a separate join key. Both sides are read twice.
    """
    salted_left, salted_right = with_tiles(
        left, right, keys, left_id, right_id, tile_rows
    )
    return salted_left.join(salted_right, [*keys, *TILE_COLUMNS]).drop(*TILE_COLUMNS)


def with_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to both sides, replicating rows so each matching pair shares exactly one tile."""
    tagged_keys = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false")
    )
    bucket_counts = tagged_keys.groupBy(*keys).agg(
        F.expr(f"count_if(_left) DIV {tile_rows} + 1 AS _rows"),
        F.expr(f"count_if(NOT _left) DIV {tile_rows} + 1 AS _columns"),
    )
    skewed_keys = materialize(bucket_counts.filter("_rows * _columns > 1"))

    def add_salt(
        side: DataFrame, row_id: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_counts = lookup_join(side, skewed_keys, keys).fillna(
            1, [salt_col, replica_col]
        )
        salt_expr = f"pmod(xxhash64({row_id}), {salt_col}) AS {salt_col}"
        return with_counts.selectExpr(
            *side.columns,
            salt_expr,
            f"explode(sequence(0, {replica_col} - 1)) AS {replica_col}",
        )

    return add_salt(left, left_id, "_rows", "_columns"), add_salt(
        right, right_id, "_columns", "_rows"
    )
