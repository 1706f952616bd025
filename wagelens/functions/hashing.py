"""Compact hash keys for long strings, and deterministic pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def fingerprint(*texts: Column) -> Column:
    """Hash string columns into a 32-byte SHA-256 shuffle key, treating nulls as equal.

    Each value is length-prefixed, so different tuples never produce the same hash input.
    """
    parts = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.unhex(F.sha2(F.concat(*parts), 256))


def deterministic_randint(
    namespace: str, upper_bound: int, *keys: Column | str, seed: int = SEED
) -> Column:
    """Return a uniform integer in ``[0, upper_bound)`` that depends only on the namespace, seed and keys.

    Unlike ``rand``, it is stable across task retries and repartitioning. It is derived from the first
    eight hex digits of ``md5('<namespace>:<seed>:<keys>')``, so other tools can reproduce it.
    """
    digest = F.md5(F.concat_ws(":", F.lit(f"{namespace}:{seed}"), *keys))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % upper_bound
    ).cast("int")
